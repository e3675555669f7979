"""Readers for the logged tables, always with an explicit schema.

Reading with a declared schema keeps the jobs independent of file-level type
inference, lets Catalyst prune columns and push filters into the Parquet scan,
and fails fast when a landed file drifts from the contract of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_REQUESTS_SCHEMA = (
    "request_id string, api_url string, lob string, start_date string, end_date string, "
    "includes string, report_level string, currency_code string, locale string, "
    "date_type string, active_records_only string, response_format string, "
    "target_path string, file_name string, submitted_at timestamp")

REPORT_CALLS_SCHEMA = (
    "call_id bigint, request_id string, call_seq int, method string, url string, "
    "attempt int, status int, fault string, body string, called_at timestamp, "
    "received_at timestamp, elapsed_ms int")

LINK_ORIGINS_SCHEMA = "origin_id bigint, url string, resource string, added_at timestamp"

LINK_CALLS_SCHEMA = (
    "call_id bigint, origin_id bigint, hop int, url string, attempt int, status int, "
    "fault string, link string, body string, called_at timestamp, received_at timestamp, "
    "elapsed_ms int")

INDEX_SPECS_SCHEMA = (
    "spec_id int, table_name string, index_name string, columns array<string>, "
    "if_exists string")

DB_INDEXES_SCHEMA = (
    "table_name string, index_name string, columns array<string>, is_unique boolean")

SCHEMAS = {
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "report_calls": REPORT_CALLS_SCHEMA,
    "link_origins": LINK_ORIGINS_SCHEMA,
    "link_calls": LINK_CALLS_SCHEMA,
    "index_specs": INDEX_SPECS_SCHEMA,
    "db_indexes": DB_INDEXES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one logged table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_report_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_calls")


def read_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_requests")


def read_link_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "link_calls")


def read_link_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "link_origins")


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Drop log rows that were shipped twice.

    Copies share a ``call_id`` and are identical, so any one serves.  Retries are
    separate calls with their own ``call_id`` and stay.  One shuffle on call_id.
    """
    return calls.dropDuplicates(["call_id"])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Drop resubmitted request rows; copies share ``request_id`` and are identical."""
    return requests.dropDuplicates(["request_id"])


def dedupe_call_log(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the report call log with its schema, drop re-shipped rows and land it.

    The deduplicated log is written as Parquet below ``out_path`` (a fresh run
    folder under the checkpoint root when omitted) and read back, so later jobs
    start from a clean, lineage-free table.
    """
    from pageloom.session import run_folder

    target = out_path or run_folder(spark, "call_log")
    distinct_calls(read_table(spark, base_dir, "report_calls")).write.mode("overwrite").parquet(target)
    return spark.read.schema(REPORT_CALLS_SCHEMA).parquet(target)

