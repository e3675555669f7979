"""Report-side jobs over ``<base_dir>/report_calls.parquet`` and ``report_requests.parquet``.

Each function reads the logged tables it needs from ``base_dir`` and returns the
result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import calls as C
from pageloom.operators import flatten as FL
from pageloom.operators import pages as P
from pageloom.operators import paths as PA
from pageloom.operators import requests as R
from pageloom.operators import transactions as TX
from pageloom.sources.tables import read_report_calls, read_report_requests
from pageloom.sources.tables import dedupe_call_log as land_call_log, read_link_calls

WIDEN_COLUMNS = ("id", "type", "status", "amount", "currency", "customer_id", "customer_name",
                 "lines_0_sku", "notes")


def _calls(spark, base_dir):
    return read_report_calls(spark, base_dir)


def _requests(spark, base_dir):
    return read_report_requests(spark, base_dir)


def _records(spark, base_dir) -> DataFrame:
    return P.page_records(_calls(spark, base_dir))


def _records_full(spark, base_dir) -> DataFrame:
    return P.page_records_full(_calls(spark, base_dir))


def _merged(spark, base_dir) -> DataFrame:
    return TX.merge_transactions(_records_full(spark, base_dir))


def _leaves(spark, base_dir) -> DataFrame:
    return FL.explode_leaves(FL.with_leaves(_records_full(spark, base_dir)), FL.RECORD_KEYS)


def _counted(spark, base_dir, keys=(), detail=3) -> DataFrame:
    """Leaves of all records with their number, taken from the pages that hold them."""
    return FL.count_leaves(P.declared_pages(_calls(spark, base_dir)), "body", keys, detail, of_pages=True)


# Pages and sessions

def parse_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parse_envelopes(_calls(spark, base_dir))


def unique_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.unique_pages(_calls(spark, base_dir))


def report_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.report_scan(_requests(spark, base_dir), _calls(spark, base_dir))


def report_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.report_manifest(_requests(spark, base_dir), _calls(spark, base_dir))


def page_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.page_gaps(_calls(spark, base_dir))


def parallel_page_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parallel_page_fetch(_calls(spark, base_dir))


def page_chain_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.page_chain_order(spark, _calls(spark, base_dir))


# Flattening

def flatten_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.flatten_indexed(_records(spark, base_dir))


def flatten_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.flatten_collapsed(_records(spark, base_dir))


def widen(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.widen(_records(spark, base_dir), WIDEN_COLUMNS)


def discover_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.discover_columns(_counted(spark, base_dir, ("request_id",), detail=1))


def collision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.collision_audit(_records(spark, base_dir))


def array_width_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.array_width_profile(_records(spark, base_dir))


def path_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.path_profile(_counted(spark, base_dir))


def path_type_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.path_type_conflicts(_counted(spark, base_dir, detail=2))


def typed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.typed_columns(_counted(spark, base_dir))


def column_name_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.column_name_map(_counted(spark, base_dir, detail=1))


def column_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.column_budget(FL.with_leaves(_records(spark, base_dir)))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.schema_drift(_counted(spark, base_dir, ("request_id", "called_at"), detail=1))


def approx_path_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.approx_path_cardinality(_leaves(spark, base_dir))


# Requests

def build_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.build_report_requests(_requests(spark, base_dir))


def includes_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.includes_coverage(_requests(spark, base_dir), _records(spark, base_dir))


def out_of_range_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.out_of_range_records(_requests(spark, base_dir), _records(spark, base_dir))


def currency_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.currency_mismatch(_requests(spark, base_dir), _records(spark, base_dir))


def records_by_lob(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.records_by_lob(_requests(spark, base_dir), _records(spark, base_dir))


# Transactions

def transaction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.transaction_history(_records_full(spark, base_dir))


def transaction_totals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.transaction_totals_by_month(_merged(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.top_customers(_merged(spark, base_dir))


def transaction_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.transaction_copies(_records_full(spark, base_dir))


def report_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.report_overlap(_records_full(spark, base_dir))


def transaction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.transaction_lines(_records(spark, base_dir))


def approx_distinct_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.approx_distinct_transactions(_records_full(spark, base_dir))


def approx_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.approx_top_customers(_records_full(spark, base_dir))


def qa_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.qa_sample(_records(spark, base_dir))


# Call log health

def call_retry_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.call_retry_stats(_calls(spark, base_dir))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.status_summary(_calls(spark, base_dir))


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latency_percentiles(_calls(spark, base_dir))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.approx_latency_quantiles(_calls(spark, base_dir))


def latency_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latency_anomalies(_calls(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.late_arrivals(_calls(spark, base_dir), read_link_calls(spark, base_dir))


def retry_success_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retry_success_model(_calls(spark, base_dir))


def dedupe_call_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return land_call_log(spark, base_dir)


def stale_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.stale_exports(_records_full(spark, base_dir))


def month_end_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.month_end_status(_records_full(spark, base_dir))


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges that no complete report covers, by line of business and date field."""
    requests = _requests(spark, base_dir)
    manifest = P.report_manifest(requests, _calls(spark, base_dir))
    return R.backfill_plan(requests, manifest.filter("complete"))
