"""Export jobs: CSV and JSON exports, partitioned and typed tables, the batch run and restarts.

Outputs go below a fresh run folder under the session's checkpoint root unless
a folder is given.  Each job returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageloom.functions import jsonudf
from pageloom.functions.timefmt import utc_month
from pageloom.operators import flatten as FL
from pageloom.operators import links as L
from pageloom.operators import pages as P
from pageloom.operators import paths as PA
from pageloom.operators import relational
from pageloom.operators import requests as R
from pageloom.operators import transactions as TX
from pageloom.session import run_folder
from pageloom.sinks import files
from pageloom.sinks.jdbc import index_plan as plan_indexes
from pageloom.sinks.versioned import exists, write_version
from pageloom.sources.exports import count_csv_lines
from pageloom.sources.tables import (distinct_requests, read_link_calls, read_link_origins,
                                     read_report_calls, read_report_requests, read_table)

LOG = logging.getLogger("pageloom.exports")

# Time used to name folder targets when a job is run without an explicit run time.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def page_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land every record of the kept pages, and pages without a transactions array as errors.

    Both come from one pass over the pages and are partitions of the table ``<out>``; the
    records are returned, ``page_errors`` reads the others.
    """
    out = out or run_folder(spark, "page_records")
    P.records_and_errors(P.declared_pages(read_report_calls(spark, base_dir))).write.partitionBy("kind").parquet(out)
    return (spark.read.schema("request_id string, page int, record_pos int, record string")
            .parquet(f"{out}/kind=record"))


def page_errors(spark: SparkSession, out: str) -> DataFrame:
    """``request_id, page, call_id, error`` of the pages that ``page_records`` could not split."""
    return spark.read.parquet(out).filter("kind = 'error'").select("request_id", "page", "call_id", "error")


def merge_transactions(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge every delivered transaction into the table at ``out`` by id; reruns change nothing."""
    out = out or run_folder(spark, "transactions")
    versions = TX.merge_candidates(P.page_records_full(read_report_calls(spark, base_dir)))
    return TX.merge_into_table(spark, versions, out).select(*TX.MERGED_COLUMNS)


def quarantine_bad_pages(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write successful calls with unusable bodies, and the reason, to a quarantine table."""
    out = out or run_folder(spark, "bad_pages")
    return spark.read.parquet(write_version(spark, P.quarantine_bad_pages(read_report_calls(spark, base_dir)), out))


def write_csv(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Each request's flattened records as one CSV; returns header and data lines read back."""
    out = out or run_folder(spark, "csv")
    records = P.page_records(read_report_calls(spark, base_dir))
    headers = files.write_csv(records, out)
    counts = count_csv_lines(spark, out)
    return (headers.join(counts, "request_id", "left")
            .select("request_id", "header", F.coalesce("lines", F.lit(0)).alias("lines")))


def write_json(spark: SparkSession, base_dir: str, out: str | None = None,
               runs: int = 2) -> DataFrame:
    """Append each request's records as JSON lines (twice by default); returns line counts."""
    out = out or run_folder(spark, "json")
    records = page_records(spark, base_dir)
    for _ in range(runs):
        files.write_json(records, out)
    return files.read_json_counts(spark, out)


def write_json_pages(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Each report as JSON lines grouped by page; returns the lines read back in order."""
    out = out or run_folder(spark, "json_pages")
    pages = P.declared_pages(read_report_calls(spark, base_dir))
    files.write_json_pages(pages, out)
    lines = files.read_numbered_lines(spark, out, "request_id")
    # Spark's own array length is null for arrays that hold a bare NaN.
    records = jsonudf.page_transactions(F.concat(F.lit('{"transactions":'), "line", F.lit("}")))
    return lines.select("request_id", "line_no", F.size(records).cast("int").alias("records"),
                        F.col("line").alias("body"))


def export_format(response_format) -> F.Column:
    fmt = F.lower(response_format)
    return F.when(fmt.isin("csv", "json"), fmt).otherwise(F.lit("json"))


def export_target(target_path, file_name, fmt, run_time: dt.datetime) -> F.Column:
    """Folder targets get ``<file_name><YYYY_MM_DD-HH_MM_SS>``; then the format's extension."""
    stamp = run_time.strftime("%Y_%m_%d-%H_%M_%S")
    is_folder = target_path.endswith("/") | target_path.endswith("\\")
    stem = F.when(is_folder, F.concat(target_path, F.coalesce(file_name, F.lit("")),
                                      F.lit(stamp))).otherwise(target_path)
    return F.concat(stem, F.lit("."), fmt)


def export_plan(requests: DataFrame, records: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per distinct request: format, target, record count and whether it will be written."""
    req = distinct_requests(requests).select(
        "request_id", "response_format", "target_path", "file_name",
        export_format(F.col("response_format")).alias("format"))
    counts = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("records"))
    return (req.join(counts, "request_id", "left")
            .select("request_id", "format", "response_format",
                    export_target(F.col("target_path"), F.col("file_name"), F.col("format"),
                                  run_time).alias("target"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
            .withColumn("written", F.col("records") > 0))


def _log_fallbacks(plan: DataFrame) -> None:
    """One error line for each response format that is neither csv nor json."""
    odd = (plan.filter(F.lower(F.coalesce("response_format", F.lit(""))).isin("csv", "json")
                       == F.lit(False))
           .groupBy("response_format").count().collect())
    for row in odd:
        LOG.error("response format %r is not csv or json; exporting json for %d requests",
                  row["response_format"], row["count"])


def export_records(plan: DataFrame, records: DataFrame, out: str, append: bool = True) -> None:
    """Write every non-empty report to its target below ``out``: CSV replaces, JSON appends.

    Requests may share a target, so each has a folder of its own within it.  With ``append``
    false, JSON targets are left as they are.
    """
    targets = plan.filter("written").select("request_id", "format", "target")
    tagged = records.join(targets, "request_id")
    csv = tagged.filter(F.col("format") == "csv").drop("format")
    jsn = tagged.filter(F.col("format") == "json").drop("format")
    files.write_csv(csv, f"{out}/csv", ("target", "request_id"))
    if append:
        files.write_json(jsn, f"{out}/json", ("target", "request_id"))


def export_report(spark: SparkSession, base_dir: str, out: str | None = None,
                  run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The whole export: choose format and target per request, write non-empty reports."""
    out = out or run_folder(spark, "export")
    requests = read_report_requests(spark, base_dir)
    records = page_records(spark, base_dir)
    plan = export_plan(requests, records, run_time).persist()
    _log_fallbacks(plan)
    export_records(plan, records, out)
    result = plan.select("request_id", "format", "target", "records", "written")
    return result


def partitioned_export(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merged transactions as Parquet partitioned by currency and creation month, read back."""
    out = out or run_folder(spark, "partitioned")
    merged = TX.merge_transactions(P.page_records_full(read_report_calls(spark, base_dir)))
    files.write_partitioned(merged.withColumn("month", utc_month(F.col("created_at"))), out,
                            ["currency", "month"])
    back = spark.read.parquet(out)
    return back.groupBy("currency", "month").agg(F.count(F.lit(1)).alias("rows"))


def relational_tables(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every array of the records as a table of its own, linked by positions; all rows read back."""
    out = out or run_folder(spark, "relational")
    relational.write_relational(P.page_records(read_report_calls(spark, base_dir)), out)
    return relational.read_relational(spark, out)


def change_feed(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """New and changed transactions of each day, written as a table by day.

    Each run writes a new version of the table, so a rerun never doubles a day's rows.
    """
    out = out or run_folder(spark, "change_feed")
    feed = TX.change_feed(P.page_records_full(read_report_calls(spark, base_dir)))
    path = write_version(spark, feed.hint("rebalance", "day"), out, partition_by=("day",))
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def link_crawl_export(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Crawl every origin's chain and write each 2xx page body as a JSON line per origin folder.

    Pages of one origin are written in hop order; rerunning replaces an origin's
    folder.  Returns the lines read back with their hop.
    """
    out = out or run_folder(spark, "link_crawl")
    scan = L.link_scan(spark, read_link_origins(spark, base_dir), read_link_calls(spark, base_dir))
    ok = (scan.filter(F.col("status").between(200, 299))
          .select("origin_id", F.col("hop").cast("bigint").alias("hop"),
                  jsonudf.compact_json(F.col("body")).alias("line"))
          .filter(F.col("line").isNotNull()).persist())
    files.write_line_ranges(ok, out, "origin_id", ("hop",), "overwrite")
    back = files.read_numbered_lines(spark, out, "origin_id")
    hops = ok.select("origin_id", "hop", F.row_number().over(
        Window.partitionBy("origin_id").orderBy("hop")).cast("int").alias("line_no")).persist()
    hops.count()
    ok.unpersist()
    return (back.join(hops, ["origin_id", "line_no"])
            .select(F.col("origin_id").cast("bigint").alias("origin_id"),
                    F.col("hop").cast("int").alias("hop"), F.col("line").alias("body")))


def typed_wide_export(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """All reports as one typed wide table: a safely named, typed column per flattened path."""
    out = out or run_folder(spark, "typed_wide")
    # Records are kept as text, which takes far less room than their leaves.
    records = P.page_records(read_report_calls(spark, base_dir)).persist()
    types = PA.typed_columns(FL.count_leaves(records, "record")).persist()
    layout = types.join(PA.column_name_map(types), "path").orderBy("path").collect()
    types.unpersist()
    cols = []
    for place, row in enumerate(layout):
        value = F.get("leaves", F.lit(place))
        if row["sql_type"] in ("boolean", "bigint", "double"):
            value = value.try_cast(row["sql_type"])
        cols.append(value.alias(row["column"]))
    leaves = jsonudf.leaf_values(F.col("record"), [row["path"] for row in layout])
    (records.select(*FL.RECORD_KEYS, leaves.alias("leaves")).select(*FL.RECORD_KEYS, *cols)
     .write.mode("overwrite").parquet(out))
    records.unpersist()
    return spark.read.parquet(out)


def index_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What publishing will do with each index spec, given the indexes already present."""
    return plan_indexes(read_table(spark, base_dir, "index_specs"),
                        read_table(spark, base_dir, "db_indexes"))


def validate_and_quarantine(spark: SparkSession, requests: DataFrame, quarantine: str) -> DataFrame:
    """Write invalid requests with their reason to ``quarantine``; return the valid ones."""
    checked = distinct_requests(requests).withColumn(
        "reason", R.validation_reason(F.col("start_date"), F.col("end_date"), F.col("lob")))
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return checked.filter(F.col("reason").isNull()).drop("reason")


def validate_requests(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Validate every request, quarantining the invalid ones; returns the verdict per request."""
    out = out or run_folder(spark, "requests")
    requests = read_report_requests(spark, base_dir)
    validate_and_quarantine(spark, requests, f"{out}/quarantine")
    return R.validate_requests(requests)


def report_batch_run(spark: SparkSession, base_dir: str, out: str | None = None,
                     run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Validate, land pages, build manifests and export every non-empty valid report.

    Pages are landed once under ``<out>/pages``; a rerun with the same ``out`` goes on from the
    last finished step.  It reuses the landed pages, their records and the manifest, and never appends JSON twice.
    """
    out = out or run_folder(spark, "batch")
    requests = read_report_requests(spark, base_dir)
    calls = read_report_calls(spark, base_dir)
    valid = validate_and_quarantine(spark, requests, f"{out}/quarantine")
    valid_ids = valid.select("request_id")
    landed_path = f"{out}/pages"
    if not exists(spark, f"{landed_path}/_SUCCESS"):
        (P.declared_pages(calls).join(valid_ids, "request_id", "left_semi")
         .write.mode("overwrite").parquet(landed_path))
    landed = spark.read.parquet(landed_path)
    # The manifest, the plan and both formats need the records; split each page once.
    if not exists(spark, f"{out}/records/_SUCCESS"):
        (P.records_of_pages(landed)
         .select("request_id", "page", F.col("record_pos").cast("int").alias("record_pos"), "record")
         .write.mode("overwrite").parquet(f"{out}/records"))
    records = spark.read.parquet(f"{out}/records")
    if not exists(spark, f"{out}/manifest/_SUCCESS"):
        filled = records.groupBy("request_id", "page").agg(F.count(F.lit(1)).alias("n"))
        pages = landed.select("request_id", "page").join(filled, ["request_id", "page"], "left")
        P.manifest_of(valid, P.session_heads(calls), pages).write.mode("overwrite").parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    plan = export_plan(valid, records, run_time).persist()
    _log_fallbacks(plan)
    export_records(plan, records, f"{out}/export", append=not exists(spark, f"{out}/export/json/_SUCCESS"))
    everyone = distinct_requests(requests).select("request_id")
    return (everyone.join(plan.select("request_id", "records", "target"), "request_id", "left")
            .join(manifest.select("request_id", "complete"), "request_id", "left")
            .select("request_id",
                    F.when(F.col("records").isNull(), "invalid")
                    .when(F.col("records") > 0, "written").otherwise("empty").alias("outcome"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "complete",
                    F.when(F.col("records") > 0, F.col("target")).alias("target")))


def _scan_with_ends(requests: DataFrame, calls: DataFrame) -> DataFrame:
    scan = P.report_scan(requests, calls)
    last = scan.groupBy("request_id").agg(F.max("page").alias("last_page"))
    return (scan.join(last, "request_id")
            .withColumn("session_end", F.col("page") == F.col("last_page")).drop("last_page"))


def _request_order() -> F.Column:
    """Order in which a pass works through requests: a stable hash of the request id."""
    return F.xxhash64("request_id")


def resume_report_scan(spark: SparkSession, base_dir: str, out: str | None = None,
                       stops: tuple[tuple[int, int], ...] | None = None) -> DataFrame:
    """Land the report scan in passes that may stop anywhere, and finish on restart.

    A pass works through requests in a fixed hash order and appends to
    ``<out>/landed`` only the (request, page) rows not yet landed, skipping
    requests whose session already ended.  ``stops`` are interruption points
    (request hash, page): the pass lands every request before that hash and the
    pages up to that page of the request at it.  By default two interruptions
    are placed at the first and second third of the requests.  The final table
    equals the uninterrupted scan.
    """
    out = out or run_folder(spark, "resume")
    requests = read_report_requests(spark, base_dir)
    calls = read_report_calls(spark, base_dir)
    landed_path = f"{out}/landed"
    if stops is None:
        cuts = (distinct_requests(requests).select(_request_order().alias("h"))
                .approxQuantile("h", [1 / 3, 2 / 3], 0.01))
        stops = tuple((int(c), 1) for c in cuts)
    for stop in list(stops) + [None]:
        resume_pass(spark, requests, calls, landed_path, stop)
    return spark.read.parquet(landed_path).drop("session_end")


def resume_pass(spark: SparkSession, requests: DataFrame, calls: DataFrame, landed_path: str,
                stop: tuple[int, int] | None) -> None:
    """One (possibly interrupted) pass of the resumable scan; ended requests are not replayed."""
    landed = spark.read.parquet(landed_path) if exists(spark, landed_path) else None
    if landed is not None:
        ended = landed.filter("session_end").select("request_id")
        requests, calls = (table.join(ended, "request_id", "left_anti") for table in (requests, calls))
    todo = _scan_with_ends(requests, calls)
    if landed is not None:
        todo = todo.join(landed.select("request_id", "page"), ["request_id", "page"], "left_anti")
    if stop is not None:
        cut, page = stop
        h = _request_order()
        todo = todo.filter((h < F.lit(cut)) | ((h == F.lit(cut)) & (F.col("page") <= page)))
    todo.write.mode("append").parquet(landed_path)
