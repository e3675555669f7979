"""Report sessions from the call log: handles, pages, records and completeness.

A report session is a POST that creates the report (the *handle*) followed by
GETs of ``<self>?page=k``.  The call log holds every attempt, including retries,
faults, cut-off bodies, pages fetched twice and rows shipped twice.  These
operators pick, per request and page number, the one response a retrying client
would keep, using grouped ``min_by``/``max_by`` aggregates keyed by
``(request_id, page)`` so that one huge report spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.functions import jsonudf
from pageloom.operators.chains import walk_chains
from pageloom.sources.tables import distinct_calls

# Typed view of a response body.  Fields that are missing or of another JSON
# type come back as null; a body that is not a JSON object gives a null struct.
ENVELOPE_SCHEMA = (
    "struct<report_id: string, "
    "metadata: struct<total_records: bigint, page_limit: int, total_pages: int, current_page: int>, "
    "_links: struct<self: struct<href: string>, next: struct<href: string>, "
    "last: struct<href: string>>, "
    "transactions: array<string>>")

# The slice of the envelope needed to recognise a page.
PAGE_META_SCHEMA = (
    "struct<metadata: struct<total_pages: int, current_page: int>, "
    "_links: struct<next: struct<href: string>>>")

HANDLE_SCHEMA = (
    "struct<report_id: string, "
    "metadata: struct<total_records: bigint, page_limit: int, total_pages: int>, "
    "_links: struct<self: struct<href: string>, next: struct<href: string>>>")

OK_POST = (200, 201)


def envelope(body: Column, schema: str = ENVELOPE_SCHEMA) -> Column:
    """Parse a response body into typed envelope fields (null when not a JSON object)."""
    return F.from_json(body, schema)


def _is_object_text(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def _is_json_object(body: Column) -> Column:
    """Whether a body is a whole, valid JSON object; a cut-off one is not."""
    return _is_object_text(body) & jsonudf.is_json(body)


def _page_numbers(total_pages: Column) -> Column:
    """1 to ``total_pages``; null for a report without pages."""
    return F.when(total_pages >= 1, F.sequence(F.lit(1), total_pages))


def parse_envelopes(calls: DataFrame) -> DataFrame:
    """One row per distinct call with its body parsed into typed envelope fields."""
    env = F.col("env")
    return (distinct_calls(calls.select("call_id", "request_id", "call_seq", "method",
                                        "status", "body"))
            .withColumn("env", F.when(_is_json_object(F.col("body")),
                                      envelope(F.col("body"))))
            .select(
                "call_id", "request_id", "call_seq", "method", "status",
                env.isNotNull().alias("parsed"),
                env["report_id"].alias("report_id"),
                env["metadata"]["total_records"].alias("total_records"),
                env["metadata"]["page_limit"].alias("page_limit"),
                env["metadata"]["total_pages"].alias("total_pages"),
                env["metadata"]["current_page"].alias("current_page"),
                env["_links"]["next"]["href"].alias("next_href"),
                env["_links"]["last"]["href"].alias("last_href"),
                F.size(env["transactions"]).cast("int").alias("n_transactions"))
            .withColumn("n_transactions",
                        F.when(F.col("n_transactions") >= 0, F.col("n_transactions"))))


def _order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def session_heads(calls: DataFrame) -> DataFrame:
    """Per request, the POST rows that decide how a session starts.

    ``handle_*``: the last POST (by call_seq) with status 200/201, parsed.
    ``start_status``: status of the last POST with 200/201/204 (204 is an empty report).
    ``post_status``/``post_body``: the last POST of any outcome.
    """
    posts = calls.filter(F.col("method") == "POST").select(
        "request_id", "call_seq", "call_id", "status", "body")
    order = _order("call_seq", "call_id")
    ok = F.col("status").isin(*OK_POST)
    started = F.col("status").isin(200, 201, 204)
    heads = posts.groupBy("request_id").agg(
        F.max_by(F.when(ok, F.col("body")), F.when(ok, order)).alias("handle_body"),
        F.max(F.when(ok, order)).alias("handle_order"),
        F.max_by(F.when(started, F.col("status")), F.when(started, order)).alias("start_status"),
        F.max_by(F.struct("status", "body"), order).alias("last_post"))
    h = F.from_json(F.col("handle_body"), HANDLE_SCHEMA)
    return heads.select(
        "request_id",
        F.col("handle_order").isNotNull().alias("has_handle"),
        F.col("handle_body"),
        h["report_id"].alias("report_id"),
        h["metadata"]["total_records"].alias("total_records"),
        h["metadata"]["page_limit"].alias("page_limit"),
        h["metadata"]["total_pages"].alias("total_pages"),
        h["_links"]["self"]["href"].alias("self_href"),
        h["_links"]["next"]["href"].alias("next_href"),
        F.col("start_status"),
        F.col("last_post")["status"].alias("post_status"),
        F.col("last_post")["body"].alias("post_body"))


def page_candidates(calls: DataFrame) -> DataFrame:
    """GET rows with status 200 whose body is a JSON object with an integer current_page."""
    meta = F.from_json(F.col("body"), PAGE_META_SCHEMA)
    return (calls.filter((F.col("method") == "GET") & (F.col("status") == 200)
                         & _is_object_text(F.col("body")))
            .select("request_id", "call_id", "call_seq", "url", "body", "called_at",
                    meta.alias("meta"))
            .filter(F.col("meta").isNotNull()
                    & F.col("meta")["metadata"]["current_page"].isNotNull())
            .select("request_id", F.col("meta")["metadata"]["current_page"].alias("page"),
                    "call_id", "call_seq", "url", "body", "called_at",
                    F.col("meta")["_links"]["next"]["href"].alias("next_href")))


def first_pages(calls: DataFrame, with_copies: bool = False) -> DataFrame:
    """Per (request_id, page), the candidate page row with the lowest call_seq, then call_id.

    Re-shipped log rows are identical to their originals, so they never change
    which row wins; ``copies`` (optional) counts the distinct call_ids offered.
    """
    cand = page_candidates(calls)
    order = _order("call_seq", "call_id")
    aggs = [F.min_by(F.struct("call_id", "call_seq", "url", "body", "called_at", "next_href"),
                     order).alias("w")]
    if with_copies:
        aggs.append(F.count_distinct("call_id").cast("int").alias("copies"))
    out = cand.groupBy("request_id", "page").agg(*aggs)
    cols = ["request_id", "page"] + [F.col("w")[c].alias(c) for c in
                                     ("call_id", "call_seq", "url", "body", "called_at",
                                      "next_href")]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def unique_pages(calls: DataFrame) -> DataFrame:
    """One kept copy per report page, with how many distinct calls delivered it."""
    return first_pages(calls, with_copies=True).select(
        "request_id", "page", "call_id", "call_seq", "body", "copies")


def declared_pages(calls: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Kept pages whose number lies within 1..total_pages declared by the handle."""
    return within_declared(first_pages(calls), session_heads(calls) if heads is None else heads)


def within_declared(pages: DataFrame, heads: DataFrame) -> DataFrame:
    """The pages whose number lies within 1..total_pages of their report's head."""
    # Joining on the page as well keeps the partitioning of the kept pages, so their bodies
    # are shuffled once and a large report stays spread over many tasks.
    declared = (heads.filter(F.col("has_handle"))
                .select("request_id", "total_pages",
                        F.explode(_page_numbers(F.col("total_pages"))).alias("page")))
    return pages.join(declared, ["request_id", "page"])


def records_of_pages(pages: DataFrame) -> DataFrame:
    """Split kept pages into records: one row per element of ``transactions``.

    Keeps page metadata (``call_id``, ``called_at``) for ordering and ties.
    Pages without a transactions array give no rows.
    """
    # A plain posexplode lets the optimizer add a filter on the array, which parses pages twice.
    return (pages.select("request_id", "page", "call_id", "called_at",
                         jsonudf.page_transactions(F.col("body")).alias("tx"))
            .select("request_id", "page", "call_id", "called_at",
                    F.posexplode_outer("tx").alias("record_pos", "record"))
            .filter(F.col("record_pos").isNotNull()))


def page_records_full(calls: DataFrame) -> DataFrame:
    """Records with the delivering page's call_id and called_at."""
    return records_of_pages(declared_pages(calls))


def page_records(calls: DataFrame) -> DataFrame:
    """Concatenate the transactions arrays of all kept pages, one record per row.

    Page order and array positions are kept as ``page``/``record_pos``;
    duplicate records stay.
    """
    return page_records_full(calls).select(
        "request_id", "page", F.col("record_pos").cast("int").alias("record_pos"), "record")


def records_and_errors(pages: DataFrame) -> DataFrame:
    """Records of kept pages as ``kind`` record, pages without a transactions array as ``kind`` error."""
    split = pages.select("request_id", "page", "call_id", jsonudf.page_transactions(F.col("body")).alias("tx"))
    rows = split.select("request_id", "page", "call_id", F.col("tx").isNull().alias("bad"),
                        F.posexplode_outer("tx").alias("record_pos", "record"))
    return (rows.filter(F.col("bad") | F.col("record_pos").isNotNull())
            .withColumn("error", F.when(F.col("bad"), "no_transactions"))
            .withColumn("kind", F.when(F.col("bad"), "error").otherwise("record")).drop("bad"))


def _page_of_url(url: Column) -> Column:
    return F.regexp_extract(url, r"[?&]page=(\d+)(&|$)", 1).try_cast("int")


def report_scan(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Replay each request's report session against the recorded service.

    Page 0 is the session start: the last POST with 200/201/204, or, when none
    succeeded, the last POST with its error.  Pages 1..total_pages follow in
    order, each the first successful copy; the session stops at the first page
    that never arrived, with an ``http_<status>`` row when a non-retryable 4xx
    answered it, else a ``no_response`` row.  Transient failures (5xx, 401, 429,
    faults, unusable bodies) are what a retrying client skips, so they never show.
    """
    req = requests.select("request_id").distinct()
    heads = session_heads(calls)
    pages = declared_pages(calls, heads)
    expected = (heads.filter(F.col("has_handle") & (F.col("start_status") != 204))
                .select("request_id", "self_href",
                        F.explode(_page_numbers(F.col("total_pages"))).alias("page")))
    missing = (expected.join(pages.select("request_id", "page"), ["request_id", "page"],
                             "left_anti")
               .groupBy("request_id").agg(F.min("page").alias("stop_page")))
    stop = heads.select("request_id", "self_href").join(missing, "request_id")

    hard_4xx = (calls.filter((F.col("method") == "GET") & F.col("status").between(400, 499)
                             & ~F.col("status").isin(401, 429))
                .select("request_id", _page_of_url(F.col("url")).alias("page"), "call_seq",
                        "call_id", "url", "status", "body")
                .groupBy("request_id", "page")
                .agg(F.min_by(F.struct("url", "status", "body"),
                              _order("call_seq", "call_id")).alias("f")))
    error_rows = (stop.join(hard_4xx, (stop["request_id"] == hard_4xx["request_id"])
                            & (stop["stop_page"] == hard_4xx["page"]), "left")
                  .select(stop["request_id"], stop["stop_page"].alias("page"),
                          F.coalesce(F.col("f")["url"],
                                     F.concat(F.col("self_href"), F.lit("?page="),
                                              stop["stop_page"].cast("string"))).alias("url"),
                          F.col("f")["status"].alias("status"),
                          F.col("f")["body"].alias("body"),
                          F.when(F.col("f").isNotNull(),
                                 F.concat(F.lit("http_"), F.col("f")["status"].cast("string")))
                          .otherwise(F.lit("no_response")).alias("error")))

    ok_pages = (pages.join(stop.select("request_id", "stop_page"), "request_id", "left")
                .filter(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
                .join(heads.filter(F.col("start_status") != 204).select("request_id"),
                      "request_id", "left_semi")
                .select("request_id", "page", "url", F.lit(200).alias("status"), "body",
                        F.lit(None).cast("string").alias("error")))

    start = (req.join(heads, "request_id", "left")
             .select("request_id", F.lit(0).alias("page"), F.lit(None).cast("string").alias("url"),
                     F.when(F.col("start_status").isNotNull(),
                            F.col("start_status")).otherwise(F.col("post_status"))
                     .alias("status"),
                     F.when(F.col("start_status") == 204, F.lit(None).cast("string"))
                     .when(F.col("start_status").isNotNull(), F.col("handle_body"))
                     .otherwise(F.col("post_body")).alias("body"),
                     F.when(F.col("start_status").isNotNull(), F.lit(None).cast("string"))
                     .when(F.col("post_status").isNotNull(),
                           F.concat(F.lit("http_"), F.col("post_status").cast("string")))
                     .otherwise(F.lit("no_response")).alias("error")))
    later = ok_pages.unionByName(error_rows).join(req, "request_id", "left_semi")
    return start.unionByName(later)


def records_on_page(body: Column) -> Column:
    """How many records a page holds; -1 without a transactions array."""
    return F.coalesce(F.size(jsonudf.page_transactions(body)), F.lit(-1))


def report_manifest(requests: DataFrame, calls: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per request, what the handle declared against what actually arrived.

    ``complete`` holds for an empty (204) report, or when every declared page
    arrived exactly once as a kept page and the records add up to total_records.
    ``pages`` may give the declared pages, if they were landed before.
    """
    heads = session_heads(calls)
    pages = declared_pages(calls, heads) if pages is None else pages
    return manifest_of(requests, heads, pages.select("request_id", "page", records_on_page(F.col("body")).alias("n")))


def manifest_of(requests: DataFrame, heads: DataFrame, pages: DataFrame) -> DataFrame:
    """The manifest from report heads and the number of records ``n`` of each declared page."""
    got = (pages.groupBy("request_id")
           .agg(F.count("page").cast("int").alias("pages_received"),
                F.sum(F.when(F.col("n") >= 0, F.col("n")).otherwise(0)).cast("bigint")
                .alias("records_received")))
    req = requests.select("request_id").distinct()
    empty = F.col("start_status") == 204
    return (req.join(heads, "request_id", "left").join(got, "request_id", "left")
            .select("request_id",
                    F.when(F.col("has_handle"), F.col("report_id")).alias("report_id"),
                    "total_records", "page_limit", "total_pages",
                    F.coalesce("pages_received", F.lit(0)).alias("pages_received"),
                    F.coalesce("records_received", F.lit(0).cast("bigint"))
                    .alias("records_received"),
                    (F.coalesce(empty, F.lit(False))
                     | (F.coalesce(F.col("has_handle"), F.lit(False))
                        & F.col("total_pages").isNotNull()
                        & (F.coalesce("pages_received", F.lit(0)) == F.col("total_pages"))
                        & (F.coalesce("records_received", F.lit(0))
                           == F.col("total_records")))).alias("complete")))


def page_gaps(calls: DataFrame) -> DataFrame:
    """Page numbers each report's handle declared but that never arrived as a usable page."""
    heads = session_heads(calls).filter(F.col("has_handle") & F.col("total_pages").isNotNull())
    expected = heads.select("request_id",
                            F.explode(_page_numbers(F.col("total_pages"))).alias("page"))
    have = first_pages(calls).select("request_id", "page")
    return expected.join(have, ["request_id", "page"], "left_anti")


def parallel_page_fetch(calls: DataFrame) -> DataFrame:
    """All declared page URLs of each report, resolved independently of the link chain.

    The page list comes from the handle (``<self>?page=k``), so one report's
    pages spread over many tasks instead of being walked one by one.
    """
    heads = session_heads(calls).filter(F.col("has_handle") & F.col("total_pages").isNotNull()
                                        & F.col("self_href").isNotNull())
    wanted = (heads.select("request_id",
                           F.explode(_page_numbers(F.col("total_pages"))).alias("page"),
                           "self_href")
              .select("request_id", "page",
                      F.concat(F.col("self_href"), F.lit("?page="),
                               F.col("page").cast("string")).alias("url")))
    gets = calls.filter(F.col("method") == "GET").select(
        "request_id", "url", "call_seq", "call_id", "status", "body")
    ok = gets.filter((F.col("status") == 200) & _is_json_object(F.col("body")))
    order = _order("call_seq", "call_id")
    best = ok.groupBy("request_id", "url").agg(
        F.min_by(F.struct("status", "body"), order).alias("hit"))
    last = gets.groupBy("request_id", "url").agg(F.max_by("status", order).alias("last_status"))
    return (wanted.join(best, ["request_id", "url"], "left")
            .join(last, ["request_id", "url"], "left")
            .select("request_id", "page", "url",
                    F.coalesce(F.col("hit")["status"], F.col("last_status")).alias("status"),
                    F.col("hit")["body"].alias("body"),
                    F.when(F.col("hit").isNull(), F.lit("missing")).alias("error")))


def quarantine_bad_pages(calls: DataFrame) -> DataFrame:
    """Successful-status page responses whose bodies cannot be used, with the first failing check."""
    gets = distinct_calls(calls.filter((F.col("method") == "GET") & (F.col("status") == 200))
                          .select("call_id", "request_id", "body"))
    checks = jsonudf.json_fields(F.col("body"), tx="transactions",
                                 current="metadata.current_page", total="metadata.total_pages")
    c = F.col("c")
    int_re = r"^-?\d+$"
    reason = (F.when(~F.col("valid"), "unparsable")
              .when(~F.col("is_object"), "not_object")
              .when(F.coalesce(c["tx_kind"], F.lit("")) != "array", "no_transactions")
              .when((F.coalesce(c["current_kind"], F.lit("")) != "number")
                    | (F.coalesce(c["total_kind"], F.lit("")) != "number")
                    | ~c["current"].rlike(int_re) | ~c["total"].rlike(int_re), "bad_metadata")
              .when((c["current"].try_cast("decimal(38,0)") < 1)
                    | (c["current"].try_cast("decimal(38,0)") > c["total"].try_cast("decimal(38,0)")),
                    "page_out_of_range"))
    return (gets.select("call_id", "request_id", jsonudf.is_json(F.col("body")).alias("valid"),
                        _is_object_text(F.col("body")).alias("is_object"), checks.alias("c"))
            .select("call_id", "request_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def page_chain_order(spark, calls: DataFrame) -> DataFrame:
    """Follow each report's ``_links.next`` chain from the handle, one row per step.

    Step 1 is the handle's next link.  The page for a URL is the first GET by
    call_seq with that URL, status 200 and a JSON object body; its next link
    gives the following step.  The chain ends after a page without a next link,
    at a URL with no such page (``found`` false), or before a URL already
    visited.  Chains are walked by pointer doubling within each request, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    heads = session_heads(calls).filter(F.col("has_handle") & F.col("next_href").isNotNull())
    pages = (calls.filter((F.col("method") == "GET") & (F.col("status") == 200)
                          & _is_json_object(F.col("body")))
             .select("request_id", "url", "call_seq", "call_id",
                     F.from_json(F.col("body"), PAGE_META_SCHEMA).alias("meta"))
             .groupBy("request_id", "url")
             .agg(F.min_by(F.struct(F.col("meta")["metadata"]["current_page"].alias("cp"),
                                    F.col("meta")["_links"]["next"]["href"].alias("nx")),
                           _order("call_seq", "call_id")).alias("p"))
             .select("request_id", "url", F.col("p")["cp"].alias("current_page"),
                     F.col("p")["nx"].alias("next_url")))
    starts = heads.select("request_id", F.col("next_href").alias("start"))
    walked = walk_chains(spark, starts, pages.select("request_id", "url", "next_url"),
                         ["request_id"])
    return (walked.join(pages.withColumn("found", F.lit(True)), ["request_id", "url"], "left")
            .select("request_id", (F.col("pos") + 1).cast("int").alias("step"), "url",
                    F.coalesce("found", F.lit(False)).alias("found"),
                    F.col("current_page").cast("int").alias("current_page")))
