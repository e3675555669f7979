"""Link-header list APIs from their call log: responses, chains, cycles and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.functions import jsonudf
from pageloom.functions.links import host_of, link_entries, next_link
from pageloom.sources.tables import distinct_calls
from pageloom.operators.chains import walk_chains

def responses(link_calls: DataFrame) -> DataFrame:
    """The response for each URL: its first answered call by called_at, then call_id.

    Connection resets have no status and are the failures a client retries, so
    only answered calls count.
    """
    answered = link_calls.filter(F.col("status").isNotNull())
    best = (answered.groupBy("url")
            .agg(F.min_by(F.struct("status", "link", "body", "call_id"),
                          F.struct("called_at", "call_id")).alias("r")))
    return best.select("url", F.col("r")["status"].alias("status"),
                       F.col("r")["link"].alias("link"), F.col("r")["body"].alias("body"),
                       F.col("r")["call_id"].alias("call_id"),
                       next_link(F.col("r")["link"], F.col("url")).alias("next_url"))


def _ok(status) -> F.Column:
    return status.between(200, 299)


def chains(spark: SparkSession, origins: DataFrame, link_calls: DataFrame) -> DataFrame:
    """Follow every origin's ``rel=next`` chain through the recorded responses.

    One row per origin and hop with ``url, status, error, next_url`` and, on the
    last row, ``ending`` ('end', 'cycle', 'http_error' or 'no_response') and, for
    a cycle, ``loop_hop``.  Only 2xx pages lead on.  Chains are walked once per
    distinct origin URL by pointer doubling, so rounds grow with the logarithm of
    the longest chain, not with its length.
    """
    resp = responses(link_calls).select("url", "status", "next_url").persist()
    succ = resp.select("url", F.when(_ok(F.col("status")), F.col("next_url")).alias("next_url"))
    starts = origins.select(F.col("url").alias("start")).distinct()
    walked = walk_chains(spark, starts, succ).join(resp, "url", "left")
    last = walked.groupBy("start").agg(F.max("pos").alias("last_pos"))
    positions = walked.select("start", F.col("url").alias("next_url"),
                              F.col("pos").alias("loop_hop"))
    status, nxt = F.col("status"), F.col("next_url")
    is_last = F.col("pos") == F.col("last_pos")
    ending = (F.when(~is_last, F.lit(None).cast("string"))
              .when(status.isNull(), "no_response")
              .when(~_ok(status), "http_error")
              .when(nxt.isNull(), "end")
              .otherwise("cycle"))
    error = (F.when(status.isNull(), "no_response")
             .when(~_ok(status), F.concat(F.lit("http_"), status.cast("string"))))
    chain = (walked.join(last, "start")
             .join(positions, ["start", "next_url"], "left")
             .select("start", "pos", "url", "status", "next_url", ending.alias("ending"),
                     F.when(ending == "cycle", F.col("loop_hop")).cast("int").alias("loop_hop")))
    return (origins.select("origin_id", F.col("url").alias("start"))
            .join(chain, "start")
            .select("origin_id", F.col("pos").cast("int").alias("hop"), "url", "status",
                    error.alias("error"), "next_url", "ending", "loop_hop"))


def link_scan(spark: SparkSession, origins: DataFrame, link_calls: DataFrame) -> DataFrame:
    """Every page of every origin's chain once, hop 0 being the origin URL itself."""
    chain = chains(spark, origins, link_calls)
    bodies = responses(link_calls).select("url", "body")
    return (chain.join(bodies, "url", "left")
            .select("origin_id", "hop", "url", "status", "body", "error"))


def fetch_json(origins: DataFrame, link_calls: DataFrame) -> DataFrame:
    """One recorded response per row of a URL table, with an error code and a JSON check."""
    resp = responses(link_calls).select("url", "status", "body")
    status = F.col("status")
    return (origins.select("origin_id", "url").join(resp, "url", "left")
            .select("origin_id", "url", "status", "body",
                    F.when(status.isNull(), "no_response")
                    .when(~_ok(status), F.concat(F.lit("http_"), status.cast("string")))
                    .alias("error"),
                    F.coalesce(jsonudf.is_json(F.col("body")), F.lit(False)).alias("parsed")))


def link_header_parse(link_calls: DataFrame) -> DataFrame:
    """Every raw Link header as one row per relation type with an absolute target."""
    calls = distinct_calls(link_calls.filter(F.col("link").isNotNull())
                           .select("call_id", "url", "link"))
    return (calls.select("call_id", F.explode(link_entries(F.col("link"), F.col("url")))
                         .alias("e"))
            .select("call_id", F.explode(F.col("e")["rels"]).alias("rel"),
                    F.col("e")["target"].alias("target"))
            .distinct())


def link_chain_resolve(spark: SparkSession, origins: DataFrame,
                       link_calls: DataFrame) -> DataFrame:
    """Per origin: pages answered, the last URL, and why the chain ended."""
    chain = chains(spark, origins, link_calls)
    return (chain.groupBy("origin_id")
            .agg(F.sum(F.when(F.col("status").isNotNull(), 1).otherwise(0)).cast("int")
                 .alias("pages"),
                 F.max_by(F.struct("url", "ending"), "hop").alias("last"))
            .select("origin_id", "pages", F.col("last")["url"].alias("last_url"),
                    F.col("last")["ending"].alias("ending")))


def link_cycles(spark: SparkSession, origins: DataFrame, link_calls: DataFrame) -> DataFrame:
    """Chains that loop back to an already visited page: where the loop starts and its length."""
    chain = chains(spark, origins, link_calls)
    return (chain.filter(F.col("ending") == "cycle")
            .select("origin_id", F.col("next_url").alias("loop_url"), "loop_hop",
                    (F.col("hop") - F.col("loop_hop") + 1).cast("int").alias("loop_length")))


def link_records(scan: DataFrame) -> DataFrame:
    """Records of the 2xx pages of a link scan: array elements, or the whole body."""
    return (scan.filter(_ok(F.col("status")))
            .select("origin_id", "hop", F.posexplode(jsonudf.body_records(F.col("body")))
                    .alias("record_pos", "record"))
            .select("origin_id", "hop", F.col("record_pos").cast("int").alias("record_pos"),
                    "record"))


def link_host_stats(link_calls: DataFrame) -> DataFrame:
    """Per API host: calls, connection resets, errors, pages and mean latency."""
    s = F.col("status")
    return (distinct_calls(link_calls.select("call_id", "url", "fault", "status", "elapsed_ms"))
            .groupBy(host_of(F.col("url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum(F.when(F.col("fault") == "connection_reset", 1).otherwise(0))
                 .cast("bigint").alias("resets"),
                 F.sum(F.when(s >= 400, 1).otherwise(0)).cast("bigint").alias("errors"),
                 F.sum(F.when(_ok(s), 1).otherwise(0)).cast("bigint").alias("pages"),
                 F.avg("elapsed_ms").alias("mean_elapsed_ms")))


# Reference SQL (DuckDB dialect) over the logged tables registered as views.

LINK_HOST_STATS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM link_calls)
SELECT lower(regexp_extract(url, '://([^/]*)', 1)) AS host,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE fault = 'connection_reset')::BIGINT AS resets,
       count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS pages,
       avg(elapsed_ms)::DOUBLE AS mean_elapsed_ms
FROM c GROUP BY 1
"""

LINK_HEADER_PARSE_SQL = r"""
WITH c AS (SELECT DISTINCT ON (call_id) call_id, url, link FROM link_calls
           WHERE link IS NOT NULL),
e AS (SELECT call_id, url, unnest(regexp_extract_all(link, '<[^>]*>[^<]*')) AS entry FROM c),
p AS (SELECT call_id, url, regexp_extract(entry, '^<([^>]*)>', 1) AS target,
             regexp_extract(regexp_replace(entry, '^<[^>]*>', ''),
                            '(?i)(?:^|;)\s*rel\s*=\s*("[^"]*"|[^;,]*)', 1) AS raw
      FROM e),
w AS (SELECT call_id,
             CASE WHEN starts_with(target, '/')
                  THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1) || target
                  ELSE target END AS target,
             unnest(string_split_regex(lower(trim(replace(raw, '"', ''))), '\s+')) AS rel
      FROM p)
SELECT DISTINCT call_id, rel, target FROM w WHERE rel <> ''
"""
