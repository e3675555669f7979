"""Health of the services from their call logs: retries, outcomes, latency and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions.timefmt import seconds_between, utc_date
from pageloom.sources.tables import distinct_calls


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def call_retry_stats(calls: DataFrame) -> DataFrame:
    """Per request: calls, retries, faults, client/server errors, total time and span."""
    s = F.col("status")
    return (distinct_calls(calls.select("call_id", "request_id", "attempt", "fault", "status",
                                        "elapsed_ms", "called_at"))
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 _count_if(F.col("attempt") > 1).alias("retries"),
                 _count_if(F.col("fault").isNotNull()).alias("faults"),
                 _count_if(s.between(400, 499)).alias("client_errors"),
                 _count_if(s.between(500, 599)).alias("server_errors"),
                 F.sum("elapsed_ms").cast("bigint").alias("elapsed_ms"),
                 seconds_between(F.min("called_at"), F.max("called_at")).alias("span_s")))


def status_summary(calls: DataFrame) -> DataFrame:
    """Per UTC day and method: calls by outcome."""
    s = F.col("status")
    return (distinct_calls(calls.select("call_id", "method", "status", "called_at"))
            .groupBy(utc_date(F.col("called_at")).alias("day"), "method")
            .agg(F.count(F.lit(1)).alias("calls"),
                 _count_if(s.between(200, 299)).alias("ok"),
                 _count_if(s.between(400, 499)).alias("client_errors"),
                 _count_if(s.between(500, 599)).alias("server_errors"),
                 _count_if(s.isNull()).alias("no_response")))


def _answered(calls: DataFrame) -> DataFrame:
    return distinct_calls(calls.filter(F.col("status").isNotNull())
                          .select("call_id", "method", "called_at", "elapsed_ms"))


def latency_percentiles(calls: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of elapsed_ms per method.

    pN is the smallest value with at least N% of the method's calls at or below
    it.  Calls are first counted per (method, elapsed_ms), so the ranking runs
    over distinct latencies rather than over every call.
    """
    hist = _answered(calls).groupBy("method", "elapsed_ms").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("method").orderBy("elapsed_ms")
    cum = hist.select("method", "elapsed_ms", F.sum("n").over(w).alias("cum"),
                      F.sum("n").over(Window.partitionBy("method")).alias("total"))

    def pct(q: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * q, F.col("elapsed_ms")))

    return (cum.groupBy("method")
            .agg(F.max("total").alias("calls"), pct(50).alias("p50"), pct(90).alias("p90"),
                 pct(99).alias("p99"), F.max("elapsed_ms").alias("max_ms")))


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of elapsed_ms per method and UTC day with bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    accuracy 10,000 its rank error is at most 1/10,000, far inside 0.01.
    """
    return (_answered(calls)
            .groupBy("method", utc_date(F.col("called_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("method", "day", "calls", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def latency_anomalies(calls: DataFrame, factor: int = 5) -> DataFrame:
    """Calls far slower than usual for their method and day, by a median/MAD rule.

    m is the group's lower median of elapsed_ms and d the lower median of
    ``|elapsed_ms - m|``; a call is flagged above ``m + factor * max(d, 1)``.
    Both medians come from per-value histograms, so they are exact.
    """
    answered = _answered(calls).withColumn("day", utc_date(F.col("called_at")))
    keys = ["method", "day"]

    def lower_median(df: DataFrame, value: str, name: str) -> DataFrame:
        hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy(*keys).orderBy(value)
        cum = hist.select(*keys, value, F.sum("n").over(w).alias("cum"),
                          F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
        return (cum.filter(F.col("cum") * 2 >= F.col("total"))
                .groupBy(*keys).agg(F.min(value).alias(name)))

    med = lower_median(answered, "elapsed_ms", "m")
    dev = (answered.join(med, keys)
           .select(*keys, F.abs(F.col("elapsed_ms") - F.col("m")).alias("dev")))
    mad = lower_median(dev, "dev", "d")
    return (answered.join(med, keys).join(mad, keys)
            .filter(F.col("elapsed_ms") > F.col("m") + F.lit(factor) * F.greatest("d", F.lit(1)))
            .select("call_id", "method", "day", "elapsed_ms", F.col("m").alias("median_ms")))


def late_arrivals(report_calls: DataFrame, link_calls: DataFrame,
                  late_after_s: int = 3600) -> DataFrame:
    """Per log and UTC day: rows, rows landing more than an hour late, and the worst delay.

    The delay is received_at minus called_at minus the call's own duration.
    """
    def one(df: DataFrame, name: str) -> DataFrame:
        return (distinct_calls(df.select("call_id", "called_at", "received_at", "elapsed_ms"))
                .select(F.lit(name).alias("log"), utc_date(F.col("called_at")).alias("day"),
                        (F.unix_micros("received_at") - F.unix_micros("called_at")
                         - F.col("elapsed_ms").cast("bigint") * 1000).alias("delay_us")))

    both = one(report_calls, "report").unionByName(one(link_calls, "link"))
    return (both.groupBy("log", "day")
            .agg(F.count(F.lit(1)).alias("calls"),
                 _count_if(F.col("delay_us") > late_after_s * 1_000_000).alias("late"),
                 F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_s")))


def failed_call() -> F.Column:
    """A failed call: no response, 401, 429 or a 5xx."""
    s = F.col("status")
    return s.isNull() | s.isin(401, 429) | s.between(500, 599)


def retry_outcomes(calls: DataFrame) -> DataFrame:
    """Failed calls labelled by whether the next attempt at the same call succeeded."""
    dc = distinct_calls(calls.select("call_id", "request_id", "method", "url", "attempt",
                                     "status", "fault", "elapsed_ms", "called_at"))
    failed = dc.filter(failed_call())
    success = (dc.filter(F.col("status").between(200, 299))
               .select("request_id", "method", F.col("url").alias("s_url"),
                       (F.col("attempt") - 1).alias("attempt"))
               .distinct().withColumn("ok", F.lit(1)))
    cond = ((failed["request_id"] == success["request_id"])
            & (failed["method"] == success["method"])
            & failed["url"].eqNullSafe(success["s_url"])
            & (failed["attempt"] == success["attempt"]))
    return (failed.join(success, cond, "left")
            .select(failed["call_id"], failed["method"], failed["attempt"], failed["status"],
                    failed["fault"], failed["elapsed_ms"],
                    F.coalesce("ok", F.lit(0)).alias("label")))


def retry_success_model(calls: DataFrame, prior: float = 2.0) -> DataFrame:
    """Probability that a failed call succeeds on its next attempt, learned from the log.

    The model is a smoothed rate table: the success rate of failed calls sharing
    the same method, failure kind and attempt number, shrunk towards the overall
    rate with ``prior`` pseudo-calls.  It is fitted and applied with grouped
    aggregates, so it scales with the log.
    """
    out = retry_outcomes(calls)
    kind = (F.when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.col("status").isNull(), F.lit("no_status"))
            .otherwise(F.col("status").cast("string")))
    feats = out.select("call_id", "label", "method", kind.alias("kind"),
                       "attempt")
    everything = Window.partitionBy()
    keys = ["method", "kind", "attempt"]
    cells = (feats.groupBy(*keys).agg(F.sum("label").alias("hits"),
                                      F.count(F.lit(1)).alias("n"))
             .withColumn("base", F.sum("hits").over(everything) / F.sum("n").over(everything))
             .select(*keys, ((F.col("hits") + F.lit(prior) * F.col("base"))
                             / (F.col("n") + F.lit(prior))).alias("p_success")))
    return (feats.join(cells, keys)
            .select("call_id", F.col("p_success").cast(T.DoubleType()).alias("p_success")))


# Reference SQL (DuckDB dialect) for the call statistics above, over the logged
# tables registered as views under their own names.

DEDUPED_CALL_LOG_SQL = """
SELECT DISTINCT ON (call_id) * FROM report_calls
"""

CALL_RETRY_STATS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM report_calls)
SELECT request_id,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE attempt > 1)::BIGINT AS retries,
       count(*) FILTER (WHERE fault IS NOT NULL)::BIGINT AS faults,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       sum(elapsed_ms)::BIGINT AS elapsed_ms,
       floor((epoch_us(max(called_at)) - epoch_us(min(called_at))) / 1000000)::BIGINT AS span_s
FROM c GROUP BY request_id
"""

STATUS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM report_calls)
SELECT CAST(timezone('UTC', called_at) AS DATE) AS day, method,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS no_response
FROM c GROUP BY ALL
"""

LATENCY_PERCENTILES_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) method, elapsed_ms FROM report_calls
           WHERE status IS NOT NULL),
r AS (SELECT method, elapsed_ms,
             row_number() OVER (PARTITION BY method ORDER BY elapsed_ms) AS rn,
             count(*) OVER (PARTITION BY method) AS n FROM c)
SELECT method, max(n)::BIGINT AS calls,
       min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 50)::INTEGER AS p50,
       min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 90)::INTEGER AS p90,
       min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 99)::INTEGER AS p99,
       max(elapsed_ms)::INTEGER AS max_ms
FROM r GROUP BY method
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT ON (call_id) 'report' AS log, called_at, received_at, elapsed_ms
           FROM report_calls),
l AS (SELECT DISTINCT ON (call_id) 'link' AS log, called_at, received_at, elapsed_ms
      FROM link_calls),
u AS (SELECT log, CAST(timezone('UTC', called_at) AS DATE) AS day,
             epoch_us(received_at) - epoch_us(called_at) - elapsed_ms::BIGINT * 1000 AS d
      FROM (SELECT * FROM r UNION ALL SELECT * FROM l))
SELECT log, day, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE d > 3600000000)::BIGINT AS late,
       floor(max(d) / 1000000)::BIGINT AS max_delay_s
FROM u GROUP BY ALL
"""
