"""URL filtering: explicit host and path rules, and boosted trees for all other URLs.

The trees judge a URL by lexical features alone and learn from labelled URLs.  Features,
rules, training and scoring are DataFrame and Spark ML operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters",
            "hyphens", "labels", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains where the path starts with the rule's."""

    verdict: str
    pattern: str  # host and path, like ``example.org/news``


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``verdict, pattern`` of the longest rule that fits; null where none does."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.pattern)):
        rule_host, slash, rest = rule.pattern.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{rule_host}")
                & path.startswith(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"),
                                      F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of a text in bits."""
    size = F.length(text).cast("double")
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    return F.coalesce(F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                                  lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c)))
                                  .otherwise(0.0)), F.lit(0.0))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds ``features`` to ``_url, _host, _path`` rows; ``suffixes`` has ``_suffix, _blocked``."""
    url = F.coalesce(F.col("_url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    values = {
        "length": F.length(url).cast("double"),
        "host_length": F.length("_host").cast("double"),
        "depth": count(F.col("_path"), "/[^/]"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count(url, "[?&][^&#=]+="),
        "hyphens": count(url, "-"),
        "labels": count(F.col("_host"), r"\."),
        "suffix_blocked": F.coalesce(F.col("_blocked"), F.lit(0.5)),
    }
    # At most one suffix for each of MAX_TRAINING_ROWS labelled URLs, hence safe to broadcast.
    joined = urls.withColumn("_suffix", F.substring_index("_host", ".", -1)).join(
        F.broadcast(suffixes), "_suffix", "left")
    named = joined.withColumns({f"_f_{name}": value for name, value in values.items()})
    inputs = [f"_f_{name}" for name in FEATURES]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named).drop(*inputs)


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Smoothed share of blocked URLs by the last part of the host."""
    return (labelled.groupBy(F.substring_index("_host", ".", -1).alias("_suffix"))
            .agg(((F.sum("_label") + 1) / (F.count("*") + 2)).alias("_blocked")))


def fit_trees(sample: DataFrame, suffixes: DataFrame) -> GBTClassificationModel | None:
    """Boosted trees from labelled URLs with ``_label`` 1 for blocked ones; no model without any."""
    rows = with_features(sample, suffixes).select("features", F.col("_label").cast("double").alias("label"))
    rows = rows.persist()
    try:
        if rows.isEmpty():
            return None
        return GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The trees learn from up to ``MAX_TRAINING_ROWS`` rows of ``labelled`` (``url``, ``blocked``
    0/1) or, without it, of the URLs that a rule decides.  URLs whose suffix occurs in none of
    them are allowed, as nothing speaks against them.  Null URLs and those without ``://`` have an empty host and path and
    are judged as any other; without anything to learn from, pages that no rule fits are allowed.
    """
    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    parsed = lambda df: df.withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
    ruled = parsed(urls).withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    if labelled is None:
        known = ruled.filter("_rule is not null").select(
            "_url", "_host", "_path", (F.col("_rule.verdict") == "block").cast("int").alias("_label"))
    else:
        known = parsed(labelled.filter("url is not null and blocked in (0, 1)").select(
            F.col("url").alias("_url"), F.col("blocked").cast("int").alias("_label")))
    known = known.orderBy(F.xxhash64("_url"), "_url").limit(MAX_TRAINING_ROWS).persist()
    suffixes = suffix_statistics(known)
    model = fit_trees(known, suffixes)
    if model is None:
        judged = ruled.withColumns({"prediction": F.lit(0.0), "_blocked": F.lit(0.0)})
    else:
        judged = model.transform(with_features(ruled, suffixes))
    learned = F.when((F.col("prediction") == 1) & F.col("_blocked").isNotNull(), "block").otherwise("allow")
    return judged.select(F.col("_id").alias(id_col), F.col("_host").alias("host"),
                         F.col("_path").alias("path"), F.col("_rule.pattern").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"))
