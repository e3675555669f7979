"""Walking pointer chains (``next`` links) with pointer doubling.

A chain starts at a node and follows ``next`` until a node without a next link
or until it would revisit a node.  Walking hop by hop needs one round of jobs
per hop, so a chain of a million pages would need a million rounds.  Here the
successor function is doubled instead: ``J_k(u)`` is the node ``2^k`` steps
after ``u``, built with one self-join per level.  Each start's position range
``[0, 2^K)`` is then split top-down: a block ``(u, offset)`` of size ``2^(k+1)``
becomes ``(u, offset)`` and ``(J_k(u), offset + 2^k)``.  When one start reaches
the same node at the same level twice, the later block only revisits nodes and
is dropped, so a cycle is walked exactly once and the rows per level stay
bounded by the nodes a start can reach.  About ``2 * log2(longest chain)``
rounds in all, each a join keyed by the node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pageloom.session import checkpoint_root


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise a round; checkpoint every few rounds to cut lineage."""
    if round_no % 4 == 3:
        return df.checkpoint()
    df = df.persist()
    df.count()
    return df


def walk_chains(spark: SparkSession, starts: DataFrame, succ: DataFrame,
                scope: Sequence[str] = ()) -> DataFrame:
    """Positions of every node on every chain.

    ``starts``: ``scope..., start`` (one row per chain start).
    ``succ``: ``scope..., url, next_url`` with a null ``next_url`` ending a chain;
    targets without a row of their own are nodes that end their chain.
    Returns ``scope..., start, url, pos`` with ``pos`` 0 for the start, one row per
    node reached before the walk ends or would revisit a node.
    """
    checkpoint_root(spark)
    scope = list(scope)
    nodes = succ.select(*scope, "url", F.col("next_url").alias("to"))
    extra = (nodes.filter(F.col("to").isNotNull()).select(*scope, F.col("to").alias("url"))
             .unionByName(starts.select(*scope, F.col("start").alias("url"))).distinct()
             .join(nodes.select(*scope, "url"), [*scope, "url"], "left_anti")
             .select(*scope, "url", F.lit(None).cast("string").alias("to")))
    level = _keep(nodes.unionByName(extra), 0)
    sizes = (level.groupBy(*scope).count() if scope else level.groupBy().count())
    biggest = sizes.agg(F.max("count")).first()[0] or 1
    depth = max(1, math.ceil(math.log2(biggest + 1)))

    levels = [level]
    for k in range(1, depth):
        prev = levels[-1]
        live = prev.filter(F.col("to").isNotNull())
        if live.isEmpty():
            break
        hop = (live.alias("a")
               .join(prev.alias("b"),
                     [F.col(f"a.{c}") == F.col(f"b.{c}") for c in scope]
                     + [F.col("a.to") == F.col("b.url")])
               .select(*[F.col(f"a.{c}") for c in scope], F.col("a.url"), F.col("b.to")))
        levels.append(_keep(hop, k))

    seg = starts.select(*scope, "start", F.col("start").alias("url"),
                        F.lit(0).cast("bigint").alias("pos"))
    rounds = []
    for k in range(len(levels) - 1, -1, -1):
        jump = levels[k].filter(F.col("to").isNotNull())
        second = (seg.join(jump, [*scope, "url"])
                  .select(*scope, "start", F.col("to").alias("url"),
                          (F.col("pos") + F.lit(2 ** k)).alias("pos")))
        seg = _keep(seg.unionByName(second).groupBy(*scope, "start", "url")
                    .agg(F.min("pos").alias("pos")), k + depth)
        rounds.append(seg)
    result = seg.checkpoint()
    for df in levels + rounds:
        df.unpersist()
    return result
