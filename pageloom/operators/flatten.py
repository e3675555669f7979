"""Flattening of nested records into path/value leaves, and aligning them into wide rows.

Leaves are computed per record (a narrow, shuffle-free step); everything that
looks across records — discovering columns, profiling paths — is a Spark
aggregate over the exploded leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.functions import jsonudf

RECORD_KEYS = ("request_id", "page", "record_pos")


def with_leaves(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Attach each record's indexed-flattening leaves as an array column ``leaves``."""
    return records.withColumn("leaves", jsonudf.leaves_indexed(F.col(record_col)))


def explode_leaves(with_leaf_array: DataFrame, keys: Sequence[str], keep_empty: bool = True,
                   extra: Sequence[str] = ()) -> DataFrame:
    """One row per leaf; with ``keep_empty`` a record without leaves keeps one null row."""
    explode = F.explode_outer if keep_empty else F.explode
    return (with_leaf_array.select(*keys, *extra, explode("leaves").alias("leaf"))
            .select(*keys, *extra, F.col("leaf")["path"].alias("path"),
                    F.col("leaf")["value"].alias("value"), F.col("leaf")["kind"].alias("kind"),
                    F.col("leaf")["candidates"].alias("candidates")))


def count_leaves(rows: DataFrame, text: str, keys: Sequence[str] = (), detail: int = 3,
                 of_pages: bool = False) -> DataFrame:
    """Leaves of records, equal ones of a task combined, with their number as ``copies``.

    ``text`` names the column of records or, with ``of_pages``, of page bodies.  Leaves are told
    apart by ``keys`` and the first ``detail`` of path, kind and value, so far fewer rows than
    leaves reach the aggregates over them.  A record without leaves gives a null path.
    """
    jsonudf.ship_package()
    rows = rows.select(*keys, text)
    schema = T.StructType([rows.schema[key] for key in keys]
                          + [T.StructField(name, T.StringType()) for name in ("path", "kind", "value")[:detail]]
                          + [T.StructField("copies", T.LongType())])
    return rows.mapInArrow(jsonudf.leaf_counter(detail, of_pages), schema)


def flatten_indexed(records: DataFrame, keys: Sequence[str] = RECORD_KEYS,
                    record_col: str = "record") -> DataFrame:
    """Flatten every record into leaves named with array positions, as the CSV export does.

    Object members append ``key_``, array elements ``pos_``; the leaf name is the
    accumulated text minus its final ``_``.  When several leaves share a name the
    later one in document order wins, even a null.  A record without leaves gives
    one row with null path, value and kind.
    """
    return explode_leaves(with_leaves(records, record_col), keys).drop("candidates")


def flatten_collapsed(records: DataFrame, keys: Sequence[str] = RECORD_KEYS,
                      record_col: str = "record") -> DataFrame:
    """Flatten without positions: objects inside arrays merge, scalar arrays stay whole.

    Scalar elements of an array become one ``array`` leaf (its JSON text) under
    the bare last object key.  A record without leaves keeps one null row.
    """
    return (records.select(*keys, F.explode_outer(jsonudf.leaves_collapsed(F.col(record_col)))
                           .alias("leaf"))
            .select(*keys, F.col("leaf")["path"].alias("path"),
                    F.col("leaf")["value"].alias("value"), F.col("leaf")["kind"].alias("kind")))


def leaf_value(leaves: Column, name: str) -> Column:
    """Value of the leaf named exactly ``name`` in a leaf array (null when absent)."""
    return F.try_element_at(F.filter(leaves, lambda x: x["path"] == F.lit(name)), F.lit(1))["value"]


def widen(records: DataFrame, columns: Sequence[str], keys: Sequence[str] = RECORD_KEYS,
          record_col: str = "record") -> DataFrame:
    """Align records on a given column list: one row per record, absent paths as null.

    Each record's leaves are looked up by exact (case-sensitive) name inside its
    own row, so aligning needs no shuffle and no pivot, however many records.
    """
    leafy = with_leaves(records, record_col)
    return leafy.select(*keys, *[leaf_value(F.col("leaves"), c).alias(c) for c in columns])


def discover_columns(leaves: DataFrame, group: str = "request_id") -> DataFrame:
    """Per group, every distinct non-null path in code point order, numbered from 1.

    Spark compares strings by their UTF-8 bytes, which is code point order, so
    ``l_10`` sorts before ``l_2`` and ``ID`` before ``id``.
    """
    paths = leaves.filter(F.col("path").isNotNull()).select(group, "path").distinct()
    w = Window.partitionBy(group).orderBy("path")
    return paths.select(group, F.row_number().over(w).cast("int").alias("position"), "path")


def collision_audit(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Names that two or more leaves of one record produce, with the winning value."""
    return (explode_leaves(with_leaves(records), keys, keep_empty=False)
            .filter(F.col("candidates") >= 2)
            .select(*keys, "path", F.col("candidates").cast("int").alias("candidates"),
                    "value", "kind"))


def array_width_profile(records: DataFrame) -> DataFrame:
    """Every array location across records with how many there are and the longest length."""
    return (records.select(F.explode(jsonudf.array_widths(F.col("record"))).alias("a"))
            .groupBy(F.col("a")["array_path"].alias("array_path"))
            .agg(F.count(F.lit(1)).alias("arrays"),
                 F.max(F.col("a")["len"]).cast("int").alias("max_len"),
                 F.sum(F.when(F.col("a")["len"] == 0, 1).otherwise(0)).cast("bigint")
                 .alias("empty")))
