"""Labelled training samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, eligible: Column,
                    max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with a 0/1 label: ``text, label`` for at most ``max_rows`` labelled ids.

    ``eligible`` filters the label rows.  Ids are taken in the order of a hash, so the
    sample is spread evenly and the same on every run.  An id labelled twice counts once,
    with the larger label; null ids, null labels and null texts are left out.
    """
    chosen = (labels.filter(eligible & F.col(id_col).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # At most max_rows pairs of an id and a label, hence safe to broadcast.
    return (texts.filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "_id")
            .select("text", "label"))
