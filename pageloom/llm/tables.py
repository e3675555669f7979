"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pageloom.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read again.

    This cuts the lineage as a checkpoint does, in a fraction of the space.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows written as Parquet for the length of a ``with`` block, whose end removes their new folder."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
