"""Link-header jobs over ``<base_dir>/link_origins.parquet`` and ``link_calls.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import links as L
from pageloom.sources.tables import read_link_calls, read_link_origins


def link_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_scan(spark, read_link_origins(spark, base_dir), read_link_calls(spark, base_dir))


def fetch_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.fetch_json(read_link_origins(spark, base_dir), read_link_calls(spark, base_dir))


def link_header_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_header_parse(read_link_calls(spark, base_dir))


def link_chain_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_chain_resolve(spark, read_link_origins(spark, base_dir),
                                read_link_calls(spark, base_dir))


def link_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_cycles(spark, read_link_origins(spark, base_dir),
                         read_link_calls(spark, base_dir))


def link_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_records(link_scan(spark, base_dir))


def link_host_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.link_host_stats(read_link_calls(spark, base_dir))
