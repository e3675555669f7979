"""Indexed JDBC publishing: plan the index DDL from specs, load in parallel, then index.

``index_plan`` decides per spec what publishing will do, as a pure DataFrame
computation over the wanted specs and the indexes already in the database.
``publish_jdbc`` loads a DataFrame with Spark's parallel JDBC writer and then
runs the planned ``CREATE INDEX`` statements through the driver's JDBC
connection (index DDL is metadata work for the database, not data work).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _norm(col) -> F.Column:
    return F.lower(F.trim(col))


def index_plan(specs: DataFrame, existing: DataFrame) -> DataFrame:
    """Per spec: 'create', 'skip', 'error' or 'invalid', with the trimmed column list.

    Names compare trimmed and case-insensitively.  A spec is invalid when its
    column list is empty or has a blank or repeated name.  An index exists when
    the database has one of that name on that table, or an earlier valid spec
    creates it; existence ignores the columns.  An existing index is skipped
    when ``if_exists`` is 'skip' and is an error otherwise (null means an
    unconditional create, which fails).
    """
    trimmed = F.transform("columns", lambda c: F.trim(c))
    lowered = F.transform("columns", lambda c: F.lower(F.trim(c)))
    invalid = ((F.size("columns") == 0)
               | F.exists("columns", lambda c: c.isNull() | (F.trim(c) == ""))
               | (F.size(F.array_distinct(lowered)) != F.size("columns")))
    s = specs.select("spec_id", _norm(F.col("table_name")).alias("t"),
                     _norm(F.col("index_name")).alias("i"),
                     F.array_join(trimmed, ",").alias("columns_text"),
                     _norm(F.col("if_exists")).alias("if_exists"), invalid.alias("invalid"))
    have = (existing.select(_norm(F.col("table_name")).alias("t"),
                            _norm(F.col("index_name")).alias("i")).distinct()
            .withColumn("in_db", F.lit(True)))
    earlier = Window.partitionBy("t", "i", "invalid").orderBy("spec_id")
    planned = (s.join(have, ["t", "i"], "left")
               .withColumn("first_valid", F.row_number().over(earlier) == 1))
    exists_already = F.coalesce(F.col("in_db"), F.lit(False)) | ~F.col("first_valid")
    action = (F.when(F.col("invalid"), "invalid")
              .when(exists_already & (F.col("if_exists") == "skip"), "skip")
              .when(exists_already, "error")
              .otherwise("create"))
    return planned.select("spec_id", action.alias("action"), "columns_text")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def publish_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str,
                 specs: DataFrame, existing: DataFrame, mode: str = "overwrite",
                 properties: dict | None = None, key_types: str | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Load ``df`` into ``table`` in parallel, then create the planned indexes on it.

    ``mode='overwrite'`` truncates rather than drops, so indexes already on the
    table survive.  ``key_types`` sets ``createTableColumnTypes`` so indexed
    string columns get an indexable type.  Specs for other tables are ignored.
    Returns the plan for this table; an 'error' action raises after loading.
    """
    props = dict(properties or {})
    writer = df if num_partitions is None else df.repartition(num_partitions)
    options = {"truncate": "true"}
    if key_types:
        options["createTableColumnTypes"] = key_types
    (writer.write.format("jdbc").options(url=url, dbtable=table, **props, **options)
     .mode(mode).save())
    mine = specs.filter(F.lower(F.trim("table_name")) == table.strip().lower())
    plan = index_plan(mine, existing).join(mine.select("spec_id", "index_name"), "spec_id")
    todo = plan.filter(F.col("action").isin("create", "error")).orderBy("spec_id").collect()
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for key, value in props.items():
        jprops.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        for row in todo:
            if row["action"] == "error":
                raise RuntimeError(f"index {row['index_name']!r} already exists on {table!r}")
            cols = ", ".join(_quote(c) for c in row["columns_text"].split(","))
            stmt.execute(f"CREATE INDEX {_quote(row['index_name'].strip())} "
                         f"ON {_quote(table)} ({cols})")
        stmt.close()
    finally:
        conn.close()
    return plan


# Reference SQL (DuckDB dialect) for the index plan over the specs and existing indexes.

INDEX_PLAN_SQL = """
WITH s AS (SELECT spec_id, lower(trim(table_name)) AS t, lower(trim(index_name)) AS i,
                  lower(trim(if_exists)) AS ie,
                  len(columns) = 0
                  OR len(list_filter(columns, lambda c: c IS NULL OR trim(c) = '')) > 0
                  OR len(list_distinct(list_transform(columns, lambda c: lower(trim(c)))))
                     <> len(columns) AS invalid,
                  array_to_string(list_transform(columns, lambda c: trim(c)), ',') AS columns_text
           FROM index_specs),
d AS (SELECT DISTINCT lower(trim(table_name)) AS t, lower(trim(index_name)) AS i
      FROM db_indexes),
p AS (SELECT s.*, d.t IS NOT NULL AS in_db,
             row_number() OVER (PARTITION BY s.t, s.i, s.invalid ORDER BY spec_id) = 1
             AS first_valid
      FROM s LEFT JOIN d ON s.t = d.t AND s.i = d.i)
SELECT spec_id,
       CASE WHEN invalid THEN 'invalid'
            WHEN (in_db OR NOT first_valid) AND ie = 'skip' THEN 'skip'
            WHEN in_db OR NOT first_valid THEN 'error'
            ELSE 'create' END AS action,
       columns_text
FROM p
"""
