"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from pageloom.operators import calls as C
from pageloom.plans import links, reports

TABLES = ("report_requests", "report_calls", "link_origins", "link_calls", "index_specs",
          "db_indexes")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())


def test_dedupe_call_log_matches_sql(spark, base):
    cols, want = duck(base, C.DEDUPED_CALL_LOG_SQL)
    df = reports.dedupe_call_log(spark, base)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == want
