"""Link-header chains and records against the brute-force model."""

import pytest

from pageloom.operators import links as L
from pageloom.sources.tables import read_link_calls, read_link_origins
from tests import model as M


@pytest.fixture(scope="module")
def link_logs(spark, base):
    return (read_link_origins(spark, base), read_link_calls(spark, base),
            M.load(base, "link_origins"), M.load(base, "link_calls"))


def test_link_scan_matches_model(spark, link_logs):
    o_df, c_df, origins, calls = link_logs
    got = sorted((r.origin_id, r.hop, r.url, r.status, r.body, r.error)
                 for r in L.link_scan(spark, o_df, c_df).collect())
    want = sorted(t[:6] for t in M.link_chains(origins, calls))
    assert got == want


def test_chain_endings_and_cycles(spark, link_logs):
    o_df, c_df, origins, calls = link_logs
    chains = M.link_chains(origins, calls)
    last = {}
    for t in chains:
        if t[0] not in last or t[1] > last[t[0]][1]:
            last[t[0]] = t
    got = {r.origin_id: (r.last_url, r.ending)
           for r in L.link_chain_resolve(spark, o_df, c_df).collect()}
    assert got == {k: (v[2], v[6]) for k, v in last.items()}
    cycles = {r.origin_id: r.loop_length for r in L.link_cycles(spark, o_df, c_df).collect()}
    assert set(cycles) == {k for k, v in last.items() if v[6] == "cycle"}


def test_link_header_cases(spark):
    rows = [(1, "https://h.test/a?p=1",
             '<https://h.test/a?p=2>; rel="next", </a?p=9>; REL=Last; title="x,y"'),
            (2, "https://h.test/b", "</b?p=2>; rel=next prev, <https://o.test/z>"),
            (3, "https://h.test/c", '<https://h.test/c?p=2>; rel="next", <https://h.test/c?p=2>; rel=next')]
    df = __import__("pyspark.sql", fromlist=["Row"])
    calls = spark.createDataFrame(
        [(i, u, lk, 200) for i, u, lk in rows], "call_id bigint, url string, link string, status int")
    got = sorted(tuple(r) for r in L.link_header_parse(calls).collect())
    assert got == [(1, "last", "https://h.test/a?p=9"), (1, "next", "https://h.test/a?p=2"),
                   (2, "next", "https://h.test/b?p=2"), (2, "prev", "https://h.test/b?p=2"),
                   (3, "next", "https://h.test/c?p=2")]
    del df


def test_fetch_json_and_records(spark, link_logs):
    o_df, c_df, origins, calls = link_logs
    resp = M.link_responses(calls)
    got = {r.origin_id: (r.status, r.error) for r in L.fetch_json(o_df, c_df).collect()}
    for o in origins:
        r = resp.get(o["url"])
        want = (None, "no_response") if r is None else (
            r["status"], None if 200 <= r["status"] <= 299 else f"http_{r['status']}")
        assert got[o["origin_id"]] == want
    recs = L.link_records(L.link_scan(spark, o_df, c_df)).collect()
    assert all(r.record_pos >= 0 for r in recs)
