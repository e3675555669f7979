"""Page selection, session replay and manifests against the brute-force model."""

import pytest

from pageloom.operators import pages as P
from pageloom.sources.tables import read_report_calls, read_report_requests
from tests import model as M


@pytest.fixture(scope="module")
def logs(spark, base):
    calls = M.load(base, "report_calls")
    requests = M.load(base, "report_requests")
    return (read_report_requests(spark, base), read_report_calls(spark, base), requests, calls)


def test_page_records_match_model(logs):
    req_df, calls_df, _, calls = logs
    got = {(r.request_id, r.page, r.record_pos): M.canon_text(r.record)
           for r in P.page_records(calls_df).collect()}
    want = {(r["request_id"], r["page"], r["record_pos"]): r["record"]
            for r in M.page_records(calls)}
    assert got == want


def test_report_scan_matches_model(logs):
    req_df, calls_df, requests, calls = logs
    got = sorted((r.request_id, r.page, r.url, r.status, r.body, r.error)
                 for r in P.report_scan(req_df, calls_df).collect())
    want = sorted(M.report_scan(requests, calls), key=lambda t: (t[0], t[1]))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        if w[5] == "no_response" and w[1] > 0:
            assert g[3:] == w[3:]
        else:
            assert g == w


def test_manifest_matches_model(logs):
    req_df, calls_df, requests, calls = logs
    got = {r.request_id: (r.report_id, r.total_records, r.page_limit, r.total_pages,
                          r.pages_received, r.records_received, r.complete)
           for r in P.report_manifest(req_df, calls_df).collect()}
    assert got == M.manifest(requests, calls)


def test_unique_pages_and_gaps(logs):
    _, calls_df, _, calls = logs
    first = M.first_pages(calls)
    got = {(r.request_id, r.page): r.call_id for r in P.unique_pages(calls_df).collect()}
    assert got == {k: v["call_id"] for k, v in first.items()}
    hs = M.heads(calls)
    want_gaps = set()
    for rid, h in hs.items():
        tp = M.total_pages(h)
        for k in range(1, (tp or 0) + 1):
            if (rid, k) not in first:
                want_gaps.add((rid, k))
    assert {(r.request_id, r.page) for r in P.page_gaps(calls_df).collect()} == want_gaps


def test_result_does_not_depend_on_partitioning(spark, logs):
    _, calls_df, _, _ = logs
    a = sorted(P.page_records(calls_df).collect())
    b = sorted(P.page_records(calls_df.repartition(13)).collect())
    assert a == b
