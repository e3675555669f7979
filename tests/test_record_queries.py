"""Record-level queries against straightforward Python versions of their rules."""

import datetime as dt
import json
import re

import pytest
from pageloom.operators import pages as P
from pageloom.sources.tables import read_report_calls, read_report_requests
from tests import model as M


@pytest.fixture(scope="module")
def ctx(spark, base):
    calls_df = read_report_calls(spark, base)
    req_df = read_report_requests(spark, base)
    calls = M.load(base, "report_calls")
    requests = M.distinct_by(M.load(base, "report_requests"), "request_id")
    return calls_df, req_df, calls, requests, M.page_records(calls)


def _top(item, key):
    node = M.get(item, key)
    return None if node is None else node[0]


def _is_str(v):
    return isinstance(v, str) and not isinstance(v, M.Raw)


def _iso_day(v):
    if not _is_str(v) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})", v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).date()
    except ValueError:
        return None


def _date(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def test_envelopes_and_quarantine(ctx):
    calls_df, _, calls, _, _ = ctx
    env = {r.call_id: r for r in P.parse_envelopes(calls_df).collect()}
    bad = {r.call_id: r.reason for r in P.quarantine_bad_pages(calls_df).collect()}
    for c in M.distinct_by(calls, "call_id"):
        ok, v = M.parse(c["body"]) if c["body"] is not None else (False, None)
        assert env[c["call_id"]].parsed == (ok and M.is_obj(v))
        if c["method"] != "GET" or c["status"] != 200:
            assert c["call_id"] not in bad
            continue
        md = M.get(v, "metadata") if ok and M.is_obj(v) else None
        cp = M.int_of(M.get(md[0], "current_page")) if md else None
        tp = M.int_of(M.get(md[0], "total_pages")) if md else None
        tx = M.get(v, "transactions") if ok and M.is_obj(v) else None
        reason = ("unparsable" if not ok else "not_object" if not M.is_obj(v)
                  else "no_transactions" if tx is None or not isinstance(tx[0], list)
                  else "bad_metadata" if cp is None or tp is None
                  else "page_out_of_range" if cp < 1 or cp > tp else None)
        assert bad.get(c["call_id"]) == reason


def test_parallel_fetch_and_chain(spark, ctx):
    calls_df, _, calls, _, _ = ctx
    pages = {(r.request_id, r.page): (r.status, r.error)
             for r in P.parallel_page_fetch(calls_df).collect()}
    hs = M.heads(calls)
    for rid, h in hs.items():
        tp = M.total_pages(h)
        ok, v = M.parse(h["handle"]["body"]) if "handle" in h else (False, None)
        self_ = M.get(M.get(v, "_links")[0], "self") if ok and M.get(v, "_links") else None
        href = M.get(self_[0], "href") if self_ else None
        if tp is None or href is None:
            continue
        for k in range(1, tp + 1):
            assert (rid, k) in pages
    chain = {(r.request_id, r.step): (r.url, r.found, r.current_page)
             for r in P.page_chain_order(spark, calls_df).collect()}
    assert chain == M.page_chains(calls)
