"""Cut-off bodies and reports without pages, on a small log made up for the test."""
import json

import pytest

from pageloom.operators import pages as P

SELF = "http://service/report/1"


def _handle(total):
    return json.dumps({"report_id": "1", "metadata": {"total_records": total, "page_limit": 1, "total_pages": total},
                       "_links": {"self": {"href": SELF}, "next": {"href": f"{SELF}?page=1"}}})


def _page():
    return json.dumps({"transactions": [{"id": 1}], "metadata": {"total_pages": 1, "current_page": 1},
                       "_links": {}})


@pytest.fixture(scope="module")
def log(spark):
    rows = [("a", 1, "POST", None, 201, _handle(1)), ("a", 2, "GET", f"{SELF}?page=1", 200, _page()[:60]),
            ("a", 3, "GET", f"{SELF}?page=1", 200, _page()), ("none", 4, "POST", None, 201, _handle(0))]
    made = [(i, r, i, m, u, 1, s, None, b, None, None, 5) for r, i, m, u, s, b in rows]
    return spark.createDataFrame(made, "call_id long, request_id string, call_seq int, method string, url string, "
                                       "attempt int, status int, fault string, body string, called_at timestamp, "
                                       "received_at timestamp, elapsed_ms int")


def test_cut_off_bodies_are_no_pages(spark, log):
    parsed = {r.call_id: r.parsed for r in P.parse_envelopes(log).collect()}
    assert parsed == {1: True, 2: False, 3: True, 4: True}
    fetched = P.parallel_page_fetch(log).collect()
    assert [(r.request_id, r.page, r.body, r.error) for r in fetched] == [("a", 1, _page(), None)]
    chain = [r for r in P.page_chain_order(spark, log).collect() if r.request_id == "a"]
    assert [(r.step, r.found, r.current_page) for r in chain] == [(1, True, 1)]


def test_reports_without_pages(spark, log):
    requests = log.select("request_id").distinct()
    scan = [(r.request_id, r.page) for r in P.report_scan(requests, log).collect()]
    assert sorted(scan) == [("a", 0), ("a", 1), ("none", 0)]
    assert P.page_gaps(log).count() == 0
