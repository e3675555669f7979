"""Jobs over logged tables that are folders of several files."""

import datetime as dt
import json

import pytest

from pageloom.plans import reports
from pageloom.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 1, 5, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A report of two pages, its request and an event list, all made up for the test."""
    base = str(tmp_path_factory.mktemp("tables"))
    meta = {"total_records": 3, "page_limit": 2, "total_pages": 2}
    item = lambda i, customer, amount: {
        "id": i, "status": "void" if i == 3 else "open", "amount": amount, "currency": "EUR",
        "customer": {"id": customer}, "created_at": "2026-01-02T00:00:00Z", "updated_at": "2026-01-03T00:00:00Z"}
    page = lambda n, items: json.dumps({"transactions": items, "metadata": meta | {"current_page": n}})
    bodies = [json.dumps({"report_id": "x", "metadata": meta}), page(1, [item(1, 7, 1.5), item(2, 7, 2.0)]),
              page(2, [item(3, 8, 4.0)]), None]
    calls = [(i, "r", i, "GET" if i else "POST", f"u?page={i}", 1, 200 if body else 503, None, body, NOON, NOON, 5)
             for i, body in enumerate(bodies)]
    request = ("r", "u", "all", "2026-01-01", "2026-01-31", *[None] * 7, "/exports/", None, NOON)
    events = json.dumps([{"id": 1, "event_id": 5, "at": "2026-01-01T00:00:00Z", "action": "add", "actor": {"id": 2}}])
    links = [(i, 1, 0, "l", 1, 200, None, None, events, NOON, NOON, 5) for i in range(2)]
    for name, rows in (("report_calls", calls), ("report_requests", [request] * 2), ("link_calls", links)):
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return base


def test_totals_by_month_of_merged_transactions(spark, folder):
    assert [tuple(r) for r in reports.transaction_totals_by_month(spark, folder).collect()] == [
        ("EUR", "2026-01", 3, 7.5, 1)]


def test_top_customers_of_merged_transactions(spark, folder):
    assert [tuple(r) for r in reports.top_customers(spark, folder).orderBy("rank").collect()] == [
        (1, 7, 2, 3.5), (2, 8, 1, 4.0)]
