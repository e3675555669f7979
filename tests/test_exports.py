"""Exports read back unchanged; restarts and streams end equal to the batch results."""

import csv
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from pageloom.operators import flatten as FL
from pageloom.operators import links as L
from pageloom.operators import pages as P
from pageloom.plans import exports
from pageloom.session import local_path, run_folder
from pageloom.sources.tables import (read_link_calls, read_link_origins, read_report_calls,
                                     read_report_requests)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_write_csv_round_trip(spark, odd):
    out = run_folder(spark, "csv-test")
    result = {r.request_id: (r.header, r.lines) for r in exports.write_csv(spark, odd, out).collect()}
    records = P.page_records(read_report_calls(spark, odd))
    leaves = {}
    for r in FL.flatten_indexed(records).collect():
        leaves.setdefault(r.request_id, {}).setdefault((r.page, r.record_pos), {})
        if r.path is not None:
            leaves[r.request_id][(r.page, r.record_pos)][r.path] = r.value
    assert set(result) == set(leaves)
    for rid, recs in leaves.items():
        written = glob.glob(os.path.join(local_path(out), f"request_id={rid}", "*.txt"))
        assert written
        text = "".join(open(part, encoding="utf-8", newline="").read() for part in sorted(written))
        rows = list(csv.reader(io.StringIO(text)))
        header = sorted({p for rec in recs.values() for p in rec})
        assert rows[0] == header
        assert result[rid] == (",".join(f'"{h}"' if any(c in h for c in ',"\r\n') else h
                                        for h in header), len(recs))
        ordered = [recs[k] for k in sorted(recs)]
        assert len(rows) - 1 == len(ordered)
        for row, rec in zip(rows[1:], ordered):
            if header == [] or (len(header) == 1 and row == [""] and not rec):
                continue
            assert row == [rec.get(h) or "" for h in header]


def test_write_json_appends(spark, odd):
    out = run_folder(spark, "json-test")
    got = {r.request_id: r.lines for r in exports.write_json(spark, odd, out).collect()}
    counts = {r.request_id: r["count"] for r in
              P.page_records(read_report_calls(spark, odd)).groupBy("request_id").count().collect()}
    assert got == {k: 2 * v for k, v in counts.items()}


def test_link_crawl_export_matches_scan(spark, odd):
    out = run_folder(spark, "crawl-test")
    got = {(r.origin_id, r.hop) for r in exports.link_crawl_export(spark, odd, out).collect()}
    scan = L.link_scan(spark, read_link_origins(spark, odd), read_link_calls(spark, odd))
    want = {(r.origin_id, r.hop) for r in scan.filter("status between 200 and 299").collect()}
    assert got <= want and len(want - got) <= sum(
        1 for r in scan.filter("status between 200 and 299").collect() if r.body is None)
    again = {(r.origin_id, r.hop) for r in exports.link_crawl_export(spark, odd, out).collect()}
    assert again == got


def test_resume_equals_uninterrupted_scan(spark, odd):
    want = sorted(P.report_scan(read_report_requests(spark, odd),
                                read_report_calls(spark, odd)).collect())
    got = sorted(exports.resume_report_scan(spark, odd, run_folder(spark, "resume-test"))
                 .select("request_id", "page", "url", "status", "body", "error").collect())
    assert got == want


def test_resume_after_stops_inside_a_request(spark, odd):
    requests, calls = read_report_requests(spark, odd), read_report_calls(spark, odd)
    want = P.report_scan(requests, calls)
    longest = want.groupBy("request_id").count().orderBy(F.desc("count")).select(F.xxhash64("request_id")).first()[0]
    for stops in (((longest, 0),), ((longest, 1), (longest, 2), (longest, 2))):
        got = exports.resume_report_scan(spark, odd, run_folder(spark, "resume-inside"), stops)
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_exports_keep_reports_with_one_target_apart(spark, tmp_path):
    # Requests and pages made up for the test: two CSV reports share a target, one id looks like a number.
    body = lambda ids, page: json.dumps({"transactions": [{"id": i} for i in ids],
                                         "metadata": {"total_pages": 2, "current_page": page}})
    handle = '{"report_id":"r","metadata":{"total_records":4,"total_pages":2}}'
    calls, requests = [], []
    for n, (request, fmt) in enumerate((("007", "csv"), ("b", "csv"), ("c", "json"), ("none", "json"))):
        requests.append((request, fmt, "same"))
        calls.append((10 * n, request, 0, "POST", 201, handle))
        if request != "none":
            calls += [(10 * n + page, request, page, "GET", 200, body([n * 10 + page * 2, n * 10 + page * 2 + 1], page))
                      for page in (2, 1)]
        else:
            calls.append((10 * n + 1, request, 1, "GET", 200, '{"metadata":{"current_page":1}}'))
    names = "call_id long, request_id string, call_seq int, method string, status int, body string"
    spark.createDataFrame(calls, names).write.parquet(f"{tmp_path}/report_calls.parquet")
    spark.createDataFrame(requests, "request_id string, response_format string, target_path string").write.parquet(
        f"{tmp_path}/report_requests.parquet")
    out = run_folder(spark, "shared-target")
    for _ in range(2):
        written = {r.request_id: (r.target, r.written) for r in exports.export_report(spark, str(tmp_path), out).collect()}
    assert written == {"007": ("same.csv", True), "b": ("same.csv", True), "c": ("same.json", True), "none": ("same.json", False)}
    text = lambda folder: "".join(open(p).read() for p in sorted(glob.glob(f"{local_path(out)}/{folder}/*.txt")))
    assert text("csv/target=same.csv/request_id=007") == "id\n2\n3\n4\n5\n"
    assert text("csv/target=same.csv/request_id=b") == "id\n12\n13\n14\n15\n"
    assert sorted(text("json/target=same.json/request_id=c").split()) == sorted([f'{{"id":{i}}}' for i in range(22, 26)] * 2)
    lines = {r.request_id: (r.lines, r.distinct_lines) for r in exports.write_json(spark, str(tmp_path)).collect()}
    assert lines == {"007": (8, 4), "b": (8, 4), "c": (8, 4)}
    pages = {r.request_id for r in exports.write_json_pages(spark, str(tmp_path)).collect()}
    assert pages == {"007", "b", "c"}
    records = run_folder(spark, "records-and-errors")
    assert exports.page_records(spark, str(tmp_path), records).count() == 12
    assert [tuple(r) for r in exports.page_errors(spark, records).collect()] == [("none", 1, 31, "no_transactions")]


def test_batch_run_goes_on_where_it_stopped(spark, odd):
    out = run_folder(spark, "batch-again")
    first = sorted(map(str, exports.report_batch_run(spark, odd, out).collect()))
    lines = spark.read.text(f"{out}/export/json").count()
    assert sorted(map(str, exports.report_batch_run(spark, odd, out).collect())) == first
    assert spark.read.text(f"{out}/export/json").count() == lines


def test_batch_run_outcomes(spark, odd):
    rows = exports.report_batch_run(spark, odd, run_folder(spark, "batch-test")).collect()
    valid = {r.request_id: r.valid for r in exports.validate_requests(spark, odd).collect()}
    for r in rows:
        if not valid[r.request_id]:
            assert r.outcome == "invalid" and r.records == 0 and r.complete is None
        else:
            assert r.outcome == ("written" if r.records > 0 else "empty")
            assert (r.target is not None) == (r.outcome == "written")


def _nan_safe(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_batch_run_splits_each_page_once(spark, odd, monkeypatch):
    split = spark.sparkContext.accumulator(0)
    plain = P.jsonudf.page_transactions
    count = F.udf(lambda text: split.add(1) or text)
    monkeypatch.setattr(P.jsonudf, "page_transactions", lambda body: plain(count(body)))
    out = run_folder(spark, "batch-once")
    exports.report_batch_run(spark, odd, out).collect()
    assert split.value == spark.read.parquet(f"{out}/pages").count()
