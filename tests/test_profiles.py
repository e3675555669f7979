"""Profiles, overlaps, latency statistics and the remaining streams against Python versions."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from pageloom.operators import calls as C
from pageloom.sources.tables import read_report_calls
from tests import model as M


@pytest.fixture(scope="module")
def ctx(spark, base):
    calls_df = read_report_calls(spark, base)
    calls = M.load(base, "report_calls")
    return calls_df, calls, M.page_records(calls)


def _widths(item, prefix=""):
    if M.is_obj(item):
        for k, v in item[1]:
            yield from _widths(v, prefix + k + "_")
    elif isinstance(item, list):
        yield prefix[:-1], len(item)
        for i, v in enumerate(item):
            yield from _widths(v, prefix + str(i) + "_")


def _answered(calls):
    return [c for c in M.distinct_by(calls, "call_id") if c["status"] is not None]


def test_latency_quantiles_and_anomalies(ctx):
    calls_df, calls, _ = ctx
    groups = defaultdict(list)
    for c in _answered(calls):
        groups[(c["method"], c["called_at"].astimezone(dt.timezone.utc).date())].append(c)
    for r in C.approx_latency_quantiles(calls_df).collect():
        vals = sorted(c["elapsed_ms"] for c in groups[(r.method, r.day)])
        assert r.calls == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v) / len(vals)
            at_most = sum(1 for x in vals if x <= v) / len(vals)
            assert v in vals and below <= q + 0.01 and at_most >= q - 0.01
    want = set()
    for key, cs in groups.items():
        vals = sorted(c["elapsed_ms"] for c in cs)
        m = vals[(len(vals) - 1) // 2]
        devs = sorted(abs(x - m) for x in vals)
        d = devs[(len(devs) - 1) // 2]
        for c in cs:
            if c["elapsed_ms"] > m + 5 * max(d, 1):
                want.add((c["call_id"], m))
    got = {(r.call_id, r.median_ms) for r in C.latency_anomalies(calls_df).collect()}
    assert got == want


def test_retry_model_beats_constant(ctx):
    calls_df, _, _ = ctx
    labels = {r.call_id: r.label for r in C.retry_outcomes(calls_df).collect()}
    preds = {r.call_id: r.p_success for r in C.retry_success_model(calls_df).collect()}
    assert set(preds) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in preds.values())
    rate = sum(labels.values()) / len(labels)
    mse = sum((preds[k] - y) ** 2 for k, y in labels.items()) / len(labels)
    base = sum((rate - y) ** 2 for y in labels.values()) / len(labels)
    assert mse <= base + 0.01
