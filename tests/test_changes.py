"""Change feed, stale exports, month ends, uncovered dates and linked tables against plain loops."""
import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from pageloom.plans import exports, reports
from tests import model as M

NEVER = dt.datetime.min.replace(tzinfo=dt.timezone.utc)


def _utc(value):
    return value and value.replace(tzinfo=dt.timezone.utc)


def _text(item, name):
    found = M.get(item, name)
    return found[0] if found and isinstance(found[0], str) and not isinstance(found[0], M.Raw) else None


def _amount(item):
    found = M.get(item, "amount")
    value = found[0] if found else None
    if not isinstance(value, str) or not isinstance(value, M.Raw) and not value.lstrip("+-").replace(".", "", 1).isdigit():
        return None
    return None if math.isnan(float(value)) else float(value)


def test_backfill_plan(spark, base):
    requests, calls = (M.load(base, name) for name in ("report_requests", "report_calls"))
    manifest = M.manifest(requests, calls)
    valid = {r.request_id for r in exports.validate_requests(spark, base).collect() if r.valid}
    wanted, covered = defaultdict(set), defaultdict(set)
    for r in M.distinct_by(requests, "request_id"):
        if r["request_id"] in valid:
            first, last = (dt.date.fromisoformat(r[c]).toordinal() for c in ("start_date", "end_date"))
            group = (r["lob"], r["date_type"] or "created_at")
            wanted[group] |= {first, last}
            if manifest[r["request_id"]][-1]:
                covered[group].update(range(first, last + 1))
    expected = set()
    for (lob, kind), ends in wanted.items():
        done = covered[lob, kind] | covered["all", kind]
        open_days = [d for d in range(min(ends), max(ends) + 1) if d not in done]
        for first in (d for d in open_days if d - 1 not in open_days):
            last = first
            while last + 1 in open_days:
                last += 1
            expected.add((lob, kind, dt.date.fromordinal(first), dt.date.fromordinal(last), last - first + 1))
    found = [tuple(r) for r in reports.backfill_plan(spark, base).collect()]
    assert set(found) == expected and len(found) == len(expected)


def _element_rows(item, table, position):
    if isinstance(item, list):
        for i, inner in enumerate(item):
            yield from _element_rows(inner, table, [*position, i])
        return
    fields, arrays = {}, []

    def gather(node, keys, name):
        if M.is_obj(node):
            members = [m for i, m in enumerate(node[1]) if m[0] not in [k for k, _ in node[1][i + 1:]]]
            for key, inner in members:
                gather(inner, [*keys, key], [*name, key])
        elif isinstance(node, list):
            arrays.append((node, keys))
        else:
            fields["_".join(name)] = M.canon(node)

    gather(item, table, [])
    yield "".join("/" + k.replace("~", "~0").replace("/", "~1") for k in table), ".".join(map(str, position)), fields
    for inner, keys in arrays:
        yield from _element_rows(inner, keys, position)


def test_relational_tables(spark, base):
    expected = Counter()
    for r in M.page_records(M.load(base, "report_calls")):
        for table, position, fields in _element_rows(r["item"], [], []):
            expected[table, r["request_id"], r["page"], r["record_pos"], position, repr(sorted(fields.items()))] += 1
    found = Counter()
    for r in exports.relational_tables(spark, base).collect():
        _, fields = M.parse(r.fields)
        found[r.table_path, r.request_id, r.page, r.record_pos, r.position,
              repr(sorted((k, M.canon(v)) for k, v in fields[1]))] += 1
    assert found == expected
