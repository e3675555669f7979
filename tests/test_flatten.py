"""Flattening rules on hand-made records and on the logged reports."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pageloom.functions import jsontext as jt
from pageloom.functions import jsonudf
from pageloom.operators import flatten as FL
from pageloom.operators import pages as P
from pageloom.sources.tables import read_report_calls
from tests import model as M

# Hand-derived flattening cases: record, indexed result, collapsed result.
CASES = [
    ('{"id":1,"who":{"geo":{"cc":"PT"}}}', {"id": "1", "who_geo_cc": "PT"}, None),
    ('{"legs":[{"to":"A","fare":9},{"to":"B"}]}',
     {"legs_0_to": "A", "legs_0_fare": "9", "legs_1_to": "B"}, {"legs_to": "B", "legs_fare": "9"}),
    ('{"who":{"tags":["a","b"]}}', {"who_tags_0": "a", "who_tags_1": "b"}, {"tags": '["a","b"]'}),
    ('{"p":{"t":[1]},"q":{"t":[2]}}', {"p_t_0": "1", "q_t_0": "2"}, {"t": "[2]"}),
    ('{"m":[[1,2],[3]]}', {"m_0_0": "1", "m_0_1": "2", "m_1_0": "3"}, {"m": "[3]"}),
    ('{"m":[1,{"k":2},null,[7]]}', {"m_0": "1", "m_1_k": "2", "m_2": None, "m_3_0": "7"},
     {"m_k": "2", "m": "[1,null]"}),
    ('{"n":null,"e":[],"o":{}}', {"n": None}, None),
    ('{"a_b":1,"a":{"b":2}}', {"a_b": "2"}, None),
    ('{"a":{"b":2},"a_b":1}', {"a_b": "1"}, None),
    ('{"a_b":1,"a":{"b":null}}', {"a_b": None}, None),
    ('{"s":"{}","x.y":1.0,"id":1,"ID":2}', {"s": "{}", "x.y": "1.0", "id": "1", "ID": "2"}, None),
    ('{"":{"a":1}}', {"_a": "1"}, {"a": "1"}),
    ("5", {"": "5"}, None),
    ("{}", {}, None),
    ("[1,2]", {"0": "1", "1": "2"}, {"": "[1,2]"}),
    ('{"d":1,"d":NaN}', {"d": "NaN"}, None),
]


@pytest.mark.parametrize("record,indexed,collapsed", CASES)
def test_rules(record, indexed, collapsed):
    got = {k: v[0] for k, v in jt.leaves_indexed(jt.loads(record)).items()}
    assert got == indexed
    got = {k: v[0] for k, v in jt.leaves_collapsed(jt.loads(record)).items()}
    assert got == (collapsed if collapsed is not None else indexed)


def test_flatten_in_spark(spark):
    rows = [("r", 1, i, rec) for i, (rec, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id string, page int, record_pos int, record string")
    got = {}
    for r in FL.flatten_indexed(df).collect():
        got.setdefault(r.record_pos, {})
        if r.path is not None:
            got[r.record_pos][r.path] = r.value
    assert got == {i: case[1] for i, case in enumerate(CASES)}
    empty = [r for r in FL.flatten_indexed(df).collect() if r.record_pos == 13]
    assert len(empty) == 1 and empty[0].path is None


def test_widen_keeps_every_record(spark):
    rows = [("r", 1, 0, '{"id":1,"customer_id":5,"customer":{"id":7}}'), ("r", 1, 1, "{}"),
            ("r", 1, 2, '{"id":1,"customer_id":5,"customer":{"id":7}}')]
    df = spark.createDataFrame(rows, "request_id string, page int, record_pos int, record string")
    got = sorted(FL.widen(df, ["id", "customer_id", "ID"]).collect())
    assert [(r.id, r.customer_id, r.ID) for r in got] == [("1", "7", None), (None, None, None),
                                                           ("1", "7", None)]


def test_discover_columns_code_point_order(spark):
    rec = json.dumps({"l": list(range(11)), "ID": 1, "id": 2})
    df = spark.createDataFrame([("r", 1, 0, rec)], "request_id string, page int, record_pos int, record string")
    leaves = FL.flatten_indexed(df)
    got = [r.path for r in FL.discover_columns(leaves).orderBy("position").collect()]
    assert got == sorted(got) and got[:2] == ["ID", "id"] and got.index("l_10") < got.index("l_2")


def test_collision_audit(spark):
    rows = [("r", 1, 0, '{"customer_id":1,"customer":{"id":2}}'), ("r", 1, 1, '{"a":1,"a":2}')]
    df = spark.createDataFrame(rows, "request_id string, page int, record_pos int, record string")
    got = sorted((r.record_pos, r.path, r.candidates, r.value) for r in FL.collision_audit(df).collect())
    assert got == [(0, "customer_id", 2, "2"), (1, "a", 2, "2")]


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.text(alphabet="abc é\"\n", max_size=5))
trees = st.recursive(scalars, lambda kids: st.one_of(
    st.lists(kids, max_size=3),
    st.dictionaries(st.text(alphabet="xyz", min_size=1, max_size=2), kids, max_size=3)),
    max_leaves=12)


def _scalar_paths(v, prefix=""):
    if isinstance(v, dict):
        for k, x in v.items():
            yield from _scalar_paths(x, prefix + k + "_")
    elif isinstance(v, list):
        for i, x in enumerate(v):
            yield from _scalar_paths(x, prefix + str(i) + "_")
    else:
        yield prefix[:-1]


@settings(max_examples=200, deadline=None)
@given(trees)
def test_one_leaf_per_scalar_without_collisions(value):
    names = list(_scalar_paths(value))
    leaves = jt.leaves_indexed(jt.loads(json.dumps(value)))
    if len(names) == len(set(names)):
        assert sorted(leaves) == sorted(names)
    assert jt.dumps(jt.loads(json.dumps(value, ensure_ascii=False))) == json.dumps(
        value, ensure_ascii=False, separators=(",", ":"))


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.text(alphabet="xyz_", min_size=1, max_size=3), scalars, max_size=5))
def test_collapsed_leaves_flat_record_unchanged(value):
    leaves = jt.leaves_collapsed(jt.loads(json.dumps(value)))
    assert {k: v[0] for k, v in leaves.items()} == {
        k: jt.scalar_text(jt.loads(json.dumps(x))) for k, x in value.items()}


def test_flatten_reports_match_model(spark, base):
    calls_df = read_report_calls(spark, base)
    got = {}
    for r in FL.flatten_indexed(P.page_records(calls_df)).collect():
        got.setdefault((r.request_id, r.page, r.record_pos), {})
        if r.path is not None:
            got[(r.request_id, r.page, r.record_pos)][r.path] = (r.value, r.kind)
    calls = M.load(base, "report_calls")
    want = {(r["request_id"], r["page"], r["record_pos"]): M.flatten_indexed(r["item"])
            for r in M.page_records(calls)}
    assert got == want


def test_compact_text_is_kept_and_other_text_is_printed_anew():
    texts = ['{"a":[1.0,NaN,null],"a":"x y"}', '{"a": 1,\n"b":"\\u00e9 \\/"}', '"a\tb"', '{"a":1', None, '" "', " 1"]
    assert [jt.compact(text) for text in texts] == [texts[0], '{"a":1,"b":"é /"}', None, None, None, texts[5], None]


def test_results_of_many_texts_stay_in_their_rows(spark):
    rows = [(i, None if i % 7 == 0 else "{" if i % 7 == 1 else json.dumps({"n": i, "l": [i] * (i % 3)})) for i in range(1000)]
    table = spark.createDataFrame(rows, "i int, record string").coalesce(1)
    for i, leaves in table.select("i", jsonudf.leaves_indexed(F.col("record"))).collect():
        want = None if i % 7 < 2 else [("n", str(i), "number", 1)] + [(f"l_{k}", str(i), "number", 1) for k in range(i % 3)]
        assert (leaves and [tuple(leaf) for leaf in leaves]) == want


@pytest.mark.parametrize("detail", [1, 2, 3])
def test_equal_leaves_are_combined(spark, detail):
    texts = ['{"a": 1, "b": [true, null]}', '{"a": 1}', '{"a": "1"}', "{}", "7"]
    rows = [(f"r{i % 2}", i, 0, text) for i, text in enumerate(texts * 3)]
    records = spark.createDataFrame(rows, "request_id string, page int, record_pos int, record string").coalesce(1)
    parts = ["request_id", "path", "kind", "value"][:detail + 1]
    want = FL.flatten_indexed(records).groupBy(*parts).count().collect()
    counted = FL.count_leaves(records, "record", ["request_id"], detail).collect()
    assert sorted(map(repr, map(tuple, counted))) == sorted(map(repr, map(tuple, want)))
    pages = records.select("request_id", F.concat(F.lit('{"transactions": ['), "record", F.lit("]}")).alias("body"))
    from_pages = FL.count_leaves(pages, "body", ["request_id"], detail, of_pages=True).collect()
    assert sorted(map(repr, map(tuple, from_pages))) == sorted(map(repr, map(tuple, want)))


def test_leaf_values_follow_the_given_paths(spark):
    records = spark.createDataFrame([('{"a": {"b": 1.0}, "c": null, "d": "x"}',), ("{}",), ("{",)], "record string").coalesce(1)
    values = records.select(jsonudf.leaf_values(F.col("record"), ["d", "c", "a_b", "no"]).alias("v"))
    assert [r.v for r in values.collect()] == [["x", None, "1.0", None], [None] * 4, [None] * 4]
