"""Pointer-doubling chain walks on hand-built graphs."""

from pageloom.operators.chains import walk_chains


def walk_by_hand(succ, start):
    out, url, pos, seen = {}, start, 0, set()
    while url is not None and url not in seen:
        seen.add(url)
        out[url] = pos
        url, pos = succ.get(url), pos + 1
    return out


def test_walks_match_hand_walk(spark):
    succ = {"a": "b", "b": "c", "c": "d", "d": "b",          # cycle entered at b
            "x": "x",                                        # self loop
            "m": "n", "n": "gone",                           # ends at a node without a row
            "p": "q", "q": None,                             # plain end
            "s": "c"}                                        # joins the a-chain's cycle
    starts = ["a", "x", "m", "p", "s", "lonely"]
    rows = [(k, v) for k, v in succ.items()]
    succ_df = spark.createDataFrame(rows, "url string, next_url string")
    starts_df = spark.createDataFrame([(s,) for s in starts], "start string")
    got = {}
    for r in walk_chains(spark, starts_df, succ_df).collect():
        got.setdefault(r.start, {})[r.url] = r.pos
    want = {s: walk_by_hand(succ, s) for s in starts}
    assert got == want


def test_long_chain_with_scope(spark):
    n = 300
    rows = [("r1", f"u{i}", f"u{i + 1}" if i < n - 1 else None) for i in range(n)]
    rows += [("r2", f"u{i}", f"u{(i + 1) % 7}") for i in range(7)]
    succ_df = spark.createDataFrame(rows, "request_id string, url string, next_url string")
    starts_df = spark.createDataFrame([("r1", "u0"), ("r2", "u3")], "request_id string, start string")
    got = {}
    for r in walk_chains(spark, starts_df, succ_df, ["request_id"]).collect():
        got.setdefault(r.request_id, {})[r.url] = r.pos
    assert got["r1"] == {f"u{i}": i for i in range(n)}
    assert got["r2"] == {f"u{(3 + i) % 7}": i for i in range(7)}
