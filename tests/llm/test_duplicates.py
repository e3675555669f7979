"""Joins, passage removal and fingerprints against brute force on small invented texts."""
import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from pageloom.llm import embeddings, fingerprints, jaccard, packing, substrings
from pageloom.llm.components import Forest, connected_components


def _documents():
    rng = random.Random(4)
    word = lambda: "w" + str(rng.randrange(3000))
    base = [word() for _ in range(120)]
    shared = [word() for _ in range(30)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(0, 90))]
        if i % 3 == 0:
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = word()
        if i % 4 == 0:
            words[10:10] = shared
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, "a b"), (103, "A  B"), (104, "x " * 60), (105, " ".join(base).upper()),
             (106, "ü\xa0y " * 25), (None, " ".join(base)), (7, rows[7][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in _documents()], "doc_id long, text string, n int")


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [4096, 7])
def test_shingle_links(docs, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    forest, sets = Forest(), [(i, _shingles(t)) for i, t in _documents() if i is not None]
    for i, a in sets:
        for j, b in sets:
            if a and b and i != j and 100 * len(a & b) >= 80 * len(a | b):
                forest.union(i, j)
    found = [r for r in jaccard.shingle_links(docs).collect() if r.doc_id is not None]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        (i, len(s), forest.find(i)) for i, s in sets)
    kept = [r.doc_id for r in jaccard.one_of_each_group(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({i for i, _ in sets if forest.find(i) == i})
    assert jaccard.shingle_links(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    seen, expected = {}, []
    order = sorted(_documents(), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    for i, text in order:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k:k + 20]), (i, k)) != (i, k):
                gone[k:k + 20] = True
        left = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        expected.append((str(i), len(words), int(gone.sum()), left))
    found = substrings.without_repeats(docs).collect()
    split = lambda text: b" ".join((text or "").encode().split()).decode()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, split(r.kept)) for r in found) == sorted(expected)
    assert substrings.strip_repeats(docs).columns == docs.columns
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(docs):
    order = sorted(((i is not None, i or 0, t or "") for i, t in _documents()), reverse=True)
    expected = []
    for k, (_, i, text) in enumerate(order):
        following, half = order[(k + 1) % len(order)][2], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        expected.append((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.edited_fingerprints(docs).collect()
    assert sorted((r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    long = [r.near_edited for r in found if r.n_chars > 400]
    assert 0.3 < np.mean(long) < 0.8
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 9])
def test_embedding_links(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(32)
    vectors = [*rng.standard_normal((80, 32)), *(centre + 0.1 * rng.standard_normal((40, 32))), *[centre] * 5]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [None] * 32), (204, []), (205, [1.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    forest = Forest()
    for a, b in zip(*np.nonzero(linked)):
        forest.union(int(a), int(b))
    expected = [(i, int(linked[i].sum()), forest.find(i), forest.find(i) == i) for i in range(len(rows))]
    expected += [(i, 0, i, True) for i, _ in odd]
    assert sorted(map(tuple, embeddings.near_duplicates(df).collect())) == expected
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(100, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect())
    assert found == {i: i // 20 * 20 for i in range(61) if i != 60}


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(8)
    sizes = rng.integers(1, 100, 300)
    packings = []
    for seed in range(2):
        bins = np.full(300, -1)
        packing.best_fit(sizes, rng.permutation(300), bins, [], 100)
        packings.append(bins)
    child = packing.crossover(sizes, *packings, 100, rng)
    assert (child >= 0).all() and np.bincount(child, weights=sizes).max() <= 100


def test_search_for_passages_keeps_no_window_whole():
    words = np.random.default_rng(1).integers(0, 5000, 200_000).astype("<u4")
    twice = pd.DataFrame({"doc": [3, 8], "start": [2, 0], "words": [words.tobytes()] * 2})
    tracemalloc.start()
    docs, starts = substrings.first_places(twice, 20)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for found, at in zip(docs, starts):
        assert (found == 3).all() and (at == np.arange(2, len(words) - 17)).all()
    assert most < 200 * 2 * len(words)
