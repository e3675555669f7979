"""Restoring disguised words against trying every reading; the words are made up for the test."""
import itertools
import random

import numpy as np
import pytest

from pageloom.llm import toxicity
from pageloom.llm.toxicity import TermFilter, ToxicityModel, restore, terms


@pytest.fixture(scope="module")
def cost():
    counts = np.bincount(toxicity._trigrams("the bold idiot told a silly tale to the old goblin " * 3),
                         minlength=toxicity._SIZE ** 3) + 0.02
    cube = counts.reshape([toxicity._SIZE] * 3)
    return -np.log(cube / cube.sum(axis=2, keepdims=True))


def _readings(word, cost):
    """Every reading with its price."""
    options = [toxicity._options(c, word[i - 1] if i else "", word[i - 2] if i > 1 else "") for i, c in enumerate(word)]
    for choice in itertools.product(*options):
        text = "".join(letter for letter, _ in choice)
        a = b = 0
        price = sum(p for _, p in choice)
        for c in [*(int(toxicity._SYMBOL[min(ord(c), 0x250)]) for c in text), 0]:
            price += float(cost[a, b, c])
            a, b = b, c
        yield price, text


@pytest.mark.parametrize("word", ["1d10t", "s.i.l.l.y", "gob|in", "iidioot", "b0ld-t@le", "old", "!", "7!", "a11 !", "t\xe9lé"])
def test_restored_word_is_the_likeliest(cost, word):
    found = {text: price for price, text in sorted(_readings(word, cost), reverse=True)}
    assert found[restore(word, cost)] == pytest.approx(min(found.values()))


def test_filter_changes_no_score(cost):
    rng = random.Random(2)
    weights = {"idiot": 2.0, "goblin": 1.5, "silly": 3.0, "sill-": 1.0, "gobli-": 0.5, "all": 1.2}
    admitted, alphabet = TermFilter(weights).admits, "idotslygbna" * 2 + "13057@$!|+-._'\" \xe9²½"
    skipped = 0
    for _ in range(20_000):
        word = rng.choice(["idiot", "goblin", "silly", "silliness", "all", "old"])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice([rng.choice(alphabet), word[at - 1:at]]) + word[at + rng.randrange(2):]
        word = word.strip()
        if not admitted(word):
            skipped += 1
            assert not weights.keys() & terms(word, cost), word
    assert skipped > 1000


def test_odd_documents(spark, cost):
    model = ToxicityModel(cost, {"idiot": 2.0, "goblin": 1.5}, slope=2.0, bias=-3.0)
    long = "harmless words " * 200_000
    rows = [(1, None), (2, ""), (3, "such an 1d10t, goblin"), (3, "such an 1d10t, goblin"), (4, long), (5, long + " i d i o t")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    scores = [(r.doc_id, r.new) for r in docs.select("doc_id", model.score(docs.text).alias("new")).collect()]
    assert scores[0][1] == scores[1][1] == scores[4][1] < scores[5][1] < scores[2][1] == scores[3][1]
