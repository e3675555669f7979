"""Every stage of the corpus pipeline on odd documents; all texts are made up for the test."""
import random

import pytest

import corpus_pipeline

WORDS = "river stone cloud window garden paper silver morning travel simple letter music".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents of good and bad quality, some with insults, and odd ones without labels."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
        good, toxic = i % 4 != 0, i % 5 == 1
        if not good:
            words = [w.upper() + "$$$" for w in words]
        elif toxic:
            words[3] = "nitwit"
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(good), int(toxic and good)))
    clean = rows[2][1]
    long = " ".join(rng.choice(WORDS) + str(rng.randrange(10 ** 6)) for _ in range(60_000))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, long), (904, clean), (905, clean), (906, long[:-9] + " end")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in rows], COLUMNS).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_stages_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_quality(spark, docs, folder)
    kept = _ids(good)
    assert sum(i < 300 and i % 4 == 0 for i in kept) <= 3 and sum(i < 300 and i % 4 != 0 for i in kept) >= 215
    assert {903, 904, 905, 906} <= set(kept)
    clean = corpus_pipeline.drop_toxic(spark, good, folder)
    assert set(kept) - set(_ids(clean)) == {i for i in kept if i < 300 and i % 5 == 1}
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert set(_ids(clean)) - set(_ids(single)) == {904, 905, 906}
    texts = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, clean, folder).collect()}
    assert sorted(texts) == _ids(clean)
    assert texts[904].text == "" and texts[904].n_chars == 0 and texts[903].n_chars > 500_000
    assert len(texts[906].text.split()) <= 21
    for stage in (good, clean, single):
        assert stage.columns == docs.columns
    pieces = corpus_pipeline.pack_sequences(spark, single, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(_ids(single))
    assert pieces.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096


def test_stages_without_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
