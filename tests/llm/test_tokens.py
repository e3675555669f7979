"""Round trips and library comparisons of everything that handles token ids."""
import os
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pageloom.llm import bpe, packing, tokenstore
from pageloom.llm.tokens import BYTE_LEVEL_SPLIT, read_tokenizer, text_encoder

ODD = ["", " ", "  a  b ", "a\n b", "\xa0x y", "it's 'll  don't", "<|endoftext|> a", "Σ ΑΣ", "x²y_z 12,345!",
       "日本語、テスト", "😀😀a!b?c--d", "word " * 3000, "zz" * 400, "été l'été\t\r\n"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD)] + [(90, None, "x"), (None, "no id", "x"), (3, ODD[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    definition = read_tokenizer(_path(name))
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    for text in ODD:
        assert text_encoder(definition).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_expressions_encode_and_decode(docs):
    ranks = bpe.read_ranks(_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode_documents(docs, ranks).collect():
        assert list(row.ids) == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_token_store_round_trip(spark, docs, tmp_path):
    definition = read_tokenizer(_path("byte_bpe_50k.json"))
    path = str(tmp_path / "store")
    tokenstore.write_token_store(docs, definition, path, end_id=0)
    rows = sorted(tokenstore.read_token_store(spark, path).collect(), key=lambda r: r.start)
    given = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    start = 0
    for row, (known, doc_id, text) in zip(rows, given, strict=True):
        ids = np.append(text_encoder(definition).encode(text), np.uint32(0)).astype("<u4")
        assert (row.id, row.start, bytes(row.ids)) == (doc_id if known else None, start, ids.tobytes())
        start += len(ids)
    tokenstore.write_token_store(docs.limit(0), definition, path + "-empty", end_id=0)
    assert tokenstore.read_token_store(spark, path + "-empty").count() == 0


def test_token_store_finds_documents_by_id(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenstore, "SHARD_IDS", 50)
    path = str(tmp_path / "a store")
    tokenstore.write_token_store(docs, read_tokenizer(_path("byte_bpe_50k.json")), path, end_id=0)
    everything = [tuple(r) for r in tokenstore.read_token_store(spark, path).collect()]
    for ids in ([3, 11, 90, 3, None, 50, -7, 10**12], [50], list(range(len(ODD)))):
        wanted = spark.createDataFrame([(i,) for i in ids], "doc_id long")
        found = [tuple(r) for r in tokenstore.find_documents(spark, path, wanted).collect()]
        assert sorted(found) == sorted(r for r in everything if r[0] is not None and r[0] in ids)


def test_perfect_hash_is_minimal_and_knows_foreign_keys():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    index = tokenstore.PerfectHash.build(keys)
    slots = index.slots(keys)
    assert sorted(slots) == list(range(len(keys)))
    stored = np.zeros(len(keys), "<u4")
    stored[slots] = tokenstore.fingerprint(keys)
    foreign = keys + 1
    foreign = foreign[~np.isin(foreign, keys)]
    at = index.slots(foreign)
    assert not ((at >= 0) & (stored[at] == tokenstore.fingerprint(foreign))).any()


def test_packing_covers_every_piece_once(docs):
    definition = read_tokenizer(_path("word_bpe_49k.json"))
    found = packing.pack(packing.token_pieces(docs, definition, 64, end_id=1), 64).collect()
    assert len({(r.doc_id, r.piece) for r in found}) == len(found) - docs.filter("doc_id = 3").count() + 1
    places = {}
    for row in found:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in found)
    assert len(places) <= total / 64 * 1.05 + 1
    null_text = next(r for r in found if r.doc_id == 90)
    assert (null_text.length, null_text.ids_crc32) == (1, crc32(np.array([1], "<u4").tobytes()))
    assert packing.pack(packing.token_pieces(docs.limit(0), definition, 64, end_id=1), 64).count() == 0
