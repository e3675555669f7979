"""Jobs over a folder of corpus tables: ``job(spark, base_dir)`` returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm import (bpe, embeddings, fingerprints, jaccard, neighbours, packing, quality, substrings,
                          tokenstore, toxicity, urls)
from pageloom.llm.tokens import read_tokenizer
from pageloom.session import run_folder

THRESHOLD = 0.3
SEQUENCE_LENGTH = 4096


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _share(parts: int):
    """Number from 0 to ``parts`` - 1 that splits ids into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(docs: DataFrame, score, held_out) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is never learned from."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels"), _share(4) != 2)
    return _scored(docs, model.score(F.col("text")), _share(4) == 2)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is never learned from."""
    docs = _table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels"), _share(5) != 0)
    return _scored(docs, model.score(F.col("text")), _share(5) == 0)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces with their place in a training sequence."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"),
                                  _tokenizer("word_bpe_49k.json"), SEQUENCE_LENGTH, end_id=1)
    return packing.pack(pieces, SEQUENCE_LENGTH)


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token store of all documents and read every document back."""
    path = run_folder(spark, "token-store")
    tokenstore.write_token_store(_table(spark, base_dir, "documents"),
                                 _tokenizer("byte_bpe_50k.json"), path, end_id=0)
    return tokenstore.read_token_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with its edited copy's and the next one's."""
    return fingerprints.edited_fingerprints(_table(spark, base_dir, "documents"))


URL_RULES = (urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"),
             urls.Rule("block", "example.org/en/1"), urls.Rule("allow", "com/fr/"),
             urls.Rule("block", "com/de/"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL by rule, or by trees that learn from the ruled URLs."""
    return urls.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors, for every vector."""
    return embeddings.near_duplicates(_table(spark, base_dir, "embeddings"))


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that links of 80 % shared word shingles connect, for every document."""
    return jaccard.shingle_links(_table(spark, base_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bpe.encode_documents(_table(spark, base_dir, "documents"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    left = substrings.without_repeats(_table(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("id") % 20 == 0)
