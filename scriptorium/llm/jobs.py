"""The operators applied to whole tables.

Each function takes a session and the folder holding ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import (
    alignment, language_id, merkle, mixture, near_duplicates, neighbours, packing, quality_rules, quality_score, repeated_passages,
    toxicity, url_rules, web_archive,
)

#: Host, path and verdict: what to crawl of a few sites and languages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int = 4, part: int = 2) -> Column:
    """A part of the documents, by id, which a model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents")).drop("row")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and read its captures back through the index."""
    folder = fresh_dir(spark, "archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    copies = mixture.mix_copies(_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = language_id.learn_languages(docs.filter("not held_out"))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules, stored=True)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_score.learn_quality(docs.filter(~_held_out()), _table(spark, tables_dir, "labels"))
    scored = quality_score.score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens.

    ``tokenizer_dir`` (or the environment variable TOKENIZER_DIR) holds
    ``byte_bpe_50k.json``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how usual that is.

    ``tokenizer_dir`` (or the environment variable TOKENIZER_DIR) holds
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in the dataset's Merkle tree, checked against a copy
    of the documents in which every seventh one, by hash, has another length."""
    length = F.col("n_chars").cast("long")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, length + 1).otherwise(length)
    proofs = merkle.dataset_manifest(_table(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                                     copy={"n_chars": changed})
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         "folded_root", "verified")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned from labels not held out."""
    docs, held_out = _table(spark, tables_dir, "documents"), _held_out(5, 0)
    model = toxicity.learn_toxicity(docs.filter(~held_out), _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
