"""The word index behind the archive's search.

An index is two tables that merges only append to.  ``words`` has one row per word of
each document that a merge brought, sorted by word, so that a search reads few row groups.
``documents`` lists these documents with their time and length.  A document sent
again has later entries, and only those of its newest message count, so the result
is the same for any split of the messages in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from scriptorium.functions.text import with_token_counts
from scriptorium.schemas import MESSAGE_ID
from scriptorium.session import shared_dir
from scriptorium.sinks.archive import _keyed_places, _newest, _with_texts

# How soon more occurrences of a word add little, and how much long documents are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def merge_into_index(spark: SparkSession, index_dir: str, messages: DataFrame) -> None:
    """Adds the newest record that ``messages`` have for each path.

    Words are written before their documents are listed, and words of unlisted
    documents are never read, so a merge that failed can be run again.
    """
    shared_dir(spark)
    merge = uuid.uuid4().hex
    places = _newest(_keyed_places(messages)).checkpoint(eager=True)
    # The outer generator keeps filters from being pushed below the counting.
    counted = with_token_counts(_with_texts(places, messages).select("path", "text"))
    # Read three times: to sample the ranges of words, to write them, and for the lengths.
    words = counted.select("path", F.inline_outer("counts")).where(F.col("word") != "").persist(StorageLevel.DISK_ONLY)
    try:
        words.select("word", "path", "n", F.lit(merge).alias("merge")) \
            .repartitionByRange("word", "path").sortWithinPartitions("word", "path") \
            .write.mode("append").parquet(f"{index_dir}/words")
        lengths = words.groupBy("path").agg(F.sum("n").alias("length"))
        places.join(lengths, "path", "left").select(
            "path", *MESSAGE_ID, "updated_at", F.lit(merge).alias("merge"), F.coalesce("length", F.lit(0)).cast("bigint").alias("length")) \
            .write.mode("append").parquet(f"{index_dir}/documents")
    finally:
        words.unpersist()


def _weighed(spark: SparkSession, index_dir: str, wanted: Column | None = None) -> DataFrame:
    documents = _newest(spark.read.parquet(f"{index_dir}/documents"), "merge", "length").select("path", "merge", "length")
    total, mean = documents.agg(F.count("*"), F.avg("length")).first()
    entries = spark.read.parquet(f"{index_dir}/words")
    entries = entries if wanted is None else entries.where(wanted)
    current = entries.join(documents, ["path", "merge"])
    # Counts n, which is never null, so that both uses of the entries need the same
    # columns and share one scan and one shuffle.
    holding = current.groupBy("word").agg(F.count("n").alias("holding"))
    rarity = F.log(1 + (total - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    return current.join(holding, "word").select("word", "path", "n", weight.alias("weight"))


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """``word, path, n, weight``: how often each current document has each of its
    words, and how much that says about the document (the BM25 weight)."""
    return _weighed(spark, index_dir)


def search_index(spark: SparkSession, index_dir: str, words: Sequence[str]) -> DataFrame:
    """``path, matched, score``: the current documents with any of ``words``, greatest
    summed weight first.  Reads the index alone, and of it only these words."""
    wanted = list(dict.fromkeys(words))
    if not wanted:
        raise ValueError("search_index needs at least one word")
    found = _weighed(spark, index_dir, F.col("word").isin(wanted))
    return found.groupBy("path").agg(F.count("*").alias("matched"), F.sum("weight").alias("score")).orderBy(F.desc("score"), "path")
