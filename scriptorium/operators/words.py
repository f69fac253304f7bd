"""Word-level statistics.

Words come from ``functions.tokenize``.  A document's word counts are built
inside its row (``functions.token_counts``), so only the compact
``(word, n)`` list of each distinct document is ever shuffled, never one row
per token occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.metadata import metadata_value
from scriptorium.functions.text import tokenize, with_token_counts
from scriptorium.operators.messages import distinct_messages, valid_records
from scriptorium.schemas import MESSAGE_ID


def tokenized(messages: DataFrame) -> DataFrame:
    """``partition, offset, tokens`` per distinct valid message."""
    recs = valid_records(messages).select(*MESSAGE_ID, tokenize("text").alias("tokens"))
    return distinct_messages(recs).select("partition", "offset", "tokens")


def _doc_counts(messages: DataFrame) -> DataFrame:
    recs = with_token_counts(valid_records(messages)).select(*MESSAGE_ID, "counts")
    return distinct_messages(recs)


def _explode_counts(df: DataFrame, *keep: str, col: str = "counts") -> DataFrame:
    """One row per (word, n) entry.  The outer generator is used because the
    plain one makes the optimizer infer a non-empty filter and push it below
    the projection, where it would recompute the counts."""
    return df.select(*keep, F.inline_outer(col)).where(F.col("n").isNotNull())


def word_counts_per_doc(messages: DataFrame) -> DataFrame:
    """``partition, offset, word, n``: occurrences of each word within each
    document.  Documents without words give no rows."""
    return _explode_counts(_doc_counts(messages), "partition", "offset") \
        .select("partition", "offset", "word", "n")


def corpus_word_counts(messages: DataFrame) -> DataFrame:
    """``word, n, n_docs`` over the whole corpus."""
    per_doc = _explode_counts(_doc_counts(messages))
    return per_doc.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"),
                                       F.count(F.lit(1)).alias("n_docs"))


def with_ranked_words(df: DataFrame, text: str = "text", out: str = "ranked") -> DataFrame:
    """Adds ``out``: the document's words with counts, ordered by count
    ascending, then word by code point (UTF-8 byte order)."""
    return with_token_counts(df, text, out).withColumn(out, F.array_sort(out))


def first_doc_words(messages: DataFrame) -> DataFrame:
    """``pos, word, n`` for the valid message with the smallest (partition,
    offset), least frequent first.  The document is chosen before
    tokenizing, so a first document without words gives no rows."""
    first = (valid_records(messages).select("partition", "offset", "text")
             .orderBy("partition", "offset").limit(1))
    ranked = with_ranked_words(first).select(F.posexplode_outer("ranked").alias("i", "wn")) \
        .where(F.col("wn").isNotNull())
    return ranked.select((F.col("i") + 1).cast("bigint").alias("pos"),
                         F.col("wn.word").alias("word"), F.col("wn.n").alias("n"))


def tokens_per_doc(messages: DataFrame) -> DataFrame:
    """``partition, offset, n_chars, n_tokens, n_empty, n_distinct``."""
    recs = valid_records(messages).select(*MESSAGE_ID, "text", tokenize("text").alias("t"))
    measured = recs.select(
        *MESSAGE_ID,
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.size("t").cast("bigint").alias("n_tokens"),
        F.size(F.filter("t", lambda w: w == "")).cast("bigint").alias("n_empty"),
        F.size(F.array_distinct("t")).cast("bigint").alias("n_distinct"))
    return distinct_messages(measured).drop("topic")


def keyword_search(messages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Documents whose words include every one of ``words`` exactly:
    ``partition, offset, key, resource_name, hits``."""
    wanted = list(dict.fromkeys(words))
    if not wanted:
        raise ValueError("keyword_search needs at least one word")
    wanted_arr = F.array(*[F.lit(w) for w in wanted])
    recs = valid_records(messages, "key").select(
        *MESSAGE_ID, "key", metadata_value("metadata", "resourceName").alias("resource_name"),
        tokenize("text").alias("t"))
    found = recs.where(F.size(F.array_except(wanted_arr, F.col("t"))) == 0)
    scored = found.select(*MESSAGE_ID, "key", "resource_name",
                          F.size(F.filter("t", lambda x: F.array_contains(wanted_arr, x)))
                          .cast("bigint").alias("hits"))
    return distinct_messages(scored).drop("topic")


def approx_distinct_words(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++).  Repeated deliveries add
    nothing to the sketch, so no deduplication is needed."""
    words = valid_records(messages).select(F.explode_outer(F.array_distinct(tokenize("text"))).alias("w"))
    return words.agg(F.approx_count_distinct("w", rsd).cast("double").alias("words_est"))


def frequent_words(messages: DataFrame, share: float = 0.001) -> DataFrame:
    """``word, n_est``: every word that makes up at least ``share`` of all words.

    One pass feeds a frequent-items sketch whose size depends on ``share``
    alone, so the vocabulary is neither held nor shuffled.  An estimate is never
    below the true count and at most a quarter of ``share`` of all words above
    it; words below three quarters of ``share`` are never reported.  ``share``
    must be at least 0.00002, as Spark's sketches hold a million words.
    """
    found = tokenized(messages).select(F.explode_outer("tokens").alias("w")).where(F.col("w").isNotNull())
    top = found.agg(F.count("w").alias("total"),
                    F.expr(f"approx_top_k(w, {round(2 / share)}, {round(12 / share)})").alias("top"))
    return (top.select("total", F.inline("top"))
            .where(F.col("count") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias("word"), F.col("count").alias("n_est")))


def token_count_quantiles(messages: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """``p, n_tokens_est``: approximate percentiles of words per document
    (Greenwald-Khanna summaries merged across tasks; rank error at most
    1/accuracy of the document count)."""
    sizes = tokens_per_doc(messages).select("n_tokens")
    probs = list(probabilities)
    est = sizes.agg(F.percentile_approx("n_tokens", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v"))
    return est.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("v").cast("bigint").alias("n_tokens_est"))
