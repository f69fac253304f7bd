"""Tokens and per-document word counts.

Words are what you get by splitting the text at every single space (U+0020)
or line feed.  Leading and repeated separators give empty words, which are
counted; trailing empty words are dropped; the empty text is one empty word
and a text of separators alone has none.  Tab, carriage return and other
spaces do not separate, and case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = " \n"
SEPARATOR_PATTERN = "[ \n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """ARRAY<STRING> of words in text order; null for a null text."""
    t = _col(text)
    seps = F.lit(SEPARATORS)
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == "", F.array(F.lit("")))
            .when(F.btrim(t, seps) == "", F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(t, seps), SEPARATOR_PATTERN, -1)))


def token_counts(sorted_tokens: Column | str) -> Column:
    """ARRAY<STRUCT<n BIGINT, word STRING>>: each distinct word with its count.

    ``sorted_tokens`` must be a column (not an expression) holding the
    document's words sorted, e.g. from ``with_token_counts``; each run of
    equal words becomes one entry whose length is the count.  Counting
    inside the row needs no shuffle, and the result is ordered by word.
    """
    s = _col(sorted_tokens)
    size = F.size(s)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
                      lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, i - 1)))
    ends = F.concat(F.slice(starts, 2, F.greatest(size, F.lit(1))), F.array(size + 1))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(
        (b - a).cast("bigint").alias("n"), F.element_at(s, a).alias("word")))
    return (F.when(s.isNull(), F.lit(None))
            .when(size == 0, F.array().cast("array<struct<n:bigint,word:string>>"))
            .otherwise(runs))


def with_token_counts(df: DataFrame, text: str = "text", out: str = "counts") -> DataFrame:
    """Adds ``out``: the word counts of ``text`` (see ``token_counts``).

    The sorted words are materialized as their own column first, so the
    counting lambdas read the array instead of recomputing it per element.
    """
    tmp = f"_{out}_sorted"
    return (df.withColumn(tmp, F.array_sort(tokenize(text)))
            .withColumn(out, token_counts(tmp)).drop(tmp))
