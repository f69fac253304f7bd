"""One author for all spellings of a name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.messages import distinct_messages, valid_records
from scriptorium.schemas import MESSAGE_ID
from scriptorium.shipping import ship_by_value


def merge_author_spellings(messages: DataFrame, name: str = "author") -> DataFrame:
    """``spelling, author, n`` for every value of the metadata ``name`` in any case.

    Spellings that differ only in Unicode composition, case and surrounding white
    space share one ``author``: the one that most messages have (then the first by
    code point), composed and trimmed.  ``n`` counts the messages with the spelling.
    Blank values are left out.  Unicode composition needs Python, which sees every
    distinct spelling once.
    """
    ship_by_value()
    under_name = F.map_filter("metadata", lambda key, _: F.lower(key) == name.lower())
    spellings = F.array_distinct(F.flatten(F.map_values(under_name)))
    stated = distinct_messages(valid_records(messages).select(*MESSAGE_ID, spellings.alias("spellings")))
    counted = stated.select(F.explode("spellings").alias("spelling")).groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    composed = F.pandas_udf(_composed, "author string, same string")
    known = counted.select("spelling", "n", composed("spelling").alias("c")).select("spelling", "n", "c.*").where("author <> ''")
    first = Window.partitionBy("same").orderBy(F.desc("n"), "spelling")
    return known.select("spelling", F.first("author").over(first).alias("author"), "n")


def _composed(spellings: pd.Series) -> pd.DataFrame:
    author = spellings.map(lambda s: unicodedata.normalize("NFC", s).strip()).astype(object)
    return pd.DataFrame({"author": author, "same": author.map(str.lower)})
