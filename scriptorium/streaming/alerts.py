"""Alerts for saved searches, raised as documents arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.metadata import metadata_value
from scriptorium.functions.text import tokenize
from scriptorium.operators.messages import with_validation
from scriptorium.schemas import MESSAGE_ID
from scriptorium.streaming.common import run_to_end, write_batch
from scriptorium.streaming.topic import deduplicated, topic_stream

TERM = ["name", "value"]


@dataclass(frozen=True)
class SavedSearch:
    """Matches documents that have all the words and, for every metadata name in
    ``conditions``, the given one among its values."""

    name: str
    words: Sequence[str] = ()
    conditions: Mapping[str, str] = field(default_factory=dict)


def _index(spark: SparkSession, searches: Sequence[SavedSearch]) -> DataFrame:
    """The searches by what they look for: a word (with a null name) or a metadata value."""
    if len({s.name for s in searches}) < len(searches):
        raise ValueError("saved searches need names of their own")
    rows = []
    for s in searches:
        terms = {(None, word) for word in s.words} | set(s.conditions.items())
        rows += [(*term, s.name, len(terms)) for term in terms]
    return spark.createDataFrame(rows, "name string, value string, search string, needed int")


def match_searches(records: DataFrame, searches: DataFrame) -> DataFrame:
    """``search, partition, offset, key, resource_name, arrival_ts`` for each match.

    All searches are matched at once: what a document has meets what the searches
    look for in one join, and a search that found all its terms matches."""
    words = F.transform(F.array_distinct(tokenize("text")), lambda w: F.struct(F.lit(None).cast("string").alias("name"), w.alias("value")))
    values = F.flatten(F.transform(F.map_entries("metadata"), lambda e: F.transform(
        F.array_distinct(e["value"]), lambda v: F.struct(e["key"].alias("name"), v.alias("value")))))
    place = [*MESSAGE_ID, "key", "resource_name", "arrival_ts"]
    terms = records.select(*MESSAGE_ID, "key", metadata_value("metadata", "resourceName").alias("resource_name"),
                           F.col("timestamp").alias("arrival_ts"), F.inline_outer(F.concat(words, values)))
    # The searches are a short list; the terms of a batch can be too many to broadcast.
    looked_for = F.broadcast(searches.withColumnsRenamed({"name": "wanted_name", "value": "wanted_value"}))
    same = F.col("name").eqNullSafe(F.col("wanted_name")) & (F.col("value") == F.col("wanted_value"))
    found = terms.join(looked_for, same).groupBy("search", "needed", *place).agg(F.count("*").alias("found"))
    return found.where(F.col("found") == F.col("needed")).select("search", *place[1:])


def stream_search_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, searches: Sequence[SavedSearch],
                         trigger: dict | None = None, bootstrap_servers: str | None = None, **limits: int | None) -> None:
    """Writes an alert for every search that an arriving valid message matches.

    Each message is matched once across restarts, and a batch that runs again
    replaces its own alerts."""
    stream = topic_stream(spark, source, checkpoint_dir, bootstrap_servers=bootstrap_servers, **limits)
    good = with_validation(deduplicated(stream, from_kafka=bootstrap_servers is not None)).where(F.col("reason").isNull())
    index = _index(spark, searches)

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(match_searches(df, index), f"{out_dir}/alerts", batch_id)

    run_to_end(good.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch_id")
