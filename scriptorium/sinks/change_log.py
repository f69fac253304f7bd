"""Version history of every document: when each version was in force, and what
changed from the one before.

The stored history has one narrow row per message, with digests in place of text and
metadata values.  New messages are appended, however late they are; versions follow
from the order of all messages when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.messages import distinct_messages, valid_records
from scriptorium.operators.ordering import number_rows
from scriptorium.schemas import DEFAULT_KEY, MESSAGE_ID


def add_to_history(history_dir: str, messages: DataFrame) -> None:
    """Appends the valid messages whose key names a document.  Adding a message
    again, after a failure or with a repeated delivery, changes nothing."""
    keyed = messages.where(F.col("key").isNotNull() & (F.col("key") != DEFAULT_KEY))
    values = F.transform(F.array_sort(F.map_keys("metadata")), lambda name: F.struct(
        name.alias("name"), F.sha2(F.to_json(F.element_at("metadata", name)), 256).alias("digest")))
    rows = valid_records(keyed, "key", "timestamp").select(
        *MESSAGE_ID, F.col("key").alias("path"), "timestamp", F.sha2("text", 256).alias("text"), values.alias("values"))
    distinct_messages(rows).write.mode("append").parquet(history_dir)


def read_versions(spark: SparkSession, history_dir: str) -> DataFrame:
    """``path, version, partition, offset, valid_from, valid_to, text_changed, changed_names``.

    A message that repeats the text and metadata of the one before it starts no
    version.  Messages meet their predecessors by number, so a document that is sent
    constantly is spread over many tasks.
    """
    order = ["timestamp", "partition", "offset", "topic"]
    sent = number_rows(distinct_messages(spark.read.parquet(history_dir)), ["path"], order, "place").checkpoint(eager=True)
    before = sent.select("path", (F.col("place") + 1).alias("place"), F.col("text").alias("old_text"), F.col("values").alias("old_values"))
    compared = sent.join(before, ["path", "place"], "left")
    started = compared.where((F.col("place") == 1) | (F.col("text") != F.col("old_text")) | (F.col("values") != F.col("old_values")))
    # What one of two messages has and the other hasn't, a changed value being both.
    differing = F.concat(F.array_except("values", "old_values"), F.array_except("old_values", "values"))
    names = F.array_sort(F.array_distinct(F.transform(differing, lambda entry: entry["name"])))
    versions = number_rows(started.select(
        "path", *order, (F.col("text") != F.col("old_text")).alias("text_changed"), names.alias("changed_names")), ["path"], order, "version")
    versions = versions.checkpoint(eager=True)
    after = versions.select("path", (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"))
    return versions.join(after, ["path", "version"], "left").select(
        "path", "version", "partition", "offset", F.col("timestamp").alias("valid_from"), "valid_to", "text_changed", "changed_names")
