"""Bringing quarantined messages back to the topic.

Every run writes what became of the messages to a folder of its own and then
publishes the recovered ones.  A run that stopped in between is published by the next
one, into the same folder and with the same offsets, so no record is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.extract import extract_documents
from scriptorium.operators.messages import encode_records, quarantined, with_repair
from scriptorium.operators.ordering import number_rows
from scriptorium.schemas import MESSAGE_ID
from scriptorium.session import shared_dir
from scriptorium.sinks.tables import path_exists
from scriptorium.sinks.topic import next_batch_offset, publish
from scriptorium.streaming.common import batch_dir, write_batch


def recovered_messages(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Every invalid message with its ``outcome``: ``repaired``, ``reextracted`` from
    the file that its key names, or ``lost``, which keeps its value and reason.
    Null values are deletions, not faults, and left out."""
    repaired = with_repair(quarantined(messages).where(F.col("reason") != "null_value"))
    wanted = repaired.where(F.col("text").isNull()).select(F.col("key").alias("path"))
    found = extract_documents(files.join(wanted, "path", "left_semi")).where(F.col("error").isNull()) \
        .select(F.col("path").alias("key"), F.struct("text", "metadata").alias("file"))
    outcome = (F.when(F.col("text").isNotNull(), "repaired").when(F.col("file").isNotNull(), "reextracted").otherwise("lost"))
    rows = repaired.join(found, "key", "left").withColumn("outcome", outcome)
    again = F.col("outcome") == "reextracted"
    return rows.select(*MESSAGE_ID, "key", "timestamp", "reason", "outcome",
                       F.when(again, F.col("file.text")).otherwise(F.col("text")).alias("text"),
                       F.when(again, F.col("file.metadata")).otherwise(F.col("metadata")).alias("metadata"),
                       F.when(F.col("outcome") == "lost", F.col("value")).alias("value"))


def _finished(spark: SparkSession, root: str, run: int) -> bool:
    return path_exists(spark, f"{batch_dir(root, run)}/_SUCCESS")


def _runs(spark: SparkSession, out_dir: str) -> int:
    run = 0
    while _finished(spark, f"{out_dir}/messages", run):
        run += 1
    return run


def _publish_run(spark: SparkSession, out_dir: str, run: int) -> None:
    good = spark.read.parquet(batch_dir(f"{out_dir}/messages", run)).where(F.col("outcome") != "lost")
    places = number_rows(good.select(*MESSAGE_ID).withColumn("all", F.lit(0)), ["all"], MESSAGE_ID, "n")
    publish(encode_records(good, key_column="key").join(places, MESSAGE_ID), batch_dir(f"{out_dir}/topic", run), number="n",
            mode="overwrite", offset_base=next_batch_offset(spark, f"{out_dir}/topic", run), timestamp="timestamp")


def recover_quarantined(messages: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Recovers the invalid ones of ``messages`` and publishes them to ``out_dir/topic``
    with their key and time, so that they never displace a newer version.

    Messages recovered by an earlier run are left out; lost ones are tried again, as
    their files may be back.  Runs for one folder must not overlap."""
    spark = messages.sparkSession
    shared_dir(spark)
    run = _runs(spark, out_dir)
    if run and not _finished(spark, f"{out_dir}/topic", run - 1):
        _publish_run(spark, out_dir, run - 1)
    if run:
        earlier = spark.read.parquet(*[batch_dir(f"{out_dir}/messages", n) for n in range(run)])
        messages = messages.join(earlier.where(F.col("outcome") != "lost").select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    write_batch(recovered_messages(messages, files), f"{out_dir}/messages", run)
    _publish_run(spark, out_dir, run)


def read_recovered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All recovered messages, and those that the latest run still found lost."""
    last = _runs(spark, out_dir) - 1
    rows = spark.read.option("basePath", f"{out_dir}/messages").parquet(*[batch_dir(f"{out_dir}/messages", n) for n in range(last + 1)])
    return rows.where((F.col("outcome") != "lost") | (F.col("batch_id") == last)).drop("batch_id")
