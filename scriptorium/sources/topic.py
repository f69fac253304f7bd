"""Reading the document topic, bounded or as a stream.

Messages have the columns ``key, value, topic, partition, offset, timestamp,
timestamp_type``.  The Parquet transport is a folder (or file) of those
columns; the Kafka transport is Spark's Kafka source, selected by passing
``bootstrap_servers``.  Deliveries of one message share (topic, partition,
offset) and are identical; removing the copies is left to the caller, who
can do it on a narrow projection (see ``operators.messages``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.schemas import DEFAULT_TOPIC, MESSAGES

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
# How much of a backlog one batch of a stream takes.
FILES_PER_BATCH, OFFSETS_PER_BATCH = 100, 1_000_000


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGES.fields])


def _kafka_reader(reader, bootstrap_servers: str, topic: str):
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic))


def _kafka_columns(df: DataFrame) -> DataFrame:
    return _conform(df.withColumn("key", F.col("key").cast("string"))
                    .withColumnRenamed("timestampType", "timestamp_type"))


def spread(df: DataFrame, keys: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Repartitions a scan that yields fewer partitions than the cluster has
    cores (a table stored as one large row group is read by a single task).
    Wide scans are left as they are: there the scan itself spreads the work
    and an extra shuffle of raw rows would only cost.

    Without ``keys`` rows are dealt round-robin, which stays even when many
    rows share a key; Spark sorts before dealing, so a retried task gets the
    same rows.  ``keys`` hash-partitions instead, for unique keys only."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, *keys) if keys else df.repartition(want)
    return df


def offset_range_filter(start: Mapping[int, int] | None = None,
                        end: Mapping[int, int] | None = None) -> Column:
    """Predicate for per-partition offset bounds: start inclusive, end
    exclusive.  Partitions not named are unbounded on that side."""
    cond = F.lit(True)
    for bounds, op in ((start or {}, "ge"), (end or {}, "lt")):
        for part, off in bounds.items():
            bound = (F.col("offset") >= off) if op == "ge" else (F.col("offset") < off)
            cond = cond & (~(F.col("partition") == part) | bound)
    return cond


def read_topic(spark: SparkSession, path: str | None = None, *,
               start: Mapping[int, int] | None = None,
               end: Mapping[int, int] | None = None,
               bootstrap_servers: str | None = None,
               topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A bounded read of the topic, copies not yet removed.

    Offset bounds become a filter on ``partition`` and ``offset``, which the
    Parquet reader pushes down to skip row groups; on Kafka they become the
    source's starting and ending offsets.  A narrow Parquet scan is spread
    over the cluster (see ``spread``).
    """
    if bootstrap_servers:
        reader = _kafka_reader(spark.read, bootstrap_servers, topic)
        if start:
            reader = reader.option("startingOffsets", json.dumps(
                {topic: {str(p): int(o) for p, o in start.items()}}))
        if end:
            reader = reader.option("endingOffsets", json.dumps(
                {topic: {str(p): int(o) for p, o in end.items()}}))
        return _kafka_columns(reader.load())
    df = _conform(spark.read.parquet(path))
    if start or end:
        df = df.where(offset_range_filter(start, end))
    # Round-robin, not by position: the copies of one message may be a large
    # share of all rows and must not land in a single task.
    return spread(df)


def stream_topic_source(spark: SparkSession, path: str | None = None, *,
                        bootstrap_servers: str | None = None,
                        topic: str = DEFAULT_TOPIC,
                        starting: str = "earliest",
                        max_files_per_trigger: int | None = FILES_PER_BATCH,
                        max_offsets_per_trigger: int | None = OFFSETS_PER_BATCH) -> DataFrame:
    """The topic as an unbounded DataFrame.

    A backlog comes in batches of at most ``max_files_per_trigger`` message files,
    or ``max_offsets_per_trigger`` Kafka messages; None takes all at once.

    ``path`` is a folder of Parquet message files, or a single file inside
    a folder (the stream then watches the folder, filtered to that name).
    ``starting='latest'`` on Kafka is passed to the source; for the Parquet
    transport it is handled by ``streaming.topic``.
    """
    if bootstrap_servers:
        reader = _kafka_reader(spark.readStream, bootstrap_servers, topic)
        reader = reader.option("startingOffsets", starting)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _kafka_columns(reader.load())
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, glob = folder_and_glob(spark, path)
    # Subfolders such as batch_id=0 may appear later; they must not add columns.
    reader = reader.option("pathGlobFilter", glob) if glob else reader.option("recursiveFileLookup", "true")
    return _conform(reader.parquet(folder))


def folder_and_glob(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Streaming file sources watch folders; a single file is watched through
    its parent folder and a name filter.  A folder may be named like a file, as
    Spark writes tables."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and not _is_folder(spark, p):
        folder, _, name = p.rpartition("/")
        return folder, name
    return p, None


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
