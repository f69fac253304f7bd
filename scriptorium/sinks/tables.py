"""Partitioned tables that tolerate reruns and replayed micro-batches.

A write touches only the partitions its rows fall in.  The rows already
stored there are read, combined with the new rows, de-duplicated on the
table key and written back with dynamic partition overwrite, so writing the
same rows again (or any overlapping subset) leaves the table unchanged.
The combined rows are checkpointed to the session's checkpoint folder
first, which cuts the read of the table out of the plan before its
partitions are replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.messages import quarantined
from scriptorium.operators.offsets import next_commits, resume_from_commits
from scriptorium.session import shared_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` (a folder holding data)."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(not st.getPath().getName().startswith((".", "_")) for st in fs.listStatus(hpath))


def upsert_partitions(rows: DataFrame, path: str, partition_by: list[str], key: list[str]) -> None:
    """Idempotent write of ``rows`` into the table at ``path``."""
    spark = rows.sparkSession
    shared_dir(spark)
    added = rows.dropDuplicates(key)
    combined = added
    if _exists(spark, path):
        stored = spark.read.parquet(path)
        touched = rows.select(*partition_by).distinct()
        # Only partitions the new rows fall in are read back (a semi join on
        # the partition columns prunes the rest).
        # A stored row gives way to a new one with its key.
        combined = (stored.join(touched, partition_by, "left_semi").join(added, key, "left_anti")
                    .select(*rows.columns).unionByName(added))
    merged = combined.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_doc_info_table(info: DataFrame, path: str) -> None:
    """Projected documents, partitioned by the UTC date of arrival and keyed
    by message position."""
    rows = info.withColumn(
        "arrival_date",
        F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / 86_400_000_000).cast("int")))
    upsert_partitions(rows, path, ["arrival_date"], ["partition", "offset"])


def read_doc_info_table(spark: SparkSession, path: str) -> DataFrame:
    cols = ["partition", "offset", "text", "resource_name", "author", "date_raw",
            "doc_format", "arrival_ts", "arrival_date"]
    return spark.read.parquet(path).select(*cols)


def resume_and_commit(messages: DataFrame, commits: DataFrame, groups: DataFrame, group_id: str,
                      out_dir: str, commits_dir: str) -> DataFrame:
    """Resumes ``group_id``: writes the messages it reads next to
    ``out_dir``, and only after that write succeeds appends the new commits
    to ``commits_dir``.  A failure before the commit makes the next run read
    the same messages again (at least once), never skip them.  Each run
    writes a folder of its own under ``out_dir`` and returns that run's messages."""
    read = resume_from_commits(messages, commits, groups, group_id)
    run_dir = f"{out_dir}/run={uuid.uuid4().hex}"
    read.write.parquet(run_dir)
    written = read.sparkSession.read.parquet(run_dir)
    next_commits(written, group_id).write.mode("append").parquet(commits_dir)
    return written


def write_quarantine(messages: DataFrame, path: str) -> None:
    """Appends every invalid message (key, value, position, timestamp,
    reason) to the quarantine table, partitioned by reason."""
    quarantined(messages).write.mode("append").partitionBy("reason").parquet(path)
