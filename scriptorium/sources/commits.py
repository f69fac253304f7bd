"""Consumer offset state: committed offsets and group settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.schemas import COMMITS


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMMITS.fields])


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "group_id", "auto_offset_reset", "enable_auto_commit", "created_at")
