"""Numbering rows within groups without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.session import shared_dir


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                name: str = "line") -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its group by
    ``order_cols`` (which must order rows uniquely within a group).

    Rows are range-partitioned on (group, order), so a large group is spread
    over several consecutive partitions.  Each partition numbers its own
    rows; a small table of per-partition counts gives every group's rows
    the number of its rows in earlier partitions, added as an offset.  The
    partition assignment is checkpointed once, so the counts and the rows
    they offset come from the same placement.
    """
    shared_dir(df.sparkSession)
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()) \
        .checkpoint(eager=True)
    local = ranged.withColumn("_i", F.row_number().over(
        Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)))
    per_part = local.groupBy("_pid", *group_cols).agg(F.max("_i").alias("_c"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *group_cols,
                              F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    numbered = local.join(offsets, ["_pid", *group_cols], "left")
    return numbered.withColumn(name, (F.col("_i") + F.col("_before")).cast("bigint")) \
        .drop("_pid", "_i", "_before")
