"""Topic positions: repeated deliveries, re-sent files, late messages and
consumer-group offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.messages import with_validation
from scriptorium.schemas import DEFAULT_KEY, DEFAULT_TOPIC, MESSAGE_ID
from scriptorium.sources.topic import MESSAGE_COLUMNS

# Offsets per bucket when a partition's messages are split for ordered scans.
OFFSET_BUCKET = 1 << 20


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """Every message once, with ``deliveries`` = how often it was delivered."""
    others = [c for c in MESSAGE_COLUMNS if c not in MESSAGE_ID]
    agg = messages.groupBy(*MESSAGE_ID).agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*MESSAGE_COLUMNS, "deliveries")


def distinct_positions(messages: DataFrame) -> DataFrame:
    """The read range as each message once, all stored columns kept."""
    return messages.dropDuplicates(MESSAGE_ID).select(*MESSAGE_COLUMNS)


def resend_history(messages: DataFrame) -> DataFrame:
    """Per producer key naming a file (not null, not the constant key):
    sends, valid sends and the first and last send time."""
    keyed = messages.where(F.col("key").isNotNull() & (F.col("key") != DEFAULT_KEY))
    checked = with_validation(keyed.select(*MESSAGE_ID, "key", "timestamp", "value"))
    narrow = checked.select(*MESSAGE_ID, "key", "timestamp",
                            F.col("reason").isNull().alias("valid")).dropDuplicates(MESSAGE_ID)
    return narrow.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.count_if("valid").alias("n_valid"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def late_messages(messages: DataFrame, allowed_delay_seconds: float = 60.0) -> DataFrame:
    """Messages whose timestamp lies more than the allowed delay before the
    latest timestamp already written earlier in their partition.

    ``prior_max`` is a running maximum in offset order.  A topic partition
    can hold a large share of all messages, so it is not scanned by one task:
    offsets are cut into buckets, each bucket's maximum is computed, a short
    running maximum over bucket maxima gives every bucket its starting
    value, and the per-message running maximum runs inside each bucket.
    """
    m = (messages.select(*MESSAGE_ID, "timestamp").dropDuplicates(MESSAGE_ID)
         .withColumn("bucket", F.floor(F.col("offset") / OFFSET_BUCKET)))
    part_key = ["topic", "partition"]
    bucket_max = m.groupBy(*part_key, "bucket").agg(F.max("timestamp").alias("bmax"))
    before = Window.partitionBy(*part_key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(*part_key, "bucket", F.max("bmax").over(before).alias("carry"))
    inside = (Window.partitionBy(*part_key, "bucket").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = m.withColumn("local_prior", F.max("timestamp").over(inside))
    joined = local.join(carried, [*part_key, "bucket"], "left")
    prior = joined.withColumn("prior_max", F.greatest("local_prior", "carry"))
    delay_us = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    late = prior.where(delay_us > int(allowed_delay_seconds * 1_000_000))
    return late.select("partition", "offset", "timestamp", "prior_max", delay_us.alias("delay_us"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """The commit in force per group and partition: greatest commit_time,
    ties broken by the greater offset.  Repeated commits do no harm."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed"))


def partition_ends(messages: DataFrame) -> DataFrame:
    """Per partition: smallest offset and end offset (largest + 1)."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))


def start_offsets(messages: DataFrame, commits: DataFrame, groups: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` resumes in each partition: its latest commit, else
    its reset policy ('earliest', 'latest'; 'none' fails the job)."""
    policy = groups.where(F.col("group_id") == group_id).select(F.max("auto_offset_reset")).scalar()
    ends = partition_ends(messages)
    mine = latest_commits(commits.where(F.col("group_id") == group_id)).drop("group_id")
    with_policy = ends.withColumn("auto_offset_reset", policy) \
        .join(mine, ["topic", "partition"], "left")
    reset = F.col("auto_offset_reset")
    start = (F.when(F.col("committed").isNotNull(), F.col("committed"))
             .when(reset == "earliest", F.col("first_offset"))
             .when(reset == "latest", F.col("end_offset"))
             .otherwise(F.raise_error(F.concat(
                 F.lit(f"consumer group {group_id} has no commit on partition "),
                 F.col("partition").cast("string"), F.lit(" and its reset policy is "),
                 F.coalesce(reset, F.lit("unknown")))).cast("bigint")))
    return with_policy.select("topic", "partition", start.alias("start_offset"))


def resume_from_commits(messages: DataFrame, commits: DataFrame, groups: DataFrame,
                        group_id: str) -> DataFrame:
    """The messages ``group_id`` reads next, each once:
    ``partition, offset, key, value, timestamp``."""
    starts = start_offsets(messages, commits, groups, group_id)
    # ``starts`` has one row per topic partition; the planner broadcasts it
    # when its measured size allows and shuffles otherwise.
    # Copies are removed only from what is still to be read.
    pending = messages.join(starts, ["topic", "partition"], "inner") \
        .where(F.col("offset") >= F.col("start_offset")).dropDuplicates(MESSAGE_ID)
    return pending.select("partition", "offset", "key", "value", "timestamp")


def consumer_lag(messages: DataFrame, commits: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group and partition: committed position, end offset, lag and the
    number of distinct messages still to read."""
    part = ["topic", "partition"]
    positions = (messages.select(*MESSAGE_ID).dropDuplicates(MESSAGE_ID)
                 .withColumn("bucket", F.floor(F.col("offset") / OFFSET_BUCKET)))
    buckets = positions.groupBy(*part, "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = positions.groupBy(*part).agg((F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("total"))
    # The report has a row for every group and partition, so each group meets
    # each partition once.
    every = counts.withColumn("all", F.lit(0)).join(groups.select("group_id", "auto_offset_reset", F.lit(0).alias("all")), "all")
    state = every.join(latest_commits(commits), ["group_id", *part], "left").withColumn(
        "bucket", F.floor(F.col("committed") / OFFSET_BUCKET))
    # Whole buckets behind a commit are summed; only the commit's own bucket
    # is looked at message by message.
    key = ["group_id", *part]
    later = Window.partitionBy(*part).orderBy(F.col("bucket").desc(), F.col("n").isNotNull().desc()).rowsBetween(Window.unboundedPreceding, 0)
    marks = state.where(F.col("committed").isNotNull()).select("group_id", *part, "bucket", "committed", F.lit(None).cast("bigint").alias("n"))
    none = F.lit(None)
    lined = buckets.select(none.cast("string").alias("group_id"), *part, "bucket", none.cast("bigint").alias("committed"), "n").union(marks)
    through = (lined.withColumn("through", F.sum("n").over(later)).where(F.col("committed").isNotNull())
               .select(*key, "through"))
    before = (positions.join(marks.select("group_id", *part, "bucket", "committed"), [*part, "bucket"])
              .where(F.col("offset") < F.col("committed")).groupBy(*key).agg(F.count(F.lit(1)).alias("before")))
    out = (state.join(through, key, "left").join(before, key, "left")
           .withColumn("behind", F.coalesce("through", F.lit(0)) - F.coalesce("before", F.lit(0))))
    reset = F.col("auto_offset_reset")
    pending = (F.when(F.col("committed").isNotNull(), F.coalesce("behind", F.lit(0)))
               .when(reset == "earliest", F.col("total"))
               .when(reset == "latest", F.lit(0)))
    return out.select("group_id", "partition",
                      F.col("committed").cast("bigint").alias("committed"),
                      F.col("end_offset").cast("bigint").alias("end_offset"),
                      (F.col("end_offset") - F.col("committed")).cast("bigint").alias("lag"),
                      pending.cast("bigint").alias("pending"))


def next_commits(read: DataFrame, group_id: str) -> DataFrame:
    """Commits that record ``read`` as consumed by ``group_id``: per
    partition, the offset after the last message read."""
    return read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")) \
        .select(F.lit(group_id).alias("group_id"), F.lit(DEFAULT_TOPIC).alias("topic"),
                F.col("partition").cast("int"), F.col("committed_offset").cast("bigint"),
                F.current_timestamp().alias("commit_time"))
