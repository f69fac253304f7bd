"""Document statistics over distinct valid messages.

Each statistic first projects every valid message to the few columns it
needs, removes repeated deliveries on that narrow projection, and then
aggregates.  Aggregations combine on the map side, so a key that holds a
large share of all documents (one file re-sent constantly) is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.dates import doc_year
from scriptorium.functions.metadata import media_type, metadata_value
from scriptorium.operators.messages import distinct_messages, doc_info, doc_info_columns, valid_records
from scriptorium.schemas import MESSAGE_ID

# The breakdowns the per-batch report prints, with the field each one groups by.
GROUPING_STATS = [("name", "resource_name"), ("author", "author"),
                  ("year", "doc_year"), ("format", "doc_format")]


def _narrow_info(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return doc_info(messages, text=False, extra=extra)


def doc_count(messages: DataFrame) -> DataFrame:
    """One row, ``n``: distinct valid messages (empty records included)."""
    ids = distinct_messages(valid_records(messages).select(*MESSAGE_ID))
    return ids.agg(F.count(F.lit(1)).alias("n"))


def count_by(info: DataFrame, column: Column | str, name: str) -> DataFrame:
    """Documents per value of ``column``; null is its own group."""
    return info.groupBy(F.col(column).alias(name) if isinstance(column, str) else column.alias(name)) \
        .agg(F.count(F.lit(1)).alias("n"))


def count_by_metadata_key(messages: DataFrame, name: str, alias: str = "value") -> DataFrame:
    """Documents per first value of metadata ``name`` (exact spelling)."""
    recs = valid_records(messages).select(*MESSAGE_ID, metadata_value("metadata", name).alias(alias))
    return count_by(distinct_messages(recs), alias, alias)


def count_by_name(messages: DataFrame) -> DataFrame:
    return count_by_metadata_key(messages, "resourceName", "resource_name")


def count_by_author(messages: DataFrame) -> DataFrame:
    return count_by_metadata_key(messages, "Author", "author")


def count_by_format(messages: DataFrame) -> DataFrame:
    return count_by_metadata_key(messages, "dc:format", "doc_format")


def count_by_year(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Documents per year as written in ``date``: 0 for no date, null for a
    malformed one (or a failed job when ``strict``)."""
    recs = valid_records(messages).select(
        *MESSAGE_ID, doc_year(metadata_value("metadata", "date"), strict).alias("doc_year"))
    return count_by(distinct_messages(recs), "doc_year", "doc_year")


def count_by_content_type(messages: DataFrame) -> DataFrame:
    """Documents per media type of ``Content-Type`` (covers plain text,
    which has no ``dc:format``)."""
    recs = valid_records(messages).select(
        *MESSAGE_ID, media_type(metadata_value("metadata", "Content-Type")).alias("media_type"))
    return count_by(distinct_messages(recs), "media_type", "media_type")


def count_by_author_year(messages: DataFrame) -> DataFrame:
    recs = valid_records(messages).select(
        *MESSAGE_ID, metadata_value("metadata", "Author").alias("author"),
        doc_year(metadata_value("metadata", "date")).alias("doc_year"))
    return (distinct_messages(recs).groupBy("author", "doc_year")
            .agg(F.count(F.lit(1)).alias("n")))


def stat_rows(info: DataFrame, *keys: str) -> DataFrame:
    """One row per document and statistic: ``(*keys, stat, group_key)``.

    ``doc_count`` has a null group key; the four breakdowns carry their key
    as text (the year as its decimal digits).
    """
    year_text = doc_year("date_raw").cast("string")
    entries = F.array(
        F.struct(F.lit("doc_count").alias("stat"), F.lit(None).cast("string").alias("group_key")),
        F.struct(F.lit("name").alias("stat"), F.col("resource_name").alias("group_key")),
        F.struct(F.lit("author").alias("stat"), F.col("author").alias("group_key")),
        F.struct(F.lit("year").alias("stat"), year_text.alias("group_key")),
        F.struct(F.lit("format").alias("stat"), F.col("doc_format").alias("group_key")),
    )
    return info.select(*keys, F.inline(entries))


def document_statistics(info: DataFrame, *keys: str) -> DataFrame:
    """All five statistics in one aggregation: ``(*keys, stat, group_key, n)``.

    ``info`` must already hold distinct documents.  One shuffle serves every
    breakdown, and partial aggregation keeps hot keys cheap.
    """
    return (stat_rows(info, *keys).groupBy(*keys, "stat", "group_key")
            .agg(F.count(F.lit(1)).alias("n")))


def batch_document_statistics(messages: DataFrame) -> DataFrame:
    """The statistics over a bounded read of the topic."""
    return document_statistics(_narrow_info(messages))


def with_window(info: DataFrame, length: str = "1 second", column: str = "arrival_ts") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the tumbling window (aligned
    to the UTC epoch) holding ``column``."""
    w = F.window(column, length)
    return info.withColumn("window_start", w.start).withColumn("window_end", w.end)


def windowed_document_statistics(messages: DataFrame, length: str = "1 second") -> DataFrame:
    """The statistics per tumbling window of arrival time; windows without a
    valid message give no rows, and late messages count in their own window."""
    info = with_window(_narrow_info(messages), length)
    return document_statistics(info, "window_start")


def windowed_stats(messages: DataFrame, length: str = "1 second") -> DataFrame:
    """Documents per tumbling window of arrival time."""
    info = with_window(_narrow_info(messages), length)
    return (info.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def windowed_count_by_author(messages: DataFrame, length: str = "1 second") -> DataFrame:
    info = with_window(_narrow_info(messages), length)
    return info.groupBy("window_start", "author").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_authors_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null authors per UTC hour (HyperLogLog++).

    The sketch is insensitive to repeated deliveries, so no deduplication
    shuffle is needed; each window's sketch is merged from per-task parts.
    """
    recs = valid_records(messages, "timestamp").select(
        F.window("timestamp", "1 hour").start.alias("window_start"),
        metadata_value("metadata", "Author").alias("author"))
    return (recs.groupBy("window_start")
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors_est")))


def preview(messages: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` distinct documents by (partition, offset), with all
    their projected fields, untruncated.

    The smallest positions are found on the message keys alone; only those
    few documents are then projected with their text.
    """
    recs = valid_records(messages, "timestamp")
    first_ids = (recs.select(*MESSAGE_ID).dropDuplicates(MESSAGE_ID)
                 .orderBy("partition", "offset", "topic").limit(rows))
    picked = recs.join(F.broadcast(first_ids), MESSAGE_ID, "left_semi")
    info = distinct_messages(picked.select("topic", *doc_info_columns(text=True)))
    return info.drop("topic").orderBy("partition", "offset")


def metadata_key_inventory(messages: DataFrame) -> DataFrame:
    """Per metadata name: documents having it, values under it, documents
    with several values and with an empty list."""
    sizes = valid_records(messages).select(
        *MESSAGE_ID, F.transform_values("metadata", lambda k, v: F.size(v)).alias("sizes"))
    per_doc = distinct_messages(sizes).select(F.explode("sizes").alias("name", "k"))
    return per_doc.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("k").cast("bigint").alias("n_values"),
        F.count_if(F.col("k") >= 2).alias("n_multi"),
        F.count_if(F.col("k") == 0).alias("n_empty"))


def malformed_dates(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Documents whose date is present but unreadable: ``partition, offset,
    key, resource_name, date_raw``.  ``strict`` fails the job on the first
    such document instead."""
    info = _narrow_info(messages, extra=("key",))
    bad = info.where(F.col("date_raw").isNotNull() & doc_year("date_raw", strict).isNull())
    return bad.select("partition", "offset", "key", "resource_name", "date_raw")
