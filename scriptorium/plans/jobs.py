"""Named queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``doc_files``, ``topic_messages``, ``consumer_commits``,
``consumer_groups``, one Parquet file each) and returns a DataFrame.  Jobs
that write (ingest, dumps, topics, tables, streams) write into a fresh
folder under the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.dates import doc_year as year_of
from scriptorium.functions.metadata import metadata_value as first_value
from scriptorium.functions.metadata import render_record as render
from scriptorium.operators import authors, extract, files as file_ops, messages as msg, offsets, stats, subjects, words
from scriptorium.operators.parsers import parse_first_pdf_stream
from scriptorium.plans import ingest, report
from scriptorium.schemas import DEFAULT_KEY, DEFAULT_TOPIC, MESSAGE_ID
from scriptorium.session import fresh_dir
from scriptorium.sinks import archive, change_log, recovery, search_index, tables, text_dump, topic as topic_sink
from scriptorium.sources.commits import read_commits, read_groups
from scriptorium.sources.files import read_file_table, regular_files as direct_children, scan_directory as scan
from scriptorium.sources.topic import MESSAGE_COLUMNS, read_topic as read_messages
from scriptorium.streaming import alerts, topic as topic_streams
from scriptorium.streaming.alerts import SavedSearch

# The folder the document scanner drops new files into: the default
# directory for the ingest and scan jobs.
INBOX = "file:/srv/scanner/inbox"
# The consumer group of the statistics job: default for resuming.
STATS_GROUP = "doc-stats"
# Words looked up by the default keyword search.
DEFAULT_KEYWORDS = ("Zada", "zei,")
# What the alerts job looks for unless told otherwise.
SAVED_SEARCHES = (SavedSearch("word", ["we"]), SavedSearch("scans", conditions={"resourceName": "scan.pdf"}),
                  SavedSearch("old-pdf", ["we"], {"dc:format": "application/pdf; version=1.4"}))
VIEW_NAME = "DocInformationDataFrame"


def _topic(tables_dir: str) -> str:
    return f"{tables_dir}/topic_messages.parquet"


def _messages(spark: SparkSession, tables_dir: str, start: Mapping[int, int] | None = None,
              end: Mapping[int, int] | None = None) -> DataFrame:
    return read_messages(spark, _topic(tables_dir), start=start, end=end)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_file_table(spark, f"{tables_dir}/doc_files.parquet")


# --- files --------------------------------------------------------------

def scan_directory(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """Files a scan of the folder sees (any depth), hidden, underscore and empty files skipped."""
    return scan(_files(spark, tables_dir), directory)


def regular_files(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """The folder's direct children among the scanned files, with their base name."""
    return direct_children(_files(spark, tables_dir), directory)


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full text (or an error) of every file, type detected from the bytes."""
    return extract.extract_text(_files(spark, tables_dir))


def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, size, media type and embedded properties of every file."""
    return extract.extract_metadata(_files(spark, tables_dir))


def extract_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and metadata of every file from one pass over its bytes."""
    return extract.extract_documents(_files(spark, tables_dir))


def quarantine_failed_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the files whose extraction fails, with the reason, to a
    quarantine table; returns that table."""
    out = fresh_dir(spark, "failed-files")
    file_ops.quarantine_failed_extractions(_files(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def extraction_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per extraction outcome and extension."""
    return file_ops.extraction_error_summary(_files(spark, tables_dir))


def file_inventory_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: files, bytes, skipped and unreadable files, newest change."""
    return file_ops.file_inventory_by_folder(_files(spark, tables_dir))


def incremental_ingest(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """Ingest the eligible files of the folder that were never published or
    changed since; returns these files.  Their messages carry the versions."""
    out = fresh_dir(spark, "incremental-ingest")
    files, messages = _files(spark, tables_dir), _messages(spark, tables_dir)
    file_ops.incremental_ingest(files, messages, directory).write.parquet(f"{out}/pending")
    pending = spark.read.parquet(f"{out}/pending")
    ingest.ingest_files(files.join(pending.select("path"), "path", "left_semi"), directory, f"{out}/dump", f"{out}/topic",
                        key_by_path=True, quarantine_dir=f"{out}/quarantine")
    return pending


def ingest_directory(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """Ingest the folder: records returned, good ones dumped and published."""
    out = fresh_dir(spark, "ingest")
    return ingest.ingest_files(_files(spark, tables_dir), directory, f"{out}/dump", f"{out}/topic",
                               quarantine_dir=f"{out}/quarantine")


def stream_ingest_directory(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """Ingest the folder as a checkpointed file stream, each path once."""
    out = fresh_dir(spark, "stream-ingest")
    ingest.stream_ingest(spark, f"{tables_dir}/doc_files.parquet", directory, out, f"{out}/checkpoint")
    return ingest.read_stream_ingest(spark, out)


def run_ingest_and_report(spark: SparkSession, tables_dir: str, directory: str = INBOX) -> DataFrame:
    """Ingest the folder to a topic, then report per one-second window of
    arrival: ``window_start, stat, group_key, n``."""
    out = fresh_dir(spark, "ingest-and-report")
    ingest.ingest_files(_files(spark, tables_dir), directory, f"{out}/dump", f"{out}/topic")
    topic_streams.stream_document_statistics(spark, f"{out}/topic", f"{out}/stats",
                                             f"{out}/checkpoint", report=False)
    return topic_streams.read_window_statistics(spark, f"{out}/stats")


# --- topic reads and message checks ------------------------------------------

def read_topic(spark: SparkSession, tables_dir: str, start: Mapping[int, int] | None = None,
               end: Mapping[int, int] | None = None) -> DataFrame:
    """The topic read as a batch, each message position once.  ``start`` and
    ``end`` (exclusive) bound the offsets of the partitions they name."""
    return offsets.distinct_positions(_messages(spark, tables_dir, start, end))


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message position with its validity and the first failed check;
    invalid messages are written to a quarantine table."""
    out = fresh_dir(spark, "validation")
    # Parsed once, with the values of invalid messages only.
    msg.checked_messages(_messages(spark, tables_dir)).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return checked.select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and metadata of every valid message."""
    return msg.decode_records(_messages(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records encoded again as message key and value."""
    recs = msg.decode_records(_messages(spark, tables_dir))
    return msg.encode_records(recs, DEFAULT_KEY).select("partition", "offset", "key", "value")


def project_doc_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages projected to text, name, author, date, format and arrival."""
    return msg.doc_info(_messages(spark, tables_dir))


def sql_view(spark: SparkSession, tables_dir: str,
             statement: str = f"SELECT * FROM {VIEW_NAME}") -> DataFrame:
    """Register the projected documents as the view DocInformationDataFrame
    and run ``statement`` over it (by default, select everything)."""
    msg.doc_info(_messages(spark, tables_dir)).createOrReplaceTempView(VIEW_NAME)
    return spark.sql(statement)


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message position once, with its number of deliveries."""
    return offsets.dedupe_redelivered(_messages(spark, tables_dir))


def resend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file path used as key: sends, valid sends, first and last send."""
    return offsets.resend_history(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str, delay_seconds: float = 60.0) -> DataFrame:
    """Messages written more than the allowed delay before earlier ones in their partition."""
    return offsets.late_messages(_messages(spark, tables_dir), delay_seconds)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: committed position, end, lag and pending messages."""
    return offsets.consumer_lag(_messages(spark, tables_dir),
                                read_commits(spark, f"{tables_dir}/consumer_commits.parquet"),
                                read_groups(spark, f"{tables_dir}/consumer_groups.parquet"))


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = STATS_GROUP) -> DataFrame:
    """The messages a consumer group reads next after a restart; its new
    offsets are committed once they are written."""
    out = fresh_dir(spark, "resume")
    return tables.resume_and_commit(_messages(spark, tables_dir),
                                    read_commits(spark, f"{tables_dir}/consumer_commits.parquet"),
                                    read_groups(spark, f"{tables_dir}/consumer_groups.parquet"),
                                    group_id, f"{out}/messages", f"{out}/commits")


# --- per-document functions ----------------------------------------------

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every valid message."""
    return words.tokenized(_messages(spark, tables_dir))


def metadata_value(spark: SparkSession, tables_dir: str, name: str = "Author") -> DataFrame:
    """First value of one metadata name per valid message."""
    recs = msg.valid_records(_messages(spark, tables_dir)).select(
        *MESSAGE_ID, first_value("metadata", name).alias("value"))
    return msg.distinct_messages(recs).select("partition", "offset", "value")


def doc_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date and year as written per valid message."""
    recs = msg.valid_records(_messages(spark, tables_dir)).select(
        *MESSAGE_ID, first_value("metadata", "date").alias("date_raw"))
    return msg.distinct_messages(recs).select(
        "partition", "offset", "date_raw", year_of("date_raw").alias("doc_year"))


def render_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record rendered as its dump line."""
    recs = msg.valid_records(_messages(spark, tables_dir)).select(
        *MESSAGE_ID, render("text", "metadata").alias("rendered"))
    return msg.distinct_messages(recs).select("partition", "offset", "rendered")


def tokens_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters, words, empty words and distinct words per document."""
    return words.tokens_per_doc(_messages(spark, tables_dir))


def keyword_search(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Documents containing all the keywords, with hit counts."""
    return words.keyword_search(_messages(spark, tables_dir), keywords)


def malformed_date_report(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Documents whose date is present but unreadable; ``strict`` fails on the first."""
    return stats.malformed_dates(_messages(spark, tables_dir), strict)


# --- statistics -----------------------------------------------------------

def doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct valid messages."""
    return stats.doc_count(_messages(spark, tables_dir))


def count_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per file name."""
    return stats.count_by_name(_messages(spark, tables_dir))


def count_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per first author (missing authors form a group)."""
    return stats.count_by_author(_messages(spark, tables_dir))


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per year as written (0 for no date, null for malformed)."""
    return stats.count_by_year(_messages(spark, tables_dir))


def count_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per raw format string."""
    return stats.count_by_format(_messages(spark, tables_dir))


def count_by_metadata_key(spark: SparkSession, tables_dir: str, name: str = "Author") -> DataFrame:
    """Documents per first value of a chosen metadata name."""
    return stats.count_by_metadata_key(_messages(spark, tables_dir), name)


def count_by_content_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per media type of Content-Type."""
    return stats.count_by_content_type(_messages(spark, tables_dir))


def count_by_author_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per author and year."""
    return stats.count_by_author_year(_messages(spark, tables_dir))


def metadata_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metadata name: documents, values, multi-valued and empty uses."""
    return stats.metadata_key_inventory(_messages(spark, tables_dir))


def batch_document_statistics(spark: SparkSession, tables_dir: str, start: Mapping[int, int] | None = None,
                              end: Mapping[int, int] | None = None) -> DataFrame:
    """Document count and counts per name, author, year and format, over the
    offsets from ``start`` to ``end`` as in ``read_topic``."""
    return stats.batch_document_statistics(_messages(spark, tables_dir, start, end))


def windowed_stats(spark: SparkSession, tables_dir: str, length: str = "1 second") -> DataFrame:
    """Documents per tumbling window of arrival time."""
    return stats.windowed_stats(_messages(spark, tables_dir), length)


def windowed_count_by_author(spark: SparkSession, tables_dir: str, length: str = "1 second") -> DataFrame:
    """Documents per author within each tumbling window."""
    return stats.windowed_count_by_author(_messages(spark, tables_dir), length)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty documents by position, untruncated."""
    return stats.preview(_messages(spark, tables_dir))


def word_counts_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return words.word_counts_per_doc(_messages(spark, tables_dir))


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and document frequency of each word in the corpus."""
    return words.corpus_word_counts(_messages(spark, tables_dir))


def first_doc_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the first document, least frequent first."""
    return words.first_doc_words(_messages(spark, tables_dir))


def first_doc_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each window's first document, least frequent first."""
    return report.first_doc_words_per_window(_messages(spark, tables_dir))


def console_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window report as numbered lines; prints the first window's."""
    out = fresh_dir(spark, "report")
    report.console_report(_messages(spark, tables_dir)).write.parquet(out)
    lines = spark.read.parquet(out)
    report.print_sections(lines)
    return lines


def merge_author_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of an author's name with the author it stands for."""
    return authors.merge_author_spellings(_messages(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size."""
    return words.approx_distinct_words(_messages(spark, tables_dir))


def approx_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words with their counts."""
    return words.frequent_words(_messages(spark, tables_dir))


def approx_distinct_authors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hour."""
    return stats.approx_distinct_authors_per_hour(_messages(spark, tables_dir))


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of words per document."""
    return words.token_count_quantiles(_messages(spark, tables_dir))


# --- sinks ------------------------------------------------------------------

def extract_with_added_parsers(spark: SparkSession, tables_dir: str,
                               parsers: dict[str, extract.Parser] | None = None) -> DataFrame:
    """Text and metadata of every file, with parsers added by media type; by
    default a small one for PDF."""
    added = {"application/pdf": parse_first_pdf_stream} if parsers is None else parsers
    return extract.extract_documents(_files(spark, tables_dir), parsers=added)


def write_text_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump every valid record and read the dump back as lines."""
    out = fresh_dir(spark, "dump")
    text_dump.write_text_dump(msg.decode_records(_messages(spark, tables_dir)), out)
    return text_dump.read_text_dump(spark, out)


def publish_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                  key: str | None = DEFAULT_KEY) -> DataFrame:
    """Publish every valid record to a new topic folder and read it back."""
    out = fresh_dir(spark, "topic")
    recs = msg.decode_records(_messages(spark, tables_dir))
    topic_sink.publish(msg.encode_records(recs, key).select("key", "value"), out, topic=topic)
    return read_messages(spark, out).select("key", "value")


def write_doc_info_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the projected documents by arrival date and read the table back."""
    out = fresh_dir(spark, "doc-info")
    tables.write_doc_info_table(msg.doc_info(_messages(spark, tables_dir)), out)
    return tables.read_doc_info_table(spark, out)


def upsert_document_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic into a new archive and read it back."""
    out = fresh_dir(spark, "archive")
    archive.merge_into_archive(spark, out, _messages(spark, tables_dir))
    return archive.read_archive(spark, out)


def search_archive(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword search over the current record of every file path."""
    return archive.search_archive(archive.build_archive(_messages(spark, tables_dir)), list(keywords))


def document_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived documents grouped by subject, with the words that tell each group."""
    return subjects.document_subjects(archive.build_archive(_messages(spark, tables_dir)))


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the words of every file's current record and read the index back."""
    out = fresh_dir(spark, "search-index")
    search_index.merge_into_index(spark, out, _messages(spark, tables_dir))
    return search_index.read_index(spark, out)


def document_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's versions, with when they were in force and what changed."""
    out = fresh_dir(spark, "history")
    change_log.add_to_history(out, _messages(spark, tables_dir))
    return change_log.read_versions(spark, out)


def retire_deleted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived documents whose file is gone: publishes a deletion for each and
    removes them from the archive, then returns them."""
    out = fresh_dir(spark, "retired")
    messages = _messages(spark, tables_dir)
    archive.merge_into_archive(spark, f"{out}/archive", messages)
    archive.deleted_files(messages, _files(spark, tables_dir)).write.parquet(f"{out}/paths")
    retired = spark.read.parquet(f"{out}/paths")
    topic_sink.publish(retired.select(F.col("path").alias("key"), F.lit(None).alias("value"), "updated_at"), f"{out}/topic", after="updated_at")
    archive.retire_from_archive(f"{out}/archive", retired)
    return retired


def recover_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair invalid messages or extract their files again, publish them, and
    return what became of each."""
    out = fresh_dir(spark, "recovered")
    recovery.recover_quarantined(_messages(spark, tables_dir), _files(spark, tables_dir), out)
    return recovery.read_recovered(spark, out).select("partition", "offset", "key", "outcome", "text", "metadata")


# --- streams ----------------------------------------------------------------

def stream_topic(spark: SparkSession, tables_dir: str, starting: str = "earliest") -> DataFrame:
    """Copy the topic through a checkpointed stream, each position once."""
    out = fresh_dir(spark, "stream-topic")
    topic_streams.stream_topic(spark, _topic(tables_dir), f"{out}/messages", f"{out}/checkpoint", starting)
    return spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)


def stream_doc_info(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Projected rows of a checkpointed stream over the topic.  By default it ends
    with what is there; ``{"processingTime": "1 second"}`` goes on until stopped."""
    out = fresh_dir(spark, "stream-doc-info")
    topic_streams.stream_doc_info(spark, _topic(tables_dir), out, f"{out}/checkpoint", trigger)
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def stream_text_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines written by a checkpointed stream over the topic."""
    out = fresh_dir(spark, "stream-dump")
    topic_streams.stream_text_dump(spark, _topic(tables_dir), f"{out}/dump", f"{out}/checkpoint")
    return text_dump.read_text_dump(spark, f"{out}/dump")


def stream_document_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window statistics summed from a checkpointed stream, which prints
    each batch's windows as they are counted."""
    out = fresh_dir(spark, "stream-stats")
    topic_streams.stream_document_statistics(spark, _topic(tables_dir), out, f"{out}/checkpoint")
    return topic_streams.read_window_statistics(spark, out)


def stream_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statistic per micro-batch: ``batch_id, stat, group_key, n``."""
    out = fresh_dir(spark, "stream-batch-stats")
    topic_streams.stream_document_statistics(spark, _topic(tables_dir), out, f"{out}/checkpoint",
                                             report=False)
    return topic_streams.read_batch_statistics(spark, out)


def stream_search_alerts(spark: SparkSession, tables_dir: str, searches: Sequence[SavedSearch] = SAVED_SEARCHES) -> DataFrame:
    """Alerts of a checkpointed stream over the topic, one per saved search and matching message."""
    out = fresh_dir(spark, "alerts")
    alerts.stream_search_alerts(spark, _topic(tables_dir), out, f"{out}/checkpoint", searches)
    return alerts.read_alerts(spark, out)


def stale_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose newest published version is older than the file now."""
    return archive.stale_records(archive.build_archive(_messages(spark, tables_dir)), _files(spark, tables_dir))


def report_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed report of every micro-batch of the live stream as rows:
    ``batch_id, line, section, item, n``."""
    out = fresh_dir(spark, "stream-reports")
    topic_streams.stream_document_statistics(spark, _topic(tables_dir), out, f"{out}/checkpoint",
                                             report=False, keep_reports=True)
    return topic_streams.read_batch_reports(spark, out)


def running_totals_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author totals kept in streaming state across triggers, read back."""
    out = fresh_dir(spark, "running-totals")
    topic_streams.running_totals_by_author(spark, _topic(tables_dir), out, f"{out}/checkpoint")
    return topic_streams.read_running_totals(spark, out)


def watermarked_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed counts of a live stream whose watermark trails by ten
    minutes: ``window_start, window_end, n``."""
    out = fresh_dir(spark, "watermarked")
    topic_streams.watermarked_window_stats(spark, _topic(tables_dir), f"{out}/windows",
                                           f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/windows")
