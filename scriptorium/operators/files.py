"""File-level reports: what a scan sees per folder, what fails to extract,
and which files still need publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.metadata import metadata_value
from scriptorium.functions.paths import extension, parent_folder, skipped_by_scan
from scriptorium.operators.extract import extract_documents
from scriptorium.operators.messages import valid_records
from scriptorium.sources.files import regular_files

# How published versions are written in the Last-Modified metadata value.
LAST_MODIFIED_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def file_inventory_by_folder(files: DataFrame) -> DataFrame:
    """Per folder: files, bytes, files a scan skips, unreadable files and the
    newest change."""
    return (files.select(parent_folder("path").alias("folder"), "length", "modification_time",
                         skipped_by_scan("path", "length").alias("skipped"),
                         F.col("content").isNull().alias("unreadable"))
            .groupBy("folder").agg(
                F.count(F.lit(1)).alias("n_files"),
                F.sum("length").cast("bigint").alias("total_bytes"),
                F.count_if("skipped").alias("n_skipped"),
                F.count_if("unreadable").alias("n_unreadable"),
                F.max("modification_time").alias("newest")))


def extraction_outcomes(files: DataFrame) -> DataFrame:
    """Extraction result per file: ``path, outcome, length,
    modification_time`` (outcome is the error or 'ok')."""
    recs = extract_documents(files, keep=("length", "modification_time"))
    return recs.select("path", F.coalesce("error", F.lit("ok")).alias("outcome"),
                       "length", "modification_time")


def extraction_error_summary(files: DataFrame) -> DataFrame:
    """Files and bytes per (outcome, lower-cased extension)."""
    outcomes = extraction_outcomes(files)
    return (outcomes.groupBy("outcome", extension("path").alias("extension"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("length").cast("bigint").alias("total_bytes")))


def quarantine_failed_extractions(files: DataFrame) -> DataFrame:
    """Files whose extraction fails, with the reason."""
    outcomes = extraction_outcomes(files)
    return (outcomes.where(F.col("outcome") != "ok")
            .select("path", F.col("outcome").alias("error"), "length", "modification_time"))


def published_versions(messages: DataFrame, directory: str) -> DataFrame:
    """Distinct ``(path, version)`` published for files under a folder: the producer key
    naming a file and the first Last-Modified value of a valid message
    (null when it has none).  Copies collapse in the aggregation."""
    keyed = messages.where(F.col("key").startswith(directory.rstrip("/") + "/"))
    recs = valid_records(keyed, "key").select(
        F.col("key").alias("path"), metadata_value("metadata", "Last-Modified").alias("version"))
    return recs.dropDuplicates(["path", "version"])


def incremental_ingest(files: DataFrame, messages: DataFrame, directory: str) -> DataFrame:
    """Eligible files of ``directory`` that still need publishing:
    ``path, modification_time, status`` with status 'new' (never published)
    or 'changed' (no published version equals its modification time,
    truncated to seconds)."""
    eligible = regular_files(files, directory).select(
        "path", "modification_time",
        F.date_trunc("second", "modification_time").alias("version_ts"))
    versions = published_versions(messages, directory)
    version_ts = F.when(F.col("version").rlike(LAST_MODIFIED_PATTERN),
                        F.try_to_timestamp("version", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    # One row per file and version, and whether any of a file's is current.
    marked = (eligible.join(versions.select("path", version_ts.alias("published"), F.lit(True).alias("seen")), "path", "left")
              .groupBy("path", "modification_time")
              .agg(F.max("seen").alias("seen"), F.max(F.col("published") == F.col("version_ts")).alias("current"))
              .where(~F.coalesce("current", F.lit(False))))
    status = F.when(F.col("seen").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return marked.select("path", "modification_time", status.alias("status"))
