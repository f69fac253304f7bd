"""Directory scans.

Production input is a folder read with Spark's ``binaryFile`` source; a
table with the same columns (``path, modification_time, length, content``)
can stand in for it, so every operator works on either.

A scan keeps files at any depth under the folder but, like Spark's own file
listing, skips names starting with '.' or '_' (and everything inside such
folders) and zero-byte files.  ``regular_files`` then keeps only the direct
children of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.paths import base_name, parent_folder
from scriptorium.schemas import FILES
from scriptorium.sources.topic import folder_and_glob, spread


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of scanned files, spread over the cluster when the
    scan alone would give too few tasks for parsing."""
    df = spark.read.parquet(path)
    return spread(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILES.fields]), ["path"])


def qualified_path(spark: SparkSession, directory: str):
    """The folder as a Hadoop path with its scheme; as a string it begins the
    paths of the files that Spark finds there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Creates the folder if there is none, so that a stream can watch it."""
    folder = qualified_path(spark, directory)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def _qualified_uri(spark: SparkSession, directory: str) -> str:
    """The folder as Spark writes file URIs: scheme included, percent-encoded."""
    uri = qualified_path(spark, directory).toUri().toString().rstrip("/")
    # Local files are written "file:/..." in file metadata, never "file:///...".
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


# Columns of Spark's binary file source; streams must declare them.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

# Largest file Spark's binary file source can load into one row.
MAX_LOADABLE_BYTES = 2147483647


def read_directory(spark: SparkSession, directory: str, direct_only: bool = False) -> DataFrame:
    """Files under ``directory`` (any depth) as rows with their bytes.

    ``recursiveFileLookup`` keeps partition-like folder names such as
    ``k=v`` from hiding the top-level files.  Files larger than the
    source can load are kept as rows with null content, so extraction reports them as unreadable
    instead of failing the job; the size filter is pushed into the source, so
    their bytes are never read.  ``direct_only`` keeps only the folder's
    direct children, filtering on the file metadata column so nested files
    are pruned before any byte is read (a filter on ``path`` would still
    read them).
    """
    def load() -> DataFrame:
        df = (spark.read.format("binaryFile")
              .option("recursiveFileLookup", "true")
              .load(directory))
        if direct_only:
            parent = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
            df = df.where(parent == F.lit(_qualified_uri(spark, directory)))
        return df.select(F.col("path"), F.col("modificationTime").alias("modification_time"),
                         F.col("length"), F.col("content"))

    loadable = load().where(F.col("length") <= MAX_LOADABLE_BYTES)
    too_large = load().where(F.col("length") > MAX_LOADABLE_BYTES) \
        .select("path", "modification_time", "length", F.lit(None).cast("binary").alias("content"))
    return loadable.unionByName(too_large)


def _under(directory: str):
    prefix = directory.rstrip("/") + "/"
    return prefix, F.col("path").startswith(F.lit(prefix))


def scan_directory(files: DataFrame, directory: str) -> DataFrame:
    """Rows of ``files`` a scan of ``directory`` sees (see module doc)."""
    prefix, under = _under(directory)
    below = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    hidden = below.rlike(r"(^|/)[._]")
    return files.where(under & ~hidden & (F.col("length") > 0))


def regular_files(files: DataFrame, directory: str) -> DataFrame:
    """Direct children of ``directory`` among the scanned files, with their
    base name as ``resource_name``.  The parent path must equal the folder
    exactly; anything inside a subfolder is dropped."""
    folder = directory.rstrip("/")
    scanned = scan_directory(files, directory)
    direct = scanned.where(parent_folder("path") == F.lit(folder))
    return direct.select("path", base_name("path").alias("resource_name"),
                         "modification_time", "length", "content")


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored file table read as a stream (a folder of Parquet parts, or
    one file watched through its folder)."""
    reader = spark.readStream.schema(FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, glob = folder_and_glob(spark, path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_directory(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files appearing under ``directory``, as a stream of file rows.

    As in ``read_directory``, files too large for the source arrive
    with null content: a second stream over the folder lists them without
    reading their bytes.  Files that arrive with an old modification time count too."""
    def load() -> DataFrame:
        reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                  .option("recursiveFileLookup", "true").option("maxFileAge", "1000000d"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(directory).select(
            F.col("path"), F.col("modificationTime").alias("modification_time"),
            F.col("length"), F.col("content"))

    loadable = load().where(F.col("length") <= MAX_LOADABLE_BYTES)
    too_large = load().where(F.col("length") > MAX_LOADABLE_BYTES) \
        .select("path", "modification_time", "length", F.lit(None).cast("binary").alias("content"))
    return loadable.unionByName(too_large)
