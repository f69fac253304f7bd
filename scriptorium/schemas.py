"""Schemas shared by sources, operators and sinks."""

from pyspark.sql import types as T

METADATA_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

# The record a message value carries: {"text": STRING, "metadata": {NAME: [STRING, ...]}}.
RECORD_VALUE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("metadata", METADATA_TYPE),
])

# Files as a directory scan sees them (``binaryFile`` columns, snake-cased).
FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Messages of the document topic, as a consumer reads them.
MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Committed positions of consumer groups.
COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
])

# One extracted document per file.
RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("metadata", METADATA_TYPE),
    T.StructField("error", T.StringType()),
])

# Projection used by every statistic.
DOC_INFO_COLUMNS = ["partition", "offset", "text", "resource_name", "author",
                    "date_raw", "doc_format", "arrival_ts"]

# Message identity: rows sharing these three are deliveries of one message.
MESSAGE_ID = ["topic", "partition", "offset"]

DEFAULT_TOPIC = "extraction"
DEFAULT_KEY = "data"
