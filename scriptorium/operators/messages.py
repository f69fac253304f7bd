"""Message validation, decoding, deduplication and projection.

A message value is a valid record when it is non-null UTF-8 JSON whose
top-level object has ``text`` as a string and ``metadata`` as an object whose
every value is an array of strings.  Other top-level fields are ignored.

Values are parsed once, on the executors, into Spark's VARIANT type; the
type checks read the variant's own type information, so a number where a
string belongs is rejected rather than silently turned into text.

Every function here is row-local (no shuffle) except ``distinct_messages``.
Deliveries of one message are identical rows, so any row-local projection of
them is identical too: callers project first and remove copies afterwards,
which keeps the deduplication shuffle as narrow as the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.metadata import metadata_value
from scriptorium.schemas import DEFAULT_KEY, MESSAGE_ID, METADATA_TYPE, RECORD_VALUE

# Checks in the order they are applied; the first failing one is the reason.
REASONS = ["null_value", "bad_utf8", "bad_json", "bad_text", "bad_metadata"]


# The fields that are checked and kept; others are skipped unread.
PARSED_AS = "array<struct<text: variant, metadata: variant, end: long>>"
# The parser's own limits on long strings and deep nesting don't apply here, and
# neither do its additions to JSON.
PARSER_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNestingDepth": str(2**31 - 1),
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(value: Column) -> Column:
    """The value's two fields as VARIANT, or null when it is not one UTF-8
    JSON object.

    The parser stops after the first complete value.  So the value is read as the
    first of two elements, of which the second holds the value's hash: it is only
    found in its place if the value is one object and closes nothing else."""
    text = value.cast("string")
    end = F.xxhash64(text)
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":'), end.cast("string"), F.lit("}]")), PARSED_AS, PARSER_OPTIONS)
    alone = F.get(F.filter(F.array(found), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["end"] == end)), F.lit(0))
    return F.when(F.is_valid_utf8(text), F.get(alone, F.lit(0)))


def with_validation(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when valid), ``text`` and ``metadata``.

    ``text`` and ``metadata`` are set only for valid messages, read with the
    declared record schema (``schemas.RECORD_VALUE``).
    """
    value = F.col("value")
    # The parsed value comes out of a one-row generator.  Filters on the
    # validation result are then evaluated above it instead of being pushed
    # down and inlined, which would parse the same value once per reference
    # (and, below a repartition, inside the scan task).
    parsed = messages.select("*", F.inline_outer(F.array(F.struct(_parsed(value).alias("_v")))))
    v = F.col("_v")
    text_v = v["text"]
    meta = F.try_variant_get(v["metadata"], "$", "map<string,variant>")
    meta_ok = F.forall(F.map_values(meta), lambda x: (
        F.schema_of_variant(x).startswith("ARRAY<")
        & F.forall(x.cast("array<variant>"), lambda e: F.schema_of_variant(e) == "STRING")))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8(value.cast("string")), F.lit("bad_utf8"))
              .when(v.isNull(), F.lit("bad_json"))
              .when(text_v.isNull() | (F.schema_of_variant(text_v) != "STRING"), F.lit("bad_text"))
              .when(meta.isNull() | ~meta_ok, F.lit("bad_metadata")))
    checked = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    fields = {f.name: f.dataType for f in RECORD_VALUE.fields}
    return (checked
            .withColumn("text", F.when(valid, F.variant_get(
                v["text"], "$", fields["text"].simpleString())))
            .withColumn("metadata", F.when(valid, F.variant_get(
                v["metadata"], "$", fields["metadata"].simpleString())).cast(METADATA_TYPE))
            .drop("_v"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message: ``partition, offset, valid, reason``."""
    checked = with_validation(messages.select(*MESSAGE_ID, "value"))
    return (checked.select(*MESSAGE_ID, "reason")
            .dropDuplicates(MESSAGE_ID)
            .select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason"))


def checked_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message with its ``reason`` (null when valid); only invalid
    ones keep their value."""
    checked = with_validation(messages)
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return checked.select("key", value, *MESSAGE_ID, "timestamp", "reason").dropDuplicates(MESSAGE_ID)


def valid_records(messages: DataFrame, *columns: str) -> DataFrame:
    """Valid messages as records: message identity, ``text``, ``metadata``
    and any extra message ``columns`` asked for.  Copies are not removed."""
    keep = list(dict.fromkeys([*MESSAGE_ID, *columns]))
    checked = with_validation(messages.select(*keep, "value"))
    return checked.where(F.col("reason").isNull()).select(*keep, "text", "metadata")


def quarantined(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason, copies removed, value kept for
    inspection."""
    checked = with_validation(messages)
    return (checked.where(F.col("reason").isNotNull())
            .select("key", "value", *MESSAGE_ID, "timestamp", "reason")
            .dropDuplicates(MESSAGE_ID))


def with_repair(invalid: DataFrame) -> DataFrame:
    """Adds ``text`` and ``metadata`` to quarantined messages whose only fault is
    that metadata values are plain strings; each becomes an array of one.  Both are
    null for messages with any other fault."""
    value = F.when(F.col("reason") == "bad_metadata", F.col("value"))
    parsed = invalid.select("*", F.inline_outer(F.array(F.struct(_parsed(value).alias("_v")))))
    meta = F.try_variant_get(F.col("_v.metadata"), "$", "map<string,variant>")

    def plain(x: Column) -> Column:
        return F.schema_of_variant(x) == "STRING"

    sound = F.forall(F.map_values(meta), lambda x: plain(x) | (
        F.schema_of_variant(x).startswith("ARRAY<") & F.forall(F.try_variant_get(x, "$", "array<variant>"), plain)))
    lists = F.transform_values(meta, lambda _, x: F.when(plain(x), F.array(F.try_variant_get(x, "$", "string")))
                               .otherwise(F.try_variant_get(x, "$", "array<string>")))
    return (parsed.withColumn("text", F.when(sound, F.try_variant_get(F.col("_v.text"), "$", "string")))
            .withColumn("metadata", F.when(sound, lists).cast(METADATA_TYPE)).drop("_v"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """Removes repeated deliveries (rows sharing topic, partition, offset).

    Runs as an aggregate with map-side partial aggregation, so copies in
    the same task are dropped before the shuffle.
    """
    return df.dropDuplicates(MESSAGE_ID)


def decode_records(messages: DataFrame) -> DataFrame:
    """``partition, offset, text, metadata`` for every distinct valid message."""
    return distinct_messages(valid_records(messages)).select("partition", "offset", "text", "metadata")


def doc_info_columns(text: bool = True) -> list[Column]:
    """The projection every statistic reads: first values of resourceName,
    Author, date and dc:format, plus the arrival time."""
    cols = [F.col("partition"), F.col("offset")]
    if text:
        cols.append(F.col("text"))
    return cols + [
        metadata_value("metadata", "resourceName").alias("resource_name"),
        metadata_value("metadata", "Author").alias("author"),
        metadata_value("metadata", "date").alias("date_raw"),
        metadata_value("metadata", "dc:format").alias("doc_format"),
        F.col("timestamp").alias("arrival_ts"),
    ]


def doc_info(messages: DataFrame, text: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid messages projected to ``partition, offset, text,
    resource_name, author, date_raw, doc_format, arrival_ts`` (plus the
    message columns in ``extra``).  ``text=False`` leaves the text out, so
    statistics that do not need it shuffle only the small columns."""
    recs = valid_records(messages, "timestamp", *extra)
    projected = recs.select("topic", *doc_info_columns(text), *extra)
    return distinct_messages(projected).drop("topic")


def encode_value(text: Column | str = "text", metadata: Column | str = "metadata") -> Column:
    """UTF-8 JSON ``{"text": ..., "metadata": {name: [values]}}`` as BINARY."""
    t = F.col(text) if isinstance(text, str) else text
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    return F.to_json(F.struct(t.alias("text"), m.alias("metadata"))).cast("binary")


def encode_records(records: DataFrame, key: str | None = DEFAULT_KEY,
                   key_column: str | None = None) -> DataFrame:
    """Records (``text``, ``metadata``) to message ``key`` and ``value``.

    Other columns are kept so callers can carry positions along.  A null
    ``key`` lets a topic spread messages over its partitions; ``key_column``
    takes each message's key from a column instead (the file path, so that
    later runs can tell which files were published).
    """
    k = F.col(key_column) if key_column else F.lit(key)
    return records.withColumn("key", k.cast("string")).withColumn("value", encode_value())
