"""Input that once stopped a job, lost documents or was taken for valid."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from scriptorium.functions.metadata import media_type
from scriptorium.operators.messages import decode_records, validate_messages
from scriptorium.sinks.tables import upsert_partitions

TOPIC = "key string, value binary, topic string, partition int, offset long, timestamp timestamp"


def _messages(spark, values):
    rows = [(None, bytearray(v.encode()), "t", 0, n, None) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


@pytest.mark.parametrize("value, reason", [
    ('{"text": "a", "metadata": {}}', None),
    (' {"metadata": {"x": ["b"]}, "text": "}"} \n', None),
    ('{"text": "a", "metadata": {}, "more": ' + "[" * 1100 + "]" * 1100 + "}", None),
    ('{"text": "a", "metadata": {}}}', "bad_json"),
    ('{"text": "a", "metadata": {}} junk}', "bad_json"),
    ('{"text": "a", "metadata": {}}, {"text": "a", "metadata": {}}', "bad_json"),
    ('{"text": "a", "metadata": {}}]', "bad_json"),
    ('{"text": "a", "metadata": {}}] junk', "bad_json"),
    ('{"text": "a", "metadata": {}},{}]', "bad_json"),
    ('{"text": "a", "metadata": {}},{"end": 1}] junk', "bad_json"),
    ("{'text': 'a', 'metadata': {}}", "bad_json"),
    ('{"text": "a", "metadata": {}, "more": NaN}', "bad_json"),
    ('["a"]', "bad_json"),
    ("", "bad_json"),
    ('{"text": 5, "metadata": {}}', "bad_text"),
    ('{"text": null, "metadata": {}}', "bad_text"),
    ('{"text": "a", "metadata": {"x": "b"}}', "bad_metadata"),
    ('{"text": "a", "metadata": {"x": [1]}}', "bad_metadata"),
])
def test_exactly_one_whole_object_is_valid(spark, value, reason):
    assert validate_messages(_messages(spark, [value])).first()["reason"] == reason


def test_text_of_21_million_characters_is_decoded(spark):
    text = F.repeat(F.lit("abcdefg"), 3_000_000)
    value = F.concat(F.lit('{"metadata": {}, "text": "'), text, F.lit('"}')).cast("binary")
    messages = _messages(spark, ["x"]).withColumn("value", value)
    assert decode_records(messages).select(F.col("text") == text, F.length("text")).first()[:] == (True, 21_000_000)


def _packed(members: dict[str, str], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", method) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return data.getvalue()


def test_media_type_drops_all_white_space(spark):
    assert spark.range(1).select(media_type(F.lit("\t Text/Plain \n; charset=x"))).first()[0] == "text/plain"


def test_a_changed_row_replaces_the_stored_one(spark, scratch):
    for text in ("old", "new"):
        upsert_partitions(spark.createDataFrame([(1, "d", text)], "k int, day string, text string"), scratch + "/t", ["day"], ["k"])
    assert [r["text"] for r in spark.read.parquet(scratch + "/t").collect()] == ["new"]


def test_added_parsers_serve_their_own_types_only(spark, tables):
    from scriptorium.plans import jobs

    def broken(data: bytes):
        raise RuntimeError("made up for the test")

    plain = {r["path"]: r for r in jobs.extract_documents(spark, tables).collect()}
    added = {r["path"]: r for r in jobs.extract_with_added_parsers(spark, tables).collect()}
    failed = {r["path"]: r for r in jobs.extract_with_added_parsers(spark, tables, {"application/pdf": broken}).collect()}
    changed = {path for path in plain if plain[path] != added[path]}
    assert changed and added.keys() == plain.keys()
    for path in changed:
        assert plain[path]["error"] == "unsupported"
        assert failed[path]["error"] == "corrupt" and failed[path]["text"] is None
        if added[path]["error"] is None:
            metadata = added[path]["metadata"]
            assert added[path]["text"] and metadata["Content-Type"] == ["application/pdf"]
            assert metadata["dc:format"][0].startswith("application/pdf; version=1.") and metadata["resourceName"]
    assert any(added[path]["error"] is None for path in changed)
    assert all(failed[path] == plain[path] for path in plain.keys() - changed)
