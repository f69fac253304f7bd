"""Streams over a topic folder split into several files, stopped and
restarted from their checkpoints."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from scriptorium.plans import jobs
from scriptorium.sources.topic import read_topic


def _split(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Writes the table as ``parts`` files in ``order``; returns their paths."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(piece, p)
        paths.append(p)
    return paths


@pytest.fixture()
def topic_parts(data_dir, scratch):
    import os
    folder = f"{scratch}/topic"
    os.makedirs(folder)
    tables = str(data_dir / "odd")
    _split(f"{tables}/topic_messages.parquet", folder, 4, "timestamp")
    return tables, folder


def _stage(folder: str, staged: str, upto: int) -> None:
    import os
    import shutil
    os.makedirs(staged, exist_ok=True)
    for name in sorted(os.listdir(folder))[:upto]:
        if not os.path.exists(f"{staged}/{name}"):
            shutil.copy(f"{folder}/{name}", f"{staged}/{name}")


def _message_file(path: str, rows: list[tuple]) -> None:
    import datetime as dt
    import json as js

    import pyarrow as pa
    schema = pa.schema([("key", pa.string()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())])
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [{"key": "data", "value": js.dumps({"text": text, "metadata": {"resourceName": [name]}}).encode(),
             "topic": "extraction", "partition": 0, "offset": off,
             "timestamp": base + dt.timedelta(seconds=off), "timestamp_type": 0}
            for off, text, name in rows]
    pq.write_table(pa.Table.from_pylist(data, schema=schema), path)


@pytest.mark.parametrize("job", [
    jobs.report_by_batch,
    jobs.stream_batch_stats,
    jobs.running_totals_by_author,
    jobs.stream_doc_info,
    jobs.stream_document_statistics,
    jobs.stream_search_alerts,
    jobs.stream_topic,
    jobs.watermarked_window_stats,
])
def test_table_stored_as_a_folder_gives_the_same_rows(spark, tmp_path, job):
    # Made-up documents for the test.
    docs = [(1, "we are here", "scan.pdf"), (2, "b b", "b.txt"), (5000, "again", "scan.pdf")]
    one, parts = tmp_path / "one", tmp_path / "parts"
    one.mkdir()
    (parts / "topic_messages.parquet").mkdir(parents=True)
    _message_file(f"{one}/topic_messages.parquet", docs)
    _message_file(f"{parts}/topic_messages.parquet/part-0.parquet", docs[:2])
    _message_file(f"{parts}/topic_messages.parquet/part-1.parquet", docs[2:])
    want, got = (sorted(map(repr, job(spark, str(tables)).collect())) for tables in (one, parts))
    assert got == want != []


def test_file_table_stored_as_a_folder_is_ingested(spark, tmp_path):
    table = tmp_path / "doc_files.parquet"
    for n in range(2):
        spark.sql(f"SELECT '{jobs.INBOX}/{n}.txt' path, timestamp'2026-03-02' modification_time, 7L length, binary('made up') content") \
            .write.mode("append").parquet(str(table))
    rows = jobs.stream_ingest_directory(spark, str(tmp_path)).collect()
    assert sorted((r.resource_name, r.text.strip()) for r in rows) == [("0.txt", "made up"), ("1.txt", "made up")]
