"""Web archives in WARC format with a two-level capture index.

Records are gzip members in plain files, as archive tools expect.  The index
lists every capture under its URL with the host reversed, so that a site's
pages are neighbours.  Its sorted lines lie in compressed blocks, and a small
directory holds the first and last key of each block.  Looking up a URL reads
one block and then just the byte ranges of its records.

Files are written and read through Spark alone and may lie in any store that
it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..shipping import ship_by_value

#: Spark ends each row of a text file with a separator; an empty gzip member
#: is one that readers pass over.
SEPARATOR = gzip.compress(b"", mtime=0)
FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archive(pages: DataFrame, folder: str, min_revisit: int = 0, date: str = "1970-01-01T00:00:00Z",
                  records_per_file: int = 5_000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per row to ``folder``/warc, and the index beside it.

    The payload is the html in UTF-8 (null: empty).  Of records with equal
    payloads of at least ``min_revisit`` bytes, that with the smallest id is a
    response and the others revisit it; the rest are all responses, as are rows
    with a null id.  Null URLs are listed under an empty key.
    """
    ship_by_value()
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    first = (rows.filter(F.length("payload") >= min_revisit).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("digest", "first"))
    records = rows.join(first, "digest", "left").mapInArrow(_records(date), "value binary")
    _write_members(records, f"{folder}/warc", records_per_file)
    _write_index(pages.sparkSession, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that the index lists, read from the archive.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A response whose payload doesn't match its digest stops the job, and so does a
    record that the index lacks or lists in vain.  Files are read where they lie;
    only places in them are matched with the index.
    """
    ship_by_value()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, file in _contents(batches):
            rows = [parse_record(record)[0] | {"file": file, "offset": offset, "length": length}
                    for offset, length, record in members(content)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    place = ["file", "offset", "length"]
    records = _files(spark, f"{folder}/warc").select("content", "file").mapInArrow(run, f"{FIELDS}, file string, offset long, length long")
    both = records.join(read_index(spark, folder).select(*place, F.lit(True).alias("listed")), place, "full_outer")
    complete = F.col("listed").isNotNull() & F.col("record_type").isNotNull()
    lost = F.raise_error(F.concat(F.lit("the archive and its index differ at byte "), F.col("offset").cast("string"), F.lit(" of "), F.col("file")))
    return both.withColumn("record_type", F.when(complete, F.col("record_type")).otherwise(lost)).drop(*place, "listed")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the index: ``key, file, offset, length``."""
    ship_by_value()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, _ in _contents(batches):
            for _, _, block in members(content):
                lines = [line.split("\t") for line in block.decode().split("\n")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in lines]), pa.array([x[1] for x in lines]),
                     pa.array([int(x[2]) for x in lines]), pa.array([int(x[3]) for x in lines])], ["key", "file", "offset", "length"])

    return _files(spark, f"{folder}/index").select("content", "file").mapInArrow(run, "key string, file string, offset long, length long")


def look_up(spark: SparkSession, folder: str, url: str) -> list[tuple[dict, bytes]]:
    """The captures of one URL as pairs of record fields and payload.

    The directory gives the blocks whose keys enclose the URL's; a binary
    search finds its lines there.  Only those blocks and records are read.
    """
    key, found = url_key(url), []
    blocks = spark.read.parquet(f"{folder}/directory").filter((F.col("first") <= key) & (F.col("last") >= key))
    for block in blocks.orderBy("first", "offset").collect():
        lines = gzip.decompress(_read_range(spark, f"{folder}/index/{block['file']}", block["offset"], block["length"])).decode().split("\n")
        at = bisect_left(lines, key + "\t")
        while at < len(lines) and lines[at].startswith(key + "\t"):
            _, file, offset, length = lines[at].split("\t")
            found.append(parse_record(gzip.decompress(_read_range(spark, f"{folder}/warc/{file}", int(offset), int(length)))))
            at += 1
    return found


def url_key(url: str | None) -> str:
    """A URL's sort key: the host's parts in reverse, ``)`` and the rest.
    ``https://www.example.com/a`` gives ``com,example,www)/a``."""
    host, rest = re.fullmatch(r"(?:.*?://)?([^/?#]*)(.*)", url or "", re.DOTALL).groups()
    return re.sub(r"[\x00-\x20\x7f]", "_", ",".join(reversed(host.lower().split("."))) + ")" + rest)


def parse_record(record: bytes) -> tuple[dict, bytes]:
    """The fields of one record, and its payload (empty for a revisit)."""
    head, http, payload = record.split(b"\r\n\r\n", 2)
    payload = payload[:-4]
    fields = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    page, first = (int(number) if (number := fields.get(name, "")[10:-1]) else None for name in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"the payload of page {page} doesn't match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": page, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": first}, payload


def members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """The offset, length and content of each gzip member that isn't empty."""
    at = 0
    while at < len(data):
        reader, parts, fed = zlib.decompressobj(31), [], at
        while not reader.eof:
            if fed >= len(data):
                raise EOFError("the file ends within a record")
            parts.append(reader.decompress(data[fed:fed + 16_384]))
            fed += 16_384
        end = min(fed, len(data)) - len(reader.unused_data)
        if content := b"".join(parts):
            yield at, end - at, content
        at = end


def _records(date: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for digest, page, url, payload, first in zip(*(batch[c].to_pylist() for c in ("digest", "id", "url", "payload", "first")), strict=True):
                revisit = first is not None and page is not None and page != first
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                body = http if revisit else http + payload
                target = re.sub(r"[\x00-\x20\x7f]", "_", url or "")
                head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
                        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(digest))}",
                        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
                if revisit:
                    head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
                out.append(gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
    return run


def _write_index(spark: SparkSession, folder: str, lines_per_block: int = 3_000) -> None:
    def captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, file in _contents(batches):
            rows = []
            for offset, length, record in members(content):
                url = re.search(rb"\r\nWARC-Target-URI: (.*?)\r\n", record)[1].decode()
                rows.append((url_key(url), file, offset, length))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "file", "offset", "length"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        for batch in batches:
            held += ["\t".join(map(str, row.values())) for row in batch.to_pylist()]
            while len(held) >= lines_per_block:
                yield _member(held[:lines_per_block])
                held = held[lines_per_block:]
        if held:
            yield _member(held)

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, file in _contents(batches):
            for offset, length, block in members(content):
                lines = block.decode().split("\n")
                yield pa.RecordBatch.from_pylist([{"first": lines[0].split("\t")[0], "last": lines[-1].split("\t")[0],
                                                   "file": file, "offset": offset, "length": length}])

    found = _files(spark, f"{folder}/warc").select("content", "file").mapInArrow(captures, "key string, file string, offset long, length long")
    order = ["key", "file", "offset"]
    _write_members(found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, "value binary"), f"{folder}/index", 1_000)
    (_files(spark, f"{folder}/index").select("content", "file")
     .mapInArrow(ends, "first string, last string, file string, offset long, length long")
     .repartitionByRange("first").sortWithinPartitions("first", "offset").write.parquet(f"{folder}/directory"))


def _member(lines: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([gzip.compress("\n".join(lines).encode(), mtime=0)], pa.binary())], ["value"])


def _write_members(members: DataFrame, path: str, per_file: int) -> None:
    (members.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", SEPARATOR.decode("latin-1")).option("maxRecordsPerFile", per_file).text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content", F.element_at(F.split("path", "/"), -1).alias("file"))


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[memoryview, str]]:
    for batch in batches:
        for content, file in zip(batch["content"], batch["file"], strict=True):
            yield memoryview(content.as_buffer()), file.as_py()


def _read_range(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
