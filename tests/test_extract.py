"""Extraction and directory scans over files built by the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from scriptorium.operators import files as file_ops
from scriptorium.sources.files import read_file_table, regular_files, scan_directory

DOCX_CORE = ('<?xml version="1.0"?><cp:coreProperties xmlns:cp="http://schemas.openxmlformats.org/package/'
             '2006/metadata/core-properties" xmlns:dc="http://purl.org/dc/elements/1.1/" '
             'xmlns:dcterms="http://purl.org/dc/terms/"><dc:creator>Ann Writer</dc:creator>'
             '<dcterms:modified>2019-05-01T10:00:00Z</dcterms:modified></cp:coreProperties>')
DOCX_BODY = ('<?xml version="1.0"?><w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/'
             '2006/main"><w:body><w:p><w:r><w:t>first para</w:t></w:r><w:r><w:t>graph</w:t></w:r></w:p>'
             '<w:p><w:r><w:t>second</w:t></w:r></w:p></w:body></w:document>')
ODT_CONTENT = ('<?xml version="1.0"?><office:document-content xmlns:office="urn:oasis:names:tc:opendocument:'
               'xmlns:office:1.0" xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"><office:body>'
               '<office:text><text:p>odt one</text:p><text:p>odt<text:s/>two</text:p></office:text>'
               '</office:body></office:document-content>')
ODT_META = ('<?xml version="1.0"?><office:document-meta xmlns:office="urn:oasis:names:tc:opendocument:xmlns:'
            'office:1.0" xmlns:meta="urn:oasis:names:tc:opendocument:xmlns:meta:1.0" '
            'xmlns:dc="http://purl.org/dc/elements/1.1/"><office:meta><dc:creator>Odt Author</dc:creator>'
            '<dc:date>2020-01-02T03:04:05Z</dc:date></office:meta></office:document-meta>')
HTML = ('<!DOCTYPE html><html><head><title>Page T</title><meta name="author" content="Hal Page">'
        '<style>p{x:1}</style><script>var s="</p>";</script></head><body><nav>Home &amp; more</nav>'
        '<p>one<b>two</b> three<p>four &copy;</body>')


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in members.items():
            z.writestr(name, body)
    return buf.getvalue()


def _files():
    docx = _zip({"word/document.xml": DOCX_BODY, "docProps/core.xml": DOCX_CORE})
    odt = _zip({"mimetype": "application/vnd.oasis.opendocument.text", "content.xml": ODT_CONTENT,
                "meta.xml": ODT_META})
    long_text = ("word " * 30000).encode()
    return {
        "a.txt": b"Hello World.\nLorem ipsum etc.",
        "latin.txt": bytes([0x63, 0x61, 0x66, 0xE9]),
        "bom.txt": b"\xef\xbb\xbfbom text",
        "utf16.txt": b"\xff\xfe" + "wide é".encode("utf-16-le"),
        "broken16.txt": b"\xff\xfe" + "ab".encode("utf-16-le") + b"\x00\xd8" + b"c",
        "page.html": HTML.encode(),
        "rec.xml": b'<?xml version="1.0"?><r><creator>X Y</creator><modified>2021-01-01T00:00:00Z</modified>'
                   b'<body>xml body</body></r>',
        "doc.docx": docx,
        "doc.odt": odt,
        "broken.docx": docx[: len(docx) // 2],
        "other.zip": _zip({"a.txt": "x"}),
        "scan.pdf": b"%PDF-1.4\n1 0 obj",
        "img.png": b"\x89PNG\r\n\x1a\n0000",
        "misnamed.txt": odt,
        "long.txt": long_text,
        "empty.txt": b"",
    }


def _table(spark, files: dict[str, bytes | None], folder: str = "file:/in"):
    rows = [(f"{folder}/{n}", dt.datetime(2024, 1, 1), len(b) if b is not None else 5, b)
            for n, b in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_scan_and_regular_files(spark):
    names = ["a.txt", "é.txt", "b c+d%.txt", "sub/n.txt", "k=v/n.txt", ".hid", "_u.txt", "z.txt",
             ".cache/x.txt", "sub/_tmp/y.txt"]
    rows = [(f"file:/w/Neuer Ordner/{n}", dt.datetime(2024, 1, 1), 0 if n == "z.txt" else 3, b"abc")
            for n in names] + [("file:/w/Neuer Ordner2/a.txt", dt.datetime(2024, 1, 1), 3, b"abc")]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    scanned = {r.path.split("Ordner/")[1] for r in scan_directory(df, "file:/w/Neuer Ordner").collect()}
    assert scanned == {"a.txt", "é.txt", "b c+d%.txt", "sub/n.txt", "k=v/n.txt"}
    direct = {r.resource_name for r in regular_files(df, "file:/w/Neuer Ordner").collect()}
    assert direct == {"a.txt", "é.txt", "b c+d%.txt"}


def test_file_reports(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    df = read_file_table(spark, f"{tables}/doc_files.parquet")
    inv = file_ops.file_inventory_by_folder(df).collect()
    assert sum(r.n_files for r in inv) == df.count()
    summary = file_ops.extraction_error_summary(df).collect()
    assert sum(r.n_files for r in summary) == df.count()
    q = file_ops.quarantine_failed_extractions(df)
    failed = sum(r.n_files for r in summary if r.outcome != "ok")
    assert q.count() == failed
    assert set(r.error for r in q.collect()) <= {"unreadable", "unsupported", "corrupt"}
    assert df.where(F.col("content").isNull()).count() == q.where(F.col("error") == "unreadable").count()
