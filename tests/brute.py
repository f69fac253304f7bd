"""Plain-Python versions of the message rules, used to check the Spark jobs
row by row on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq

DATE_RE = re.compile(r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
                     r"(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)", re.ASCII)


def load(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        s = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        o = json.loads(s)
    except ValueError:
        return "bad_json"
    if not isinstance(o, dict):
        return "bad_json"
    if not isinstance(o.get("text"), str):
        return "bad_text"
    m = o.get("metadata")
    if not isinstance(m, dict) or not all(
            isinstance(v, list) and all(isinstance(x, str) for x in v) for v in m.values()):
        return "bad_metadata"
    return None


def distinct(messages: list[dict]) -> list[dict]:
    seen, out = set(), []
    for m in messages:
        k = (m["topic"], m["partition"], m["offset"])
        if k not in seen:
            seen.add(k)
            out.append(m)
    return out


def records(tables: str) -> list[dict]:
    """Distinct valid messages with decoded text and metadata."""
    out = []
    for m in distinct(load(tables, "topic_messages")):
        if reason(m["value"]) is None:
            o = json.loads(bytes(m["value"]).decode("utf-8"))
            out.append({**m, "text": o["text"], "metadata": o["metadata"]})
    return out


def first(meta: dict, name: str) -> str | None:
    v = meta.get(name)
    return v[0] if v else None


def tokens(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split("[ \n]", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def doc_year(date_raw: str | None) -> int | None:
    if date_raw is None:
        return 0
    if not DATE_RE.fullmatch(date_raw):
        return None
    try:
        return dt.date.fromisoformat(date_raw[:10]).year
    except ValueError:
        return None


def counts(values) -> Counter:
    return Counter(values)
