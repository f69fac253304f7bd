"""Metadata lookups and record rendering.

Metadata is a ``MAP<STRING, ARRAY<STRING>>``: names are case-sensitive and a
name may carry several values, in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metadata_value(metadata: Column | str, name: str) -> Column:
    """First value stored under ``name`` (exact spelling); null when the name
    is absent or its list is empty."""
    return F.get(F.try_element_at(_col(metadata), F.lit(name)), 0)


def render_record(text: Column | str, metadata: Column | str) -> Column:
    """The record as one line of the text dump: the text, one space, then
    ``name=value`` for every value, names in code-point order and values in
    stored order, separated by single spaces."""
    m = _col(metadata)
    pairs = F.flatten(F.transform(
        F.array_sort(F.map_keys(m)),
        lambda k: F.transform(F.element_at(m, k), lambda v: F.concat(k, F.lit("="), v))))
    return F.concat(_col(text), F.lit(" "), F.coalesce(F.array_join(pairs, " "), F.lit("")))


def media_type(content_type: Column | str) -> Column:
    """A Content-Type value reduced to its media type: the part before the
    first ';', trimmed and lower-cased (``text/plain; charset=UTF-8`` is
    ``text/plain``)."""
    c = _col(content_type)
    return F.lower(F.regexp_replace(F.substring_index(c, ";", 1), r"(?U)^\s+|\s+$", ""))
