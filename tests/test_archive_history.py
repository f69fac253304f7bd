"""The search index and the change log against plain Python, merged in any order."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scriptorium.plans import jobs
from scriptorium.schemas import MESSAGES
from scriptorium.sinks import change_log, search_index
from scriptorium.sources.topic import read_topic
from tests.brute import records


def _by_path(tables):
    """Valid messages of each path, in the order in which they were sent."""
    found = defaultdict(list)
    for r in records(tables):
        if r["key"] not in (None, "data"):
            found[r["key"]].append(r)
    return {path: sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])) for path, rows in found.items()}


def _weights(tables):
    words = {path: Counter(w for w in rows[-1]["text"].replace("\n", " ").split(" ") if w) for path, rows in _by_path(tables).items()}
    holding, n = Counter(w for counts in words.values() for w in counts), len(words)
    mean = sum(map(Counter.total, words.values())) / n
    return {(w, path): (k, math.log(1 + (n - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * k / (k + 1.2 * (0.25 + 0.75 * counts.total() / mean)))
            for path, counts in words.items() for w, k in counts.items()}


def test_search_index(spark, tables):
    want = _weights(tables)
    got = {(r["word"], r["path"]): (r["n"], r["weight"]) for r in jobs.build_search_index(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9) for k in want)


def _in_parts(spark, tables):
    """The topic in three parts out of order, the first of them twice."""
    messages = read_topic(spark, f"{tables}/topic_messages.parquet")
    parts = [messages.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == k) for k in (2, 0, 1)]
    return [*parts, parts[0]]


def test_search_finds_the_newest_versions_first_by_weight(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.01")
    for part in _in_parts(spark, tables):
        search_index.merge_into_index(spark, scratch + "/index", part)
    want, words = Counter(), ["we", "Zada", "no such word"]
    for (word, path), (_, weight) in _weights(tables).items():
        if word in words:
            want[path] += weight
    got = search_index.search_index(spark, scratch + "/index", words).collect()
    assert {r["path"]: round(r["score"], 9) for r in got} == {path: round(score, 9) for path, score in want.items()}
    assert [r["score"] for r in got] == sorted((r["score"] for r in got), reverse=True)


def test_words_of_a_text_are_counted_once_in_a_merge(spark, scratch, monkeypatch):
    # Made-up documents for the test; one has no path, two have no words.
    sent = [("a", "x y x"), ("b", " \n"), ("b", "y  z"), ("data", "x"), ("c", "")]
    rows = [(key, json.dumps({"text": text, "metadata": {}}).encode(), "t", 0, k, datetime(2026, 3, 2, 0, 0, k), 0) for k, (key, text) in enumerate(sent)]
    messages = spark.createDataFrame([*rows, rows[0]], MESSAGES)
    counted, count = spark.sparkContext.accumulator(0), search_index.with_token_counts

    @F.udf("string")
    def seen(text):
        counted.add(1)
        return text

    monkeypatch.setattr(search_index, "with_token_counts", lambda df: count(df.withColumn("text", seen.asNondeterministic()("text"))))
    search_index.merge_into_index(spark, scratch + "/index", messages)
    assert counted.value == 3
    assert {(r["path"], r["length"]) for r in spark.read.parquet(scratch + "/index/documents").collect()} == {("a", 3), ("b", 2), ("c", 0)}
    got = search_index.read_index(spark, scratch + "/index").collect()
    assert sorted((r["word"], r["path"], r["n"]) for r in got) == [("x", "a", 2), ("y", "a", 1), ("y", "b", 1), ("z", "b", 1)]


def test_reading_the_index_shuffles_its_words_once(spark, data_dir, scratch):
    search_index.merge_into_index(spark, scratch + "/index", read_topic(spark, f"{data_dir}/sf0.01/topic_messages.parquet"))
    # As for an index whose list of documents is too long for a broadcast.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        plan = search_index.read_index(spark, scratch + "/index")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(re.findall(r"FileScan parquet \[word#", plan)) == 1


def _versions(tables):
    out = []
    for path, rows in _by_path(tables).items():
        kept = [r for before, r in zip([None, *rows], rows) if before is None or (before["text"], before["metadata"]) != (r["text"], r["metadata"])]
        previous = {id(r): before for before, r in zip([None, *rows], rows)}
        for k, r in enumerate(kept):
            old = previous[id(r)]
            names = old and tuple(sorted(n for n in {*old["metadata"], *r["metadata"]} if old["metadata"].get(n) != r["metadata"].get(n)))
            out.append((path, k + 1, r["partition"], r["offset"], old and old["text"] != r["text"], names))
    return sorted(out, key=lambda row: row[:2])


def test_change_log(spark, tables, scratch):
    for part in _in_parts(spark, tables):
        change_log.add_to_history(scratch + "/history", part)
    for log in (jobs.document_change_log(spark, tables), change_log.read_versions(spark, scratch + "/history")):
        rows = sorted(log.collect(), key=lambda r: (r["path"], r["version"]))
        assert [(r["path"], r["version"], r["partition"], r["offset"], r["text_changed"],
                 r["changed_names"] if r["changed_names"] is None else tuple(r["changed_names"])) for r in rows] == _versions(tables)
        following = {(r["path"], r["version"] - 1): r["valid_from"] for r in rows}
        assert all(r["valid_to"] == following.get((r["path"], r["version"])) for r in rows)
