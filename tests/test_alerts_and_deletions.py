"""Saved searches and deleted files against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scriptorium.plans import jobs
from scriptorium.sources.topic import read_topic
from scriptorium.streaming.alerts import SavedSearch, match_searches, read_alerts, stream_search_alerts
from tests.brute import distinct, first, load, reason, records, tokens


def _alerts(tables, searches):
    return sorted((s.name, r["partition"], r["offset"], r["key"] or "", first(r["metadata"], "resourceName") or "") for r in records(tables) for s in searches
                  if (s.words or s.conditions) and set(s.words) <= set(tokens(r["text"]))
                  and all(value in r["metadata"].get(name, []) for name, value in s.conditions.items()))


def _rows(alerts):
    return sorted((r["search"], r["partition"], r["offset"], r["key"] or "", r["resource_name"] or "") for r in alerts.collect())


def test_default_alerts(spark, tables):
    assert _rows(jobs.stream_search_alerts(spark, tables)) == _alerts(tables, jobs.SAVED_SEARCHES)


def test_alerts_are_raised_once_across_restarts(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.01")
    searches = [SavedSearch("nothing"), SavedSearch("twice", ["we", "we"]), SavedSearch("both", ["we", "Zada"]), SavedSearch("no file", conditions={"no": "such"})]
    messages = read_topic(spark, f"{tables}/topic_messages.parquet")
    for part in (0, 1, 0):
        messages.where(F.col("partition") % 2 == part).coalesce(1).write.mode("append").parquet(scratch + "/topic")
        stream_search_alerts(spark, scratch + "/topic", scratch + "/out", scratch + "/checkpoint", searches)
    assert _rows(read_alerts(spark, scratch + "/out")) == _alerts(tables, searches)
    with pytest.raises(ValueError):
        stream_search_alerts(spark, scratch + "/topic", scratch + "/o", scratch + "/c", [SavedSearch("a"), SavedSearch("a")])


def test_only_the_searches_are_broadcast(spark, capsys):
    # A made-up document whose terms look few to the optimizer, and searches that look many.
    records = spark.sql("SELECT 't' topic, 0 partition, 1L offset, 'k' key, timestamp'2026-03-02' timestamp, 'a b' text, map('n', array('v')) metadata")
    searches = spark.sparkContext.parallelize([(None, "a", "s", 1)]).toDF("name string, value string, search string, needed int")
    found = match_searches(records, searches)
    found.explain()
    assert "BuildRight" in (plan := capsys.readouterr().out) and "BuildLeft" not in plan
    assert [(r.search, r.offset) for r in found.collect()] == [("s", 1)]
