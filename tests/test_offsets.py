"""Positions, consumer offsets and late messages against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from scriptorium.operators import offsets
from scriptorium.plans import jobs
from scriptorium.sources.commits import read_commits, read_groups
from scriptorium.sources.topic import read_topic
from tests import brute


def _m(spark, tables):
    return read_topic(spark, f"{tables}/topic_messages.parquet")


def _latest_commits(tables):
    latest = {}
    for c in brute.load(tables, "consumer_commits"):
        k = (c["group_id"], c["partition"])
        key = (c["commit_time"], c["committed_offset"])
        if k not in latest or key > latest[k][0]:
            latest[k] = (key, c["committed_offset"])
    return {k: v[1] for k, v in latest.items()}


def test_dedupe_and_read(spark, tables):
    msgs = brute.load(tables, "topic_messages")
    deliveries = Counter((m["topic"], m["partition"], m["offset"]) for m in msgs)
    got = {(r.topic, r.partition, r.offset): r.deliveries
           for r in offsets.dedupe_redelivered(_m(spark, tables)).collect()}
    assert got == dict(deliveries)
    assert offsets.distinct_positions(_m(spark, tables)).count() == len(deliveries)


def test_resend_history(spark, tables):
    exp = {}
    for m in brute.distinct(brute.load(tables, "topic_messages")):
        if m["key"] is None or m["key"] == "data":
            continue
        e = exp.setdefault(m["key"], [0, 0, m["timestamp"], m["timestamp"]])
        e[0] += 1
        e[1] += brute.reason(m["value"]) is None
        e[2] = min(e[2], m["timestamp"])
        e[3] = max(e[3], m["timestamp"])
    got = {r.key: [r.n_sends, r.n_valid, r.first_ts, r.last_ts]
           for r in offsets.resend_history(_m(spark, tables)).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k][:2] == v[:2]
        assert got[k][2].timestamp() == v[2].timestamp() and got[k][3].timestamp() == v[3].timestamp()


@pytest.mark.parametrize("delay", [0, 60, 3600])
def test_late_messages(spark, tables, delay):
    msgs = sorted(brute.distinct(brute.load(tables, "topic_messages")),
                  key=lambda m: (m["partition"], m["offset"]))
    exp, prior = {}, {}
    for m in msgs:
        p = m["partition"]
        if p in prior and m["timestamp"] < prior[p] and \
                (prior[p] - m["timestamp"]).total_seconds() > delay:
            exp[(p, m["offset"])] = round((prior[p] - m["timestamp"]).total_seconds() * 1e6)
        prior[p] = max(prior.get(p, m["timestamp"]), m["timestamp"])
    got = {(r.partition, r.offset): r.delay_us for r in offsets.late_messages(_m(spark, tables), delay).collect()}
    assert got == exp


def test_late_messages_across_offset_buckets(spark, monkeypatch):
    monkeypatch.setattr(offsets, "OFFSET_BUCKET", 2)
    rows = [(0, o, f"2026-03-02 00:00:{s:02d}") for o, s in [(1, 50), (2, 10), (3, 20), (4, 55), (5, 0), (9, 1)]]
    df = spark.createDataFrame(rows, "partition int, offset long, ts string") \
        .selectExpr("'extraction' as topic", "partition", "offset", "cast(ts as timestamp) as timestamp")
    got = {r.offset: r.delay_us // 1_000_000 for r in offsets.late_messages(df, 5).collect()}
    assert got == {2: 40, 3: 30, 5: 55, 9: 54}


def test_consumer_lag(spark, tables):
    msgs = brute.distinct(brute.load(tables, "topic_messages"))
    groups = {g["group_id"]: g["auto_offset_reset"] for g in brute.load(tables, "consumer_groups")}
    commits = _latest_commits(tables)
    parts = {}
    for m in msgs:
        parts.setdefault(m["partition"], []).append(m["offset"])
    exp = {}
    for g, reset in groups.items():
        for p, offs in parts.items():
            c = commits.get((g, p))
            end = max(offs) + 1
            if c is not None:
                pending = sum(o >= c for o in offs)
            else:
                pending = {"earliest": len(offs), "latest": 0}.get(reset)
            exp[(g, p)] = (c, end, None if c is None else end - c, pending)
    got = {(r.group_id, r.partition): (r.committed, r.end_offset, r.lag, r.pending)
           for r in offsets.consumer_lag(_m(spark, tables),
                                         read_commits(spark, f"{tables}/consumer_commits.parquet"),
                                         read_groups(spark, f"{tables}/consumer_groups.parquet")).collect()}
    assert got == exp


def test_resume_from_commits(spark, tables):
    msgs = brute.distinct(brute.load(tables, "topic_messages"))
    groups = {g["group_id"]: g["auto_offset_reset"] for g in brute.load(tables, "consumer_groups")}
    commits = _latest_commits(tables)
    parts = {}
    for m in msgs:
        parts.setdefault(m["partition"], []).append(m["offset"])
    commits_df = read_commits(spark, f"{tables}/consumer_commits.parquet")
    groups_df = read_groups(spark, f"{tables}/consumer_groups.parquet")
    for g, reset in groups.items():
        missing = [p for p in parts if (g, p) not in commits]
        run = offsets.resume_from_commits(_m(spark, tables), commits_df, groups_df, g)
        if reset == "none" and missing:
            with pytest.raises(Exception, match="has no commit"):
                run.collect()
            continue
        starts = {}
        for p, offs in parts.items():
            c = commits.get((g, p))
            starts[p] = c if c is not None else (min(offs) if reset == "earliest" else max(offs) + 1)
        exp = {(m["partition"], m["offset"]) for m in msgs if m["offset"] >= starts[m["partition"]]}
        got = [(r.partition, r.offset) for r in run.collect()]
        assert len(got) == len(set(got)) and set(got) == exp


def test_lag_counts_alike_in_small_buckets(spark, tables, monkeypatch):
    args = (read_topic(spark, f"{tables}/topic_messages.parquet"), read_commits(spark, f"{tables}/consumer_commits.parquet"),
            read_groups(spark, f"{tables}/consumer_groups.parquet"))
    whole = sorted(map(tuple, offsets.consumer_lag(*args).collect()), key=repr)
    monkeypatch.setattr(offsets, "OFFSET_BUCKET", 7)
    assert sorted(map(tuple, offsets.consumer_lag(*args).collect()), key=repr) == whole


def test_reads_between_offsets(spark, tables):
    got = jobs.read_topic(spark, tables, start={0: 3}, end={0: 9, 1: 5}).collect()
    want = {(m["partition"], m["offset"]) for m in brute.load(tables, "topic_messages")}
    want = {(p, o) for p, o in want if (p != 0 or 3 <= o < 9) and (p != 1 or o < 5)}
    assert len(got) == len(want) and {(r.partition, r.offset) for r in got} == want
