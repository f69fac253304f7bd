"""Statistics against plain-Python counts over the test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from scriptorium.operators import stats, words
from scriptorium.sources.topic import read_topic
from tests import brute


def _m(spark, tables):
    return read_topic(spark, f"{tables}/topic_messages.parquet")


def _as_counter(rows, key):
    return {getattr(r, key): r.n for r in rows}


def test_counts_by_key(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)
    assert stats.doc_count(m).first().n == len(recs)
    for fn, name, col in [(stats.count_by_name, "resourceName", "resource_name"),
                          (stats.count_by_author, "Author", "author"),
                          (stats.count_by_format, "dc:format", "doc_format")]:
        assert _as_counter(fn(m).collect(), col) == dict(Counter(brute.first(r["metadata"], name) for r in recs))
    years = Counter(brute.doc_year(brute.first(r["metadata"], "date")) for r in recs)
    assert _as_counter(stats.count_by_year(m).collect(), "doc_year") == dict(years)
    assert _as_counter(stats.count_by_metadata_key(m, "X-Parsed-By").collect(), "value") == dict(
        Counter(brute.first(r["metadata"], "X-Parsed-By") for r in recs))


def test_content_type_and_author_year(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)

    def mt(r):
        v = brute.first(r["metadata"], "Content-Type")
        return None if v is None else v.split(";", 1)[0].strip().lower()
    assert _as_counter(stats.count_by_content_type(m).collect(), "media_type") == dict(Counter(map(mt, recs)))
    got = {(r.author, r.doc_year): r.n for r in stats.count_by_author_year(m).collect()}
    assert got == dict(Counter((brute.first(r["metadata"], "Author"),
                                brute.doc_year(brute.first(r["metadata"], "date"))) for r in recs))


def test_batch_statistics_sum_to_count(spark, tables):
    recs = brute.records(tables)
    rows = stats.batch_document_statistics(_m(spark, tables)).collect()
    by_stat = Counter()
    for r in rows:
        by_stat[r.stat] += r.n
    assert by_stat == {s: len(recs) for s in ["doc_count", "name", "author", "year", "format"]}
    years = {r.group_key: r.n for r in rows if r.stat == "year"}
    expected = Counter(brute.doc_year(brute.first(r["metadata"], "date")) for r in recs)
    assert years == {(None if k is None else str(k)): v for k, v in expected.items()}


def test_windowed(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)

    def sec(ts):
        return int(ts.timestamp())
    got = Counter()
    for r in stats.windowed_stats(m).collect():
        assert (r.window_end - r.window_start).total_seconds() == 1
        got[int(r.window_start.timestamp())] = r.n
    assert got == Counter(sec(r["timestamp"]) for r in recs)
    hourly = {int(r.window_start.timestamp()): r.n for r in stats.windowed_stats(m, "1 hour").collect()}
    assert hourly == dict(Counter(sec(r["timestamp"]) // 3600 * 3600 for r in recs))
    per_window = stats.windowed_document_statistics(m).groupBy("stat").agg(F.sum("n").alias("n")).collect()
    assert {r.stat: r.n for r in per_window} == {s: len(recs) for s in ["doc_count", "name", "author", "year", "format"]}


def test_word_counts(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)
    expected = {}
    corpus, docs = Counter(), Counter()
    for r in recs:
        c = Counter(brute.tokens(r["text"]))
        for w, n in c.items():
            expected[(r["partition"], r["offset"], w)] = n
        corpus.update(c)
        docs.update(c.keys())
    got = {(r.partition, r.offset, r.word): r.n for r in words.word_counts_per_doc(m).collect()}
    assert got == expected
    cw = {r.word: (r.n, r.n_docs) for r in words.corpus_word_counts(m).collect()}
    assert cw == {w: (corpus[w], docs[w]) for w in corpus}


def test_tokens_per_doc_and_search(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)
    got = {(r.partition, r.offset): (r.n_chars, r.n_tokens, r.n_empty, r.n_distinct)
           for r in words.tokens_per_doc(m).collect()}
    exp = {}
    for r in recs:
        t = brute.tokens(r["text"])
        exp[(r["partition"], r["offset"])] = (len(r["text"]), len(t), t.count(""), len(set(t)))
    assert got == exp
    wanted = ["Zada", "zei,", "Zada"]
    hits = {(r.partition, r.offset): r.hits for r in words.keyword_search(m, wanted).collect()}
    exp_hits = {}
    for r in recs:
        t = brute.tokens(r["text"])
        if all(w in t for w in set(wanted)):
            exp_hits[(r["partition"], r["offset"])] = sum(t.count(w) for w in set(wanted))
    assert hits == exp_hits


def test_first_doc_and_preview(spark, tables):
    recs = sorted(brute.records(tables), key=lambda r: (r["partition"], r["offset"]))
    m = _m(spark, tables)
    c = Counter(brute.tokens(recs[0]["text"]))
    ranked = sorted(c.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))
    got = words.first_doc_words(m).orderBy("pos").collect()
    assert [(r.pos, r.word, r.n) for r in got] == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    prev = stats.preview(m).collect()
    assert [(r.partition, r.offset) for r in prev] == [(r["partition"], r["offset"]) for r in recs[:20]]


def test_first_doc_without_words_gives_nothing(spark):
    rows = [(None, b'{"text": " \\n", "metadata": {}}', "extraction", 0, 1, None, 0),
            (None, b'{"text": "later doc", "metadata": {}}', "extraction", 0, 2, None, 0)]
    schema = ("key string, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestamp_type int")
    assert words.first_doc_words(spark.createDataFrame(rows, schema)).count() == 0


def test_metadata_inventory(spark, tables):
    recs = brute.records(tables)
    exp = {}
    for r in recs:
        for k, v in r["metadata"].items():
            d = exp.setdefault(k, [0, 0, 0, 0])
            d[0] += 1
            d[1] += len(v)
            d[2] += len(v) >= 2
            d[3] += len(v) == 0
    got = {r.name: [r.n_docs, r.n_values, r.n_multi, r.n_empty]
           for r in stats.metadata_key_inventory(_m(spark, tables)).collect()}
    assert got == exp


def test_sketches_within_bounds(spark, tables):
    recs = brute.records(tables)
    m = _m(spark, tables)
    vocab = set()
    sizes = []
    corpus = Counter()
    for r in recs:
        t = brute.tokens(r["text"])
        vocab.update(t)
        sizes.append(len(t))
        corpus.update(t)
    est = words.approx_distinct_words(m).first().words_est
    assert abs(est - len(vocab)) <= 0.05 * len(vocab)
    total = sum(corpus.values())
    freq = {r.word: r.n_est for r in words.frequent_words(m).collect()}
    for w, c in corpus.items():
        if c >= 0.001 * total:
            assert w in freq
        if c < 0.0005 * total:
            assert w not in freq
    for w, n in freq.items():
        assert corpus[w] <= n <= corpus[w] + 0.0005 * total
    sizes.sort()
    mcount = len(sizes)
    for r in words.token_count_quantiles(m).collect():
        ranks = [i + 1 for i, x in enumerate(sizes) if x == r.n_tokens_est]
        assert any(abs(k - r.p * mcount) <= 0.01 * mcount + 1 for k in ranks)
    hourly = {}
    for r in recs:
        h = int(r["timestamp"].timestamp()) // 3600 * 3600
        hourly.setdefault(h, set())
        a = brute.first(r["metadata"], "Author")
        if a is not None:
            hourly[h].add(a)
    got = {int(r.window_start.timestamp()): r.authors_est
           for r in stats.approx_distinct_authors_per_hour(m).collect()}
    assert set(got) == set(hourly)
    for h, s in hourly.items():
        assert abs(got[h] - len(s)) <= 0.05 * len(s)


def test_malformed_dates_strict(spark, tables):
    import pytest
    with pytest.raises(Exception, match="malformed document date"):
        stats.malformed_dates(_m(spark, tables), strict=True).collect()


def test_malformed_dates(spark, tables):
    recs = brute.records(tables)
    exp = {(r["partition"], r["offset"]) for r in recs
           if brute.first(r["metadata"], "date") is not None
           and brute.doc_year(brute.first(r["metadata"], "date")) is None}
    got = {(r.partition, r.offset) for r in stats.malformed_dates(_m(spark, tables)).collect()}
    assert got == exp


def test_number_rows_spans_partitions(spark):
    from pyspark.sql import Window

    from scriptorium.operators.ordering import number_rows
    rows = [("hot" if i % 3 else f"g{i % 7}", i, f"w{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, w string")
    got = number_rows(df.repartition(5), ["g"], [F.col("w")]).collect()
    ref = df.withColumn("line", F.row_number().over(Window.partitionBy("g").orderBy("w"))).collect()
    assert sorted((r.g, r.w, r.line) for r in got) == sorted((r.g, r.w, r.line) for r in ref)
