"""Operators on documents, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import language_id, mixture, near_duplicates, packing, quality_rules, quality_score, repeated_passages

SCHEMA = "doc_id long, text string, source string, row long, id string, digest string"
#: Null, empty, blank, short, repeated and very long texts.
ODD = [None, "", " \n\t", "one", "two words", "same words here today again", "same words here today again", "x " * 60_000]


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, f"s{k % 3}" if k % 5 else None, 7, "c", "d") for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _edited(text: str, every: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for k in range(rng.randrange(every), len(words), every):
        words[k] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    base = _prose(1, 200)
    texts = [*ODD, base, base.upper(), *[_edited(base, every, k) for k, every in enumerate([25, 40, 60, 90, 120] * 6)], *[_prose(k, 80) for k in range(5, 15)]]
    texts = [t.lower() if t and k % 2 else t for k, t in enumerate(texts)]
    sets = []
    for t in texts:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [
        (k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))]


def test_a_group_larger_than_a_block_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 5)
    monkeypatch.setattr(near_duplicates, "SHINGLES", 1_000)
    base = _prose(2, 200)
    got = near_duplicates.near_duplicates(_docs(spark, [_edited(base, 150, k) for k in range(40)])).collect()
    assert {r["component_id"] for r in got} == {0}


def test_many_short_near_copies_are_compared_a_few_at_a_time(spark, monkeypatch):
    compare = near_duplicates._similar

    def limited(sets, similarity):
        assert len(sets) <= 100
        return compare(sets, similarity)

    monkeypatch.setattr(near_duplicates, "_similar", limited)
    monkeypatch.setattr(near_duplicates, "DOCUMENTS", 25, raising=False)
    got = near_duplicates.near_duplicates(_docs(spark, [f"{_prose(8, 19)} last{k}" for k in range(300)])).collect()
    assert [r["component_id"] for r in got] == [0] * 300


def test_dropping_near_duplicates_keeps_one_row_of_a_group_and_null_ids(spark):
    text = _prose(3, 50)
    left = near_duplicates.drop_near_duplicates(_docs(spark, [text, text, text, text, _prose(4, 50)], [5, 5, 9, None, 6]))
    assert Counter(r["doc_id"] for r in left.collect()) == {5: 1, None: 1, 6: 1}


def test_documents_survive_a_second_scan_that_splits_files_otherwise(spark, scratch):
    texts = [_prose(k, 40) for k in range(40)]
    _docs(spark, texts).repartition(8).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    unique, mixed = near_duplicates.drop_near_duplicates(docs), mixture.mix(docs, weights=(1,), most=1)
    joined = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for name, value in joined.items():
            spark.conf.set(name, value)
        assert docs.rdd.getNumPartitions() == 1
        assert sorted(r["doc_id"] for r in unique.collect()) == list(range(40))
        whole = {r["doc_id"] for r in mixed.collect()}
    finally:
        for name in joined:
            spark.conf.unset(name)
    assert len(whole) == mixed.count() > 20


def test_repeated_passages_go_from_later_documents_only(spark):
    passage, own = _prose(5, 90), [_prose(k, 60) for k in range(20, 26)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", own[4], *ODD, None]
    ids = [*range(len(texts) - 1), None]
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(_docs(spark, texts, ids)).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] == own[4]
    cut = got[1]["text"]
    assert cut.startswith(own[2]) and cut.endswith(own[3]) and len(_words(cut)) < 120 + 30
    at, rest = 0, ""
    for span in got[1]["removed"]:
        rest, at = rest + texts[1][at:span["start"]], span["end"]
    assert cut == rest + texts[1][at:]
    assert all(got[k + 3]["text"] == t for k, t in enumerate(ODD))


def test_repeated_passages_are_found_whatever_the_white_space(spark):
    rng, passages = random.Random(9), [_prose(k, 100) for k in range(200, 215)]
    other = ["".join(w + rng.choice([" ", "  ", "\n", "\t", "\r\n"]) for w in p.split()) for p in passages]
    texts = [*[f"{_prose(300 + k, 30)} {p} {_prose(400 + k, 30)}" for k, p in enumerate(passages)],
             *[f"{_prose(500 + k, 30)} {p} {_prose(600 + k, 30)}" for k, p in enumerate(other)]]
    got = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(_docs(spark, texts)).collect()}
    assert all((len(_words(got[k])) < 100) == (k >= 15) for k in got)


def test_texts_are_cut_only_once_to_find_repeats(spark, monkeypatch):
    plans, saved = [], repeated_passages.saved
    monkeypatch.setattr(repeated_passages, "saved", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or saved(df, name))
    repeated_passages.remove_repeated_passages(_docs(spark, [_prose(5, 90), f"{_prose(5, 90)} {_prose(6, 30)}"]))
    assert sum(plan.count("MapInArrow") for plan in plans) == 1


def test_a_passage_that_a_document_repeats_counts_once():
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [f"{_prose(5, 90)} " * 50, ""]})
    runs = [tuple(r.values()) for out in repeated_passages._digests(20)([batch]) for r in out.to_pylist()]
    assert runs and len(runs) == len(set(runs))


def test_phrases_known_from_several_documents_stay(spark):
    words = _prose(7, 120).split()
    known = [" ".join(words[k:k + 15]) for k in range(0, 110, 5)]
    texts = [*[f"{_prose(40 + k, 30)} {phrase} {_prose(80 + k, 30)}" for k, phrase in enumerate(known)], " ".join(words)]
    got = repeated_passages.remove_repeated_passages(_docs(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts))


def test_text_statistics_equal_plain_python(spark):
    texts = [*ODD, "a b c a b c a b c", "l1 x\nl1 x\n\n \nl1 x", "# é* | <b> É!", _prose(6, 300) + " " + _prose(6, 40)]
    for row in quality_rules.text_statistics(_docs(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        w = _words(text)
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if _words(line)]
        assert row[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_stages_leave_columns_of_any_name_alone(spark):
    names = ["_row", "_copies", "_copy", "_whole", "removed", "text_", "row", "id", "others"]
    docs = _docs(spark, [_prose(k, 60) for k in range(6)]).select("doc_id", "text", "source", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    want = sorted(docs.collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(quality_rules.drop_poor_documents(docs, labels).collect()) == want
    assert sorted(near_duplicates.drop_near_duplicates(docs).collect()) == want
    assert sorted(repeated_passages.remove_repeated_passages(docs).drop("_removed").collect()) == want
    assert set(mixture.mix(docs).collect()) <= set(want)


def test_learned_rules_find_junk_and_need_labels(spark):
    texts = [_prose(k, 80) if k % 3 else " ".join(w + "***" for w in _prose(k, 80).split()) for k in range(150)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(90)] + [(None, 1), (91, None)], "doc_id long, quality int")
    left = {r["doc_id"] for r in quality_rules.drop_poor_documents(docs, labels).collect()}
    assert left == {k for k in range(150) if k % 3}
    assert quality_rules.quality_verdicts(docs, labels.limit(0)).filter("kept").count() == 150


def test_mixture_meets_its_targets(spark):
    sizes = {"a": 400, "b": 30, "c": 200, None: 90}
    rows = [(s, _prose(k, 5 + k % 40)) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(k, t, s, 1) for k, (s, t) in enumerate(rows)], "doc_id long, text string, source string, copies int")
    got = mixture.mix_copies(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total, weight = sum(r["size"] for r in got), {"a": 1, "b": 2, "c": 3, None: 1}
    own = {s: sum(r["size"] for r in got if r["source"] == s) for s in sizes}
    full: set = set()
    while True:
        level = (total - sum(3 * own[s] for s in full)) / sum(weight[s] for s in sizes if s not in full)
        if not (more := {s for s in sizes if s not in full and level * weight[s] > 3 * own[s]}):
            break
        full |= more
    assert full == {"b"}
    for s in sizes:
        target = 3 * own[s] if s in full else level * weight[s]
        mine = [r for r in got if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in mine) == pytest.approx(target, rel=0.01)
        assert all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in mine)
    assert mixture.mix(docs).count() == sum(r["copies"] for r in got)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a <|endoftext|> b é 漢字", " " * 20_000 + "x", *[_prose(k, 10 * k) for k in range(1, 30)]]
    got = packing.pack(_docs(spark, texts, [*range(len(texts) - 1), None]), file, max_tokens=256).collect()
    tokenizer = Tokenizer.from_file(file)
    for k, text in enumerate(texts[:-1]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == k)
        assert [p[0] for p in mine] == list(range(-(-len(ids) // 256))) and sum(p[2] for p in mine) == len(ids)
        for _, start, length, crc in mine:
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[start:start + length])) == crc
    sequences: dict = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in got) / 256 + 1


def test_languages_of_held_out_texts(spark):
    table = [("en", "the and of with that this from have which"), ("de", "der und die nicht mit auf ist eine werden"), ("fr", "le et les dans pour que est une avec")]
    rng = random.Random(1)
    made = [(name, " ".join(rng.choices(words.split(), k=rng.randint(5, 60)))) for _ in range(60) for name, words in table]
    docs = spark.createDataFrame([(k, t, name) for k, (name, t) in enumerate(made)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id < 90"))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[k]["lang_pred"] == name and 0.5 < got[k]["score"] <= 1 for k, (name, _) in enumerate(made))
    mixed = " ".join(["the and of with that"] * 30 + ["der und die nicht mit"] * 60)
    odd = _docs(spark, [None, "", "12 ###", mixed])
    assert [(r["lang_pred"], round(r["score"], 1)) for r in language_id.identify_languages(odd, model).orderBy("doc_id").collect()] == [
        ("und", 0), ("und", 0), ("und", 0), ("de", 0.7)]
    assert language_id.identify_languages(odd, language_id.learn_languages(docs.limit(0))).filter("lang_pred = 'und'").count() == 4


def test_quality_scores_of_held_out_texts(spark):
    texts = [_prose(k, 80) if k % 3 else " ".join(w + "***" for w in _prose(k, 80).split()) for k in range(150)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(90)] + [(91, None)], "doc_id long, quality int")
    got = quality_score.score_quality(docs, quality_score.learn_quality(docs, labels)).filter("doc_id < 150").collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 3 > 0) for r in got)
    assert quality_score.score_quality(docs, quality_score.learn_quality(docs, labels.limit(0))).filter("score = 0.5").count() == 152


def test_empty_tables_give_empty_results(spark):
    docs, labels = _docs(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (near_duplicates.near_duplicates(docs), repeated_passages.remove_repeated_passages(docs), quality_rules.quality_verdicts(docs, labels),
                mixture.mix_copies(docs), packing.pack(docs, file), language_id.identify_languages(docs, language_id.learn_languages(docs.withColumn("lang", F.lit("en"))))):
        assert out.count() == 0
