"""Subjects of documents made up for the tests, and of the topic's."""

from __future__ import annotations

import random

from scriptorium.operators.subjects import document_subjects
from scriptorium.plans import jobs

SUBJECTS = {"sea": "ship harbour sail wave anchor captain tide", "bread": "flour oven dough yeast crust baker salt",
            "law": "court judge appeal statute clause verdict plea"}
COMMON = "the and with from this that have"


def _archive(spark, texts):
    return spark.createDataFrame([(f"file:/{k}", f"{k}.txt", t) for k, t in enumerate(texts)], "path string, resource_name string, text string")


def test_documents_are_grouped_by_their_words(spark):
    rng = random.Random(3)
    made = [(name, " ".join(rng.choices(words.split(), k=20 * (k % 7 + 1)) + rng.choices(COMMON.split(), k=20 * (k % 7 + 1))))
            for name, words in SUBJECTS.items() for k in range({"sea": 60, "bread": 40, "law": 20}[name])]
    texts = [t.upper() if k % 2 else t for k, (_, t) in enumerate(made)]
    got = {int(r["path"][6:]): r for r in document_subjects(_archive(spark, [*texts, None, "", "12 a b !"]), subjects=3, telling=5).collect()}
    assert len(got) == len(made) + 3
    for k, (name, _) in enumerate(made):
        assert got[k]["subject"] == list(SUBJECTS).index(name)
        assert len(got[k]["telling_words"]) == 5 and set(got[k]["telling_words"]) <= set(SUBJECTS[name].split())
    assert all(got[len(made) + k]["subject"] is None and got[len(made) + k]["telling_words"] is None for k in range(3))


def test_archives_with_few_or_equal_documents(spark):
    assert document_subjects(_archive(spark, ["x"]).limit(0)).count() == 0
    assert [r["subject"] for r in document_subjects(_archive(spark, [None, "1 2"])).collect()] == [None, None]
    assert [r["subject"] for r in document_subjects(_archive(spark, ["same words here"] * 3)).collect()] == [0] * 3


def test_every_archived_path_has_one_row(spark, tables):
    got = jobs.document_subjects(spark, tables).collect()
    paths = [r["path"] for r in jobs.upsert_document_archive(spark, tables).select("path").collect()]
    assert sorted(r["path"] for r in got) == sorted(paths)
    assert any(r["telling_words"] for r in got)
