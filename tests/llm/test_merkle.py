"""The Merkle tree against a recursive version, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scriptorium.llm import merkle

COLUMNS = ["doc_id", "lang", "n", "text"]


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]])


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _neighbours(levels: list[list[str]], at: int) -> list[str]:
    return [(level[at >> k ^ 1:] or [""])[0] if at >> k ^ 1 < len(level) else "" for k, level in enumerate(levels[:-1])]


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_plain_version(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "LEVELS", height)
    rows = [(k * 7 % 101, ["de", "en", "én", None, ""][min(k % 11, 4)], None if k % 9 == 0 else k, ["", None, "é\n", "x" * 100_000][k % 4], "root") for k in range(101)]
    rows += [(500, "one", 1, "alone", ""), (600, "two", 1, "same", ""), (600, "two", 1, "same", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n long, text string, root string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.col("n") + 1).otherwise(F.col("n"))
    got = merkle.dataset_manifest(docs, COLUMNS, copy={"n": changed}).collect()
    names = sorted({r[1] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_levels([_leaf(r) for r in sorted((r for r in rows if r[1] == name), key=lambda r: r[0])]) for name in names]
    top = _levels([tree[-1][0] for tree in trees])
    want = []
    for t, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, row in enumerate(sorted((r for r in rows if r[1] == name), key=lambda r: r[0])):
            same = row[2] is None or row[0] % 5 > 0
            want.append((row[0], _leaf(row), tree[-1][0], top[-1][0], [*_neighbours(tree, at), *_neighbours(top, t)], same))
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in got) == sorted(want)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None)], "doc_id long, lang string, n long, text string")
    (row,) = merkle.dataset_manifest(docs, COLUMNS).collect()
    assert row["leaf"] == row["root"] == _hash("----") and row["proof"] == [] and row["verified"]
    assert merkle.dataset_manifest(docs.limit(0), COLUMNS).count() == 0
