"""Author spellings against plain Python."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

from scriptorium.operators.authors import merge_author_spellings
from scriptorium.plans import jobs
from tests.brute import records


def _merged(metadata: list[dict]) -> dict:
    n = Counter(s for m in metadata for s in {v for k, vs in m.items() if k.lower() == "author" for v in vs} if s.strip())
    groups = defaultdict(list)
    for s in n:
        groups[unicodedata.normalize("NFC", s).strip().lower()].append(s)
    best = {key: min(group, key=lambda s: (-n[s], s)) for key, group in groups.items()}
    return {s: (unicodedata.normalize("NFC", best[key]).strip(), n[s]) for key, group in groups.items() for s in group}


def test_spellings_of_the_topic(spark, tables):
    got = jobs.merge_author_spellings(spark, tables).collect()
    want = _merged([r["metadata"] for r in records(tables)])
    assert want and len(got) == len(want) and {r["spelling"]: (r["author"], r["n"]) for r in got} == want


def test_made_up_spellings(spark):
    metadata = [{"Author": ["Zoë", "Zoë"]}, {"AUTHOR": ["Zoe\u0308 "], "author": ["ZOË"]}, {"author": ["Zoe\u0308 ", "", " "]}, {"Authors": ["x"]}, {}]
    rows = [(json.dumps({"text": "", "metadata": m}).encode(), "t", 0, k // 2) for k, m in enumerate(m for m in metadata for _ in range(2))]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    assert {r["spelling"]: (r["author"], r["n"]) for r in merge_author_spellings(messages).collect()} == _merged(metadata)
    assert merge_author_spellings(messages.limit(0)).count() == 0
