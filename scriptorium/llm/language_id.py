"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability for each language, from its own
features and from its neighbours, so texts that switch between languages are
followed word by word.  A text's language is the one with the most words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts
from .chains import follow, scaled

FEATURES = 1 << 18


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # by feature and language
    switches: np.ndarray  # log potentials from one word's language to the next


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every whole text; returns ``id_col, lang_pred, score``.

    The score is the share of the text's words expected to be in the language.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    ship_by_value()
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, model = texts.WordFinder(), Model(**shared.value)
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for low, high in texts.chunks(batch["text"]):
                found = find(batch["text"].slice(low, high - low))
                counts = np.diff(found.first)
                share, best = np.zeros(len(counts)), np.full(len(counts), len(names) - 1)
                some = np.flatnonzero(counts)
                if len(some) and model.languages:
                    words, word = np.unique(found.hashes, return_inverse=True)
                    scores = np.exp(_scores(found, model.weights, words))[word]
                    before, after = follow(scores, found.first, np.exp(model.switches))
                    chances = before * after
                    chances /= chances.sum(axis=1, keepdims=True)
                    totals = np.add.reduceat(chances, found.first[some])
                    best[some], share[some] = totals.argmax(axis=1), totals.max(axis=1) / counts[some]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(low, high - low), pa.array(names[best], pa.string()), pa.array(np.clip(share, 0, 1))],
                    ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 600, sample_chars: int = 800, steps: int = 40) -> Model:
    """Fit the model on a bounded sample: from ``per_language`` texts of each
    language, chosen by hash, a run of ``sample_chars`` characters at a place
    that the hash gives.

    All words of a text count as its language.  Half of the runs are spliced
    from two texts, so that the model also learns how languages change.
    """
    text, lang = F.col(text_col).cast("string"), F.col(lang_col).cast("string")
    rows = labelled.select(text.alias("text"), lang.alias("lang")).filter("lang is not null and text rlike '\\\\p{L}'")
    rows = rows.withColumn("order", F.xxhash64("text"))
    place = F.pmod("order", F.greatest(F.length("text") - sample_chars, F.lit(1))).cast("int")
    rows = rows.select("lang", "order", F.substring(F.col("text"), place + 1, F.lit(sample_chars)).alias("run"))
    chosen = rows.withColumn("n", F.row_number().over(W.partitionBy("lang").orderBy("order", "run"))).filter(F.col("n") <= per_language)
    sample = sorted((r["order"], r["lang"], r["run"]) for r in chosen.collect())
    languages = sorted({r[1] for r in sample})
    if not sample:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    return _fit(pa.array([r[2] for r in sample]), np.array([languages.index(r[1]) for r in sample]), languages, steps)


def _features(found: texts.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of the words at these places, and which word each belongs
    to (rising): the word itself, its first and last one to four bytes, and
    every three bytes in it."""
    start, end = found.start[at], found.end[at]
    word, spans = np.arange(len(at)), [(0, start, end)]
    spans += [(n, start, np.minimum(start + n, end)) for n in (1, 2, 3, 4)]
    spans += [(n + 4, np.maximum(end - n, start), end) for n in (1, 2, 3, 4)]
    hashes = [found.hash_of(a, b) + np.uint64(kind) for kind, a, b in spans]
    inner = np.maximum(end - start - 2, 0)
    owner = np.repeat(word, inner)
    first = np.arange(len(owner)) + np.repeat(start - (np.cumsum(inner) - inner), inner)
    hashes.append(found.hash_of(first, first + 3) + np.uint64(9))
    owner = np.concatenate([np.tile(word, len(spans)), owner])
    order = np.argsort(owner, kind="stable")
    return (texts.mix(np.concatenate(hashes)) % np.uint64(FEATURES)).astype(np.int64)[order], owner[order]


def _scores(found: texts.Words, weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Log potentials of each distinct word in each language."""
    order = np.argsort(found.hashes, kind="stable")
    at = order[np.searchsorted(found.hashes, words, sorter=order)]
    feature, owner = _features(found, at)
    out = np.add.reduceat(weights[feature], np.searchsorted(owner, np.arange(len(at)))).astype(np.float64)
    return np.clip(out - out.max(axis=1, keepdims=True), -30, 0)


def _fit(runs: pa.Array, language: np.ndarray, languages: list[str], steps: int) -> Model:
    """Raise the likelihood of the labels by gradient steps of adapted length."""
    found, k = texts.WordFinder()(runs), len(languages)
    rng = np.random.default_rng(3)
    pieces = []
    for run in range(len(runs)):  # without the words cut off at the ends
        word = np.arange(found.first[run] + 1, found.first[run + 1] - 1)
        word = word if len(word) else np.arange(found.first[run], found.first[run + 1])
        pieces.append((word, np.full(len(word), language[run])))
    for run in range(0, len(pieces) - 1, 2):
        other, cut = int(rng.integers(len(pieces))), rng.random()
        (a, la), (b, lb) = pieces[run], pieces[other]
        a_end, b_start = int(cut * len(a)), int(cut * len(b))
        pieces[run] = np.concatenate([a[:a_end], b[b_start:]]), np.concatenate([la[:a_end], lb[b_start:]])
    pieces = [p for p in pieces if len(p[0])]
    place, label = (np.concatenate(x) for x in zip(*pieces, strict=True))
    first = np.concatenate([[0], np.cumsum([len(p[0]) for p in pieces])])
    _, at, word = np.unique(found.hashes[place], return_index=True, return_inverse=True)
    feature, owner = _features(found, place[at])
    wanted, follows = np.eye(k)[label], np.ones(len(label), bool)
    follows[first[:-1]] = False
    pairs = np.zeros((k, k))
    np.add.at(pairs, (label[:-1][follows[1:]], label[1:][follows[1:]]), 1)
    weights, switches = np.zeros((FEATURES, k)), np.zeros((k, k))
    past, past_switches = np.full((FEATURES, k), 1e-8), np.full((k, k), 1e-8)
    begins = np.searchsorted(owner, np.arange(len(at)))
    for _ in range(steps):
        own = np.add.reduceat(weights[feature], begins)
        scores, switch = np.exp(np.clip(own - own.max(axis=1, keepdims=True), -30, 0))[word], np.exp(switches)
        before, after = follow(scores, first, switch)
        miss = wanted - scaled(before * after)
        by_word = np.stack([np.bincount(word, miss[:, j], len(at)) for j in range(k)], 1)[owner]
        slope = np.stack([np.bincount(feature, by_word[:, j], FEATURES) for j in range(k)], 1) - 0.02 * weights
        past += slope ** 2
        weights += 0.3 * slope / np.sqrt(past)
        joint = before[:-1, :, None] * switch * (scores[1:] * after[1:])[:, None]
        joint = (joint / joint.sum(axis=(1, 2), keepdims=True))[follows[1:]].sum(axis=0)
        past_switches += (pairs - joint) ** 2
        switches += 0.3 * (pairs - joint) / np.sqrt(past_switches)
    return Model(languages, weights.astype(np.float32), switches)
