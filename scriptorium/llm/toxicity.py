"""Find toxic words with a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words of toxic documents
that carry a beginning, an ending or a spelling found far more often there than
elsewhere count as labelled toxic, all others as clean.  The field learns from
these words how features and neighbours tell toxic ones.  Forward-backward then
gives each word of a text its chance of being toxic; runs of likely ones are the
text's toxic spans, and their expected number for the text's length is its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts
from .chains import follow, scaled
from .tables import labelled_sample, saved

FEATURES = 1 << 18
#: Bytes at the beginning and the end of a word that are features.
AFFIXES = (3, 4, 5, 6, 7, 8)
#: A feature labels words if it is in this many toxic documents, and this much
#: (as a logarithm) more common in them than in clean ones.
MIN_DOCUMENTS, MIN_ODDS = 5, 2.0
#: Parts of the labelled sample; each sends sums of 2 MB to the driver at every step.
TASKS = 12


@dataclass
class Model:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))  # how much a feature speaks for toxic
    bias: float = 0.0
    switches: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # log potentials from one word to the next
    score: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0, 0]))  # see _measures


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; returns ``id_col, score, spans``.

    ``spans`` are the ``start, end`` character positions of runs of words that are
    more likely toxic than not.  Null counts as empty; a text without words has no
    spans and the score of a text without toxic words.  Each row is scored for
    itself, repeated rows too.
    """
    ship_by_value()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, model = texts.WordFinder(), Model(**shared.value)
        for batch in batches:
            for low, high in texts.chunks(batch["text"]):
                column = batch["text"].slice(low, high - low)
                found = find(column)
                features, word = _features(found)
                toxic = _marginals(model, features, word, found.first)[0]
                score = 1 / (1 + np.exp(-np.clip(_measures(toxic, found.first) @ model.score, -30, 30)))
                start, end, spans = _spans(found, texts.text_offsets(column), toxic >= 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(low, high - low), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], fields=list(place)))],
                    ["id", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, spans array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = 4_000, steps: int = 20) -> Model:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of
    their ids, with their whole texts.

    The texts stay in Spark: each step's tasks return sums of fixed size.  Null
    labels don't count; a document with several labels is toxic if one says so.
    Without toxic or without clean documents every text gets the score of the
    only kind there is, 0 without any labels.
    """
    ship_by_value()
    few = labelled_sample(docs, labels, id_col, label_col, sample)
    texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = saved(texts_of.join(F.broadcast(few), "id").select("text", "label").repartition(TASKS), "toxicity-sample")
    kinds = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return Model(score=np.array([30.0 if kinds.get(1) else -30.0, 0, 0]))
    clean, toxic = (_summed(chosen.mapInArrow(_documents_with(label), "sums binary")) for label in (0, 1))
    odds = np.log((toxic + 0.5) / (kinds[1] + 1)) - np.log((clean + 0.5) / (kinds[0] + 1))
    odds[toxic < MIN_DOCUMENTS] = -np.inf
    rare = toxic + clean < 3
    words = saved(chosen.mapInArrow(_labelled(odds), "label int, first binary, word binary, features binary, toxic binary"), "toxicity-words")
    model = Model()
    state = np.zeros(FEATURES + 5)
    past = np.full(len(state), 1e-8)
    for _ in range(steps):
        slope = _summed(words.mapInArrow(_slopes(model), "sums binary"))
        slope[:FEATURES] -= 0.02 * state[:FEATURES]
        slope[:FEATURES][rare] = 0  # says nothing about other documents
        past += slope ** 2
        state += 0.3 * slope / np.sqrt(past)
        model = Model(state[:FEATURES].copy(), float(state[FEATURES]), state[FEATURES + 1:].reshape(2, 2).copy())
    measured = words.mapInArrow(_measured(model), "label int, toxic double, words double").toPandas().to_numpy()
    model.score = _logistic(np.column_stack([np.ones(len(measured)), measured[:, 1:]]), measured[:, 0])
    return model


def _summed(rows: DataFrame) -> np.ndarray:
    """Add up the one array that each task returns."""
    return sum(np.frombuffer(r["sums"]) for r in rows.collect())


def _features(found: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """The features of each distinct word, and which of these each word is."""
    _, at, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    start, end = found.start[at], found.end[at]
    spans = [(start, end)] + [(start, np.minimum(start + n, end)) for n in AFFIXES] + [(np.maximum(end - n, start), end) for n in AFFIXES]
    hashes = [texts.mix(found.hash_of(a, b) + np.uint64(kind)) % np.uint64(FEATURES) for kind, (a, b) in enumerate(spans)]
    return np.stack(hashes, 1).astype(np.int32), word


def _marginals(model: Model, features: np.ndarray, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and what it was computed from."""
    if not len(word):
        none = np.zeros((0, 2))
        return none[:, 0], none, none, none
    own = np.clip(model.weights[features].sum(axis=1) + model.bias, -30, 30)
    scores = np.stack([1 / (1 + np.exp(own)), 1 / (1 + np.exp(-own))], 1)[word]
    before, after = follow(scores, first, np.exp(model.switches))
    return scaled(before * after)[:, 1], scores, before, after


def _measures(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a text's score depends on: 1, and the logarithms of its expected
    number of toxic words and of its number of words."""
    sums = np.concatenate([[0], np.cumsum(toxic)])
    return np.stack([np.ones(len(first) - 1), np.log(np.diff(sums[first]) + 1e-3), np.log1p(np.diff(first))], 1)


def _spans(found: texts.Words, offsets: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character positions of runs of toxic words, and where each text's runs begin."""
    opens, closes = toxic.copy(), toxic.copy()
    inner = np.ones(len(toxic), bool)  # words that follow another one of their text
    inner[found.first[:-1][np.diff(found.first) > 0]] = False
    opens[1:] &= ~(toxic[:-1] & inner[1:])
    closes[:-1] &= ~(toxic[1:] & inner[1:])
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    runs = np.searchsorted(opens, found.first)
    # Bytes that continue a character don't count.
    chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    origin = np.repeat(chars[offsets[:-1] - offsets[0]], np.diff(runs))
    return chars[found.start[opens]] - origin, chars[found.end[closes]] - origin, runs


def _documents_with(label: int) -> Callable:
    """In how many documents with this label each feature is."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, sums = texts.WordFinder(), np.zeros(FEATURES)
        for batch in batches:
            column = batch.filter(pa.array(batch["label"].to_numpy() == label))["text"]
            for low, high in texts.chunks(column):
                found = find(column.slice(low, high - low))
                features, word = _features(found)
                for a, b in zip(found.first[:-1], found.first[1:], strict=True):
                    sums[np.unique(features[np.unique(word[a:b])])] += 1
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])
    return run


def _labelled(odds: np.ndarray) -> Callable:
    """The words of each text with their features and labels, as arrays."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = texts.WordFinder()
        for batch in batches:
            for label in (0, 1):
                column = batch.filter(pa.array(batch["label"].to_numpy() == label))["text"]
                for low, high in texts.chunks(column):
                    found = find(column.slice(low, high - low))
                    features, word = _features(found)
                    toxic = (odds[features].max(axis=1, initial=-np.inf) >= MIN_ODDS)[word] & (label == 1)
                    arrays = found.first, word.astype(np.int32), features, toxic
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
                        ["label", "first", "word", "features", "toxic"])
    return run


def _arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    kinds = {"first": np.int64, "word": np.int32, "features": np.int32, "toxic": bool}
    for batch in batches:
        for row in range(batch.num_rows):
            first, word, features, toxic = (np.frombuffer(batch[name][row].as_buffer(), kind) for name, kind in kinds.items())
            yield batch["label"][row].as_py(), first, word, features.reshape(-1, 1 + 2 * len(AFFIXES)), toxic


def _slopes(model: Model) -> Callable:
    """How the likelihood of the words' labels changes with the weights, the bias and the switches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(FEATURES + 5)
        for _, first, word, features, toxic in _arrays(batches):
            if not len(word):
                continue
            chance, scores, before, after = _marginals(model, features, word, first)
            miss = np.bincount(word, toxic - chance, len(features))
            sums[:FEATURES] += np.bincount(features.ravel(), np.repeat(miss, features.shape[1]), FEATURES)
            sums[FEATURES] += miss.sum()
            follows = np.ones(len(word), bool)
            follows[first[:-1][np.diff(first) > 0]] = False
            joint = before[:-1, :, None] * np.exp(model.switches) * (scores[1:] * after[1:])[:, None]
            joint = (joint / joint.sum(axis=(1, 2), keepdims=True))[follows[1:]].sum(axis=0)
            pairs = np.bincount((2 * toxic[:-1].astype(np.int64) + toxic[1:])[follows[1:]], minlength=4)
            sums[FEATURES + 1:] += pairs - joint.ravel()
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])
    return run


def _measured(model: Model) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, first, word, features, _ in _arrays(batches):
            measures = _measures(_marginals(model, features, word, first)[0], first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(measures), label, np.int32)), pa.array(measures[:, 1]), pa.array(measures[:, 2])], ["label", "toxic", "words"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    at = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(at)), x.T @ (y - p) - 0.01 * at)
    return at
