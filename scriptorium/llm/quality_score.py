"""Score quality by the votes of similar labelled documents.

Texts become counts of words and of three-byte sequences.  Latent semantic
analysis of a labelled sample turns these into short vectors.  The sample's
vectors go to every task, where each document is compared with all of them,
and the nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts

#: Places for counts.  The last two hold the share of words that follow themselves, and 1.
TERMS = 4_096
#: Documents whose counts are laid out at a time.
ROWS = 1_000


@dataclass
class Model:
    weights: np.ndarray  # of each term, by rarity
    axes: np.ndarray  # from terms to the latent space
    vectors: np.ndarray  # of the labelled sample, of length 1
    labels: np.ndarray


def score_quality(docs: DataFrame, model: Model, neighbours: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; returns ``id_col, score``.

    The score is the share of label 1 among the nearest labelled documents.
    Null counts as empty, and empty texts are nearest to the shortest ones.
    Without labelled documents every score is 0.5.
    """
    ship_by_value()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, model = texts.WordFinder(lower=False), Model(**shared.value)
        most = min(neighbours, len(model.labels))
        for batch in batches:
            for low, high in _parts(batch["text"]):
                score = np.full(high - low, 0.5)
                if most:
                    near = _unit((_counts(find(batch["text"].slice(low, high - low))) * model.weights) @ model.axes) @ model.vectors.T
                    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
                    votes = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 4
                    score = (votes * model.labels[best]).sum(axis=1) / votes.sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(low, high - low), pa.array(np.clip(score, 0, 1).astype(np.float64))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 4_000, dimensions: int = 64) -> Model:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of
    their ids.  Their whole texts are counted in Spark; only the counts, of
    fixed size, reach the driver.  Null labels don't count."""
    ship_by_value()
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    ids = docs.select(F.col(id_col).alias("id"))
    few = ids.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts_of.join(F.broadcast(few), "id").select("text", "label")
    got = chosen.mapInArrow(_sampled(), "label int, counts binary").toPandas()
    if got.empty:
        return Model(np.zeros(TERMS, np.float32), np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0))
    got = got.sort_values(["label", "counts"])  # so that reruns agree
    counts = np.frombuffer(b"".join(got["counts"]), np.float16).reshape(len(got), TERMS).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    counts *= weights
    counts /= np.linalg.norm(counts, axis=1, keepdims=True)
    basis = np.random.default_rng(5).normal(size=(TERMS, min(dimensions + 16, len(counts)))).astype(np.float32)
    for _ in range(5):
        basis = np.linalg.qr(counts.T @ (counts @ basis))[0]
    _, _, turned = np.linalg.svd(counts @ basis, full_matrices=False)
    axes = (basis @ turned.T)[:, :dimensions].astype(np.float32)
    return Model(weights, axes, _unit(counts @ axes), got["label"].to_numpy().astype(np.float32))


def _parts(column: pa.Array) -> Iterator[tuple[int, int]]:
    for low, high in texts.chunks(column):
        for start in range(low, high, ROWS):
            yield start, min(start + ROWS, high)


def _counts(found: texts.Words) -> np.ndarray:
    """Logarithms of how often each text has each term."""
    n = len(found.first) - 1
    doc = np.repeat(np.arange(n), np.diff(found.first))
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (doc[1:] == doc[:-1]))
    cells = [doc * TERMS + (found.hashes % np.uint64(TERMS - 2)).astype(np.int64)]
    if len(doc):
        # Three bytes from any place within a text, first word to last.
        some = np.flatnonzero(np.diff(found.first))
        begin, end = found.start[found.first[some]], found.end[found.first[some + 1] - 1]
        long = np.maximum(end - begin - 2, 0)
        at = np.arange(long.sum()) + np.repeat(begin - (np.cumsum(long) - long), long)
        data = found.data.astype(np.uint32)
        three = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16))[at] * np.uint32(2654435761)
        cells.append(np.repeat(some, long) * TERMS + (three >> np.uint32(8)).astype(np.int64) % (TERMS - 2))
    out = np.log1p(np.bincount(np.concatenate(cells), minlength=n * TERMS).astype(np.float32)).reshape(n, TERMS)
    # Repetition weighs as much as all terms together, whatever the words are.
    share = np.bincount(doc[again], minlength=n) / np.maximum(np.diff(found.first), 1)
    out[:, -2] = 2 * share * np.linalg.norm(out, axis=1)
    out[:, -1] = 1
    return out


def _sampled() -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = texts.WordFinder(lower=False)
        for batch in batches:
            for low, high in _parts(batch["text"]):
                counts = _counts(find(batch["text"].slice(low, high - low))).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(low, high - low), pa.array([row.tobytes() for row in counts], pa.binary())], ["label", "counts"])
    return run


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
