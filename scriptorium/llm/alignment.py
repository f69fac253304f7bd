"""Align the tokens of two tokenizers over the same texts.

Both tokenizers encode the whole text.  Their tokens cover the same bytes, so the places
where tokens end say which ones share bytes and which end together.  That is worked out
for the tokens of many texts at once, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts
from .tables import saved
from .tokens import Encoder, Vocabulary, read_vocabulary

#: Bytes of text aligned at a time.
CHUNK_BYTES = 1_000_000
#: Linked id pairs up to this number are sent to every task (about 100 MB), else joined.
BROADCAST_PAIRS = 2_000_000


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE (A) with a SentencePiece model (B) on every whole text.

    As B puts a space before each text, A encodes the text with one too.  Names of special
    tokens are ordinary text.  ``byte_file`` is A's JSON file, ``piece_file`` B's model.

    Returns one row per input row: ``id_col``; the numbers of tokens ``n_a`` and ``n_b``;
    ``groups``, the smallest runs of tokens that end together, as ``a1,a2|b1;a3|b2``, and
    their number ``n_groups``; ``n_links``, the pairs of tokens that share bytes; ``pairs``,
    the different id pairs among them (A's id times 2**32 plus B's), with ``times`` for
    each.  A text that is null, empty, or changed by a tokenizer has no tokens.
    """
    ship_by_value()
    with open(piece_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((vars(read_vocabulary(byte_file)), f.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        _aligned(shared), f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    ).withColumnRenamed("id", id_col)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Say how usual each document's links are in all documents.

    An id pair's count is the number of documents that have it linked.  Replaces
    ``pairs`` and ``times`` of ``align_tokens`` by ``n_best``, the links whose count no other
    pair of the same A id exceeds, and ``count_sum``, the sum of all links' counts.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def _aligned(shared) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(Vocabulary(**shared.value[0]), shared.value[1])
        for batch in batches:
            for low, high in texts.chunks(batch["text"], CHUNK_BYTES):
                out = align(batch["text"].slice(low, high - low).to_pylist())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(low, high - low), *out.values()], ["id", *out])
    return run


class Aligner:
    """Aligns some texts after others; make one in each task."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        import sentencepiece
        self.encode_a = Encoder(vocabulary)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = pieces.encode
        self.bytes_a = [b""] * (max(vocabulary.ranks.values()) + 1)
        for token, k in vocabulary.ranks.items():
            self.bytes_a[k] = token
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self.lengths = [np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        #: Each id as text, four times: before another of its group, before the other
        #: tokenizer's ids, before another group, and at the end.
        self.names = pa.array([f"{k}{mark}" for k in range(max(map(len, self.lengths))) for mark in (",", "|", ";", "")])

    def __call__(self, some: list[str | None]) -> dict[str, pa.Array]:
        n_a, n_b = np.zeros((2, len(some)), np.int64)
        ids_a, ids_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for d, text in enumerate(some):
            if not text:
                continue
            a, b, whole = self.encode_a(" " + text), self.encode_b(text), b" " + text.encode()
            if b"".join([self.bytes_a[k] for k in a.tolist()]) == whole == b"".join([self.bytes_b[k] for k in b]):
                n_a[d], n_b[d] = len(a), len(b)
                ids_a.append(a.astype(np.int64))
                ids_b.append(np.array(b, np.int64))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # From one end to the next, whosever they are, the bytes belong to one token of each: a link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        text_of = np.repeat(np.arange(len(some)), n_a)
        links, times = np.unique((text_of[link_a] * len(self.bytes_a) + a[link_a]) * len(self.bytes_b) + b[link_b], return_counts=True)
        links, pair_b = np.divmod(links, len(self.bytes_b))
        owner, pair_a = np.divmod(links, len(self.bytes_a))
        parts = pa.array(np.searchsorted(owner, np.arange(len(some) + 1)), pa.int32())
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.bincount(text_of[last_a], minlength=len(some))),
                "n_links": pa.array(np.bincount(text_of[link_a], minlength=len(some))), "groups": self._written(a, b, last_a, last_b, n_a, n_b),
                "pairs": pa.ListArray.from_arrays(parts, pa.array((pair_a << 32) + pair_b)), "times": pa.ListArray.from_arrays(parts, pa.array(times))}

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """The groups of each text, given the last token of each group."""
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        mark_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
        # A group's tokens of A stand behind all earlier ones of B, and its tokens of B behind its own of A.
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))] = a * 4 + mark_a
        names[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b * 4 + mark_b
        # The chosen names lie end to end in memory; only where texts begin is new.
        written = self.names.take(pa.array(names))
        begins = texts.text_offsets(written)[np.append(0, np.cumsum(n_a + n_b))].astype(np.int32)
        return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(begins), written.buffers()[2] or pa.py_buffer(b""))
