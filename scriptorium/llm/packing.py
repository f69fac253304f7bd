"""Pack tokenized documents into training sequences by best fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from .tables import saved
from .tokens import Encoder, Vocabulary, read_vocabulary


def pack(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a sequence of at most ``max_tokens`` tokens.

    A document is its text's tokens and ``end_id``; null counts as empty, and
    names of special tokens in a text give these tokens.  Longer documents are
    cut into pieces of ``max_tokens``, of which the first may be shorter.
    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` in that sequence.  Each row of ``docs`` is packed for itself,
    repeated rows and null ids too.

    Best fit goes by rounds of falling length.  In a round, all pieces of one
    length look for the smallest gap that holds them; pieces and gaps are
    matched by their rank, gaps shrink, and the pieces left over look again or
    open new sequences.  Pieces of one length are alike, so the rounds work on
    counts by length, of which there are ``max_tokens`` at most.  Spark ranks
    the pieces within their length and looks up their places.
    """
    ship_by_value()
    vocabulary = docs.sparkSession.sparkContext.broadcast(vars(read_vocabulary(tokenizer_file)))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = saved(rows.mapInArrow(
        _tokenize(vocabulary, max_tokens, end_id),
        "id long, piece int, start long, length long, ids_crc32 long, part int, nth long"), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        best_fit(lengths, max_tokens), "length long, low long, high long, sequence long, offset long")
    return (pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
            .join(F.broadcast(places), "length").filter("rank >= low and rank < high")
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))


def best_fit(lengths: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Each result ``length, low, high, sequence, offset`` puts the pieces of
    that length with ranks from low to high, one each, into the sequences from
    ``sequence`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    places, opened = [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            gap = next((g for g in range(length, room) if gaps[g]), room)
            if gap < room:
                first, n = gaps[gap].pop()
            else:
                first, n = opened, -(-left // (room // length))
                opened += n
            used = min(n, left)
            places.append((length, rank, rank + used, first, room - gap))
            gaps[gap - length].append((first, used))
            if used < n:
                gaps[gap].append((first + used, n - used))
            rank, left = rank + used, left - used
    return places


def _tokenize(vocabulary, room: int, end_id: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(Vocabulary(**vocabulary.value), special=True)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                end, piece, start = len(ids) % room or room, 0, 0
                while start < len(ids):
                    out.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, seen[end - start]))
                    seen[end - start] += 1
                    start, end, piece = end, end + room, piece + 1
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return run
