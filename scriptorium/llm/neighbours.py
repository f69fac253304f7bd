"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate the vectors, and the axis
nearest to a rotated vector, with its sign, is the vector's bucket.  Several
rotations give several tables.  A query looks into the buckets of its largest
coordinates in each table, and all vectors found there are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from .tables import group_starts, saved, whole_groups

#: Vectors and queries that one task holds at a time.
BLOCK = 8_192
#: More probes than any table has buckets.
ALL = 2**31 - 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, probes: int = 32,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find for each query the k vectors with the largest inner products.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; the score is the inner
    product in double precision, and ties go to the smaller id.  A query's own
    id is no candidate.  Vectors that are null, zero or empty, or hold null or
    non-finite numbers, take no part, nor do null ids; vectors of different lengths
    aren't compared.  Buckets go by direction, so recall is that for vectors of
    about equal norm.  The defaults look into a quarter of the buckets, which
    finds over nine tenths of the neighbours even where the nearest are hardly
    nearer than others; for data with closer neighbours, fewer probes do.  A query
    that finds fewer than k vectors there looks into all buckets, so it gets
    every candidate of a table that has no more.

    Of equal vectors only the k + 1 with the smallest ids can be among any
    query's nearest, so the others are left out beforehand.
    """
    ship_by_value()
    same = W.partitionBy("vector").orderBy("id")
    index = (_usable(vectors, id_col, vector_col).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1))
    asked = _usable(queries, id_col, vector_col)
    found = saved(_search(index, asked, k, tables, probes), "neighbours")
    done = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = saved(asked.join(done, "id", "left_anti"), "queries")
    if short.isEmpty():
        return found
    rest = _search(index, short, k, 1, ALL)
    return found.join(done.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns).union(rest)


def _search(index: DataFrame, asked: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """The k best of the vectors that share a bucket with each query."""
    sides = "id long, vector array<double>, dim int, code int"
    index = index.select("id", "vector").mapInArrow(_buckets(tables, 1), sides)
    asked = asked.select("id", "vector").mapInArrow(_buckets(tables, probes), sides)
    key = ["dim", "code"]
    sizes = index.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("is")).join(
        asked.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("js")), key)
    # One row a bucket; the vectors, of which each table has a copy, look small to the optimizer.
    sizes = F.broadcast(sizes)
    # Each block of a bucket's vectors meets each block of its queries.
    own = F.pmod(F.xxhash64("id"), F.col("of")).cast("int")
    index = (index.join(sizes, key).withColumn("of", F.col("is")).withColumn("i", own)
             .withColumn("j", F.explode(F.expr("sequence(0, js - 1)"))).withColumn("asks", F.lit(False)))
    asked = (asked.join(sizes, key).withColumn("of", F.col("js")).withColumn("j", own)
             .withColumn("i", F.explode(F.expr("sequence(0, is - 1)"))).withColumn("asks", F.lit(True)))
    keys = [*key, "i", "j"]
    met = index.select(*keys, "asks", "id", "vector").union(asked.select(*keys, "asks", "id", "vector"))
    found = (met.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_score(keys, k), "query_id long, vec_ids array<long>, scores array<double>"))
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _best(k), "query_id long, rank int, vec_id long, score double")


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter("id is not null and vector is not null and exists(vector, x -> x <> 0)")
            .filter("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").distinct())


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in getattr(column, "chunks", [column])]).reshape(-1, dim)


def _buckets(tables: int, probes: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"]])
            for dim in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dim))
                codes = _codes(_matrix(rows["vector"], dim), tables, probes)
                for codes_of_one in codes.T:
                    yield pa.RecordBatch.from_arrays(
                        [rows["id"], rows["vector"], pa.array(np.full(len(codes), dim, np.int32)), pa.array(codes_of_one)],
                        ["id", "vector", "dim", "code"])
    return run


def _codes(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The buckets of each vector's largest rotated coordinates, in every table."""
    width = 1 << int(x.shape[1] - 1).bit_length()
    signs, out = np.random.default_rng(7).choice([-1.0, 1.0], (tables, 3, width)), []
    for table in range(tables):
        turned = np.pad(x, ((0, 0), (0, width - x.shape[1])))
        for flip in signs[table]:
            turned = _hadamard(turned * flip)
        sides = np.stack([turned, -turned], 2).reshape(len(x), -1)
        most = min(probes, sides.shape[1])
        out.append(np.argpartition(-sides, most - 1, axis=1)[:, :most] + table * 2 * width)
    return np.concatenate(out, axis=1).astype(np.int32)


def _hadamard(x: np.ndarray) -> np.ndarray:
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        half *= 2
    return x / np.sqrt(x.shape[1])


def _score(keys: list[str], k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            begins = group_starts(table, keys)
            ids, asks, dims = (table[c].to_numpy() for c in ("id", "asks", "dim"))
            for low, high in zip(begins, [*begins[1:], len(ids)], strict=True):
                x, asking, of = _matrix(table["vector"].slice(low, high - low), dims[low]), asks[low:high], ids[low:high]
                index, index_ids = x[~asking], of[~asking]
                for at in range(0, int(asking.sum()), 256):
                    q, q_ids = x[asking][at:at + 256], of[asking][at:at + 256]
                    scores = q @ index.T
                    scores[q_ids[:, None] == index_ids] = -np.inf
                    # Equal vectors may get unequal last digits here, so take more and score again.
                    most = min(2 * k + 1, len(index))
                    top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                    exact = (q[:, None] * index[top]).sum(axis=2)
                    exact[np.take_along_axis(scores, top, 1) == -np.inf] = -np.inf
                    order = np.lexsort((index_ids[top], -exact))[:, :k]
                    exact, top = np.take_along_axis(exact, order, 1), index_ids[np.take_along_axis(top, order, 1)]
                    real = exact > -np.inf
                    parts = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q_ids), pa.ListArray.from_arrays(parts, top[real]), pa.ListArray.from_arrays(parts, exact[real])],
                        ["query_id", "vec_ids", "scores"])
    return run


def _best(k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["query_id"]):
            lengths = np.array([len(v) for v in table["vec_ids"]])
            query = np.repeat(table["query_id"].to_numpy(), lengths)
            ids, scores = (_matrix(table[c], 1)[:, 0] for c in ("vec_ids", "scores"))
            order = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order], ids[order], scores[order]
            new = np.ones(len(ids), bool)  # several tables find the same vector
            new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
            query, ids, scores = query[new], ids[new], scores[new]
            rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
            kept = rank <= k
            yield pa.RecordBatch.from_arrays(
                [pa.array(query[kept]), pa.array(rank[kept].astype(np.int32)), pa.array(ids[kept]), pa.array(scores[kept])],
                ["query_id", "rank", "vec_id", "score"])
    return run
