"""Near-duplicate documents by b-bit MinHash.

Documents count as near copies when the sets of their word shingles overlap
by at least a given share of their union.  Each set is sketched by minima of
many hash functions.  Bands of whole minima propose which documents to
compare; of each minimum only a few low bits are kept for the comparison, and
counting equal ones estimates the similarity.  What the estimate lets through
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts
from .tables import components, group_starts, located, roots, saved, small, whole_groups

BANDS, ROWS = 24, 4
BITS = 4
#: Estimates this far below the wanted similarity still reach the full check:
#: over four standard errors of an estimate from 96 minima.
MARGIN = 0.2
#: Sketches and shingles that one task compares with each other at a time.
BUCKET, SHINGLES = 2_048, 1_000_000
#: Documents in one block of shingle sets, as each pair of them takes memory.
DOCUMENTS = 1_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, similarity: float = 0.75, row_col: str | None = None) -> DataFrame:
    """Group near copies; one row per input row.

    Returns ``id_col, n_shingles, component_id, kept, row``: the number of distinct
    shingles, the smallest id that can be reached over links, whether it is the
    row's own, and the row's number from ``row_col``, without which rows are
    numbered for this result only.  Words are compared with A-Z in lower case; a
    text with fewer words than a shingle has them all as one.  Null and wordless
    texts have no shingles and no links.  A row with a null id is kept and has
    a null component.  Rows with equal sets, repeated rows too, are in one
    group, and those with the smallest id are all kept.

    With 24 bands of 4 minima, a pair at similarity 0.75 is missed by all
    bands once in 9,000 times, and groups are mostly held together by many pairs.
    """
    ship_by_value()
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    texts_of = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts_of.mapInArrow(
        _sketch(words), f"row {texts_of.schema['row'].dataType.simpleString()}, id long, n long, digest binary, bits binary, bands array<long>"), "sketches")
    linked = sketches.filter("n > 0 and id is not null")
    first = linked.groupBy("digest").agg(F.min("id").alias("id"))
    nodes = (first.join(linked.drop("row"), ["digest", "id"]).dropDuplicates(["digest"])
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = saved(nodes, "nodes")
    proposed = components(_compare_bits(nodes, similarity - MARGIN))
    groups = proposed.union(proposed.select("root", "root").distinct()).toDF("node", "group")
    confirmed = components(_compare_sets(texts_of, nodes.join(groups, "node"), words, similarity))
    known = nodes.select("node", "digest", "id").join(confirmed, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = known.groupBy("root").agg(F.min("id").alias("component_id"))
    by_set = known.join(lowest, "root").select("digest", "component_id")
    out = linked.select("row", "id", "n", "digest").join(by_set, "digest").select("row", "id", "n", "component_id")
    alone = sketches.filter("n = 0 or id is null").select("row", "id", "n", F.col("id").alias("component_id"))
    return out.union(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"), "row")


def drop_near_duplicates(docs: DataFrame, stored: bool = False, **options) -> DataFrame:
    """Keep one row of each group of near copies, and all rows with a null id.
    ``stored`` is as in ``tables.located``."""
    rows_of, row = located(docs, stored)
    groups = saved(near_duplicates(rows_of, row_col=row, **options).select("component_id", "kept", "row"), "groups")
    first = groups.filter("kept and component_id is not null").groupBy("component_id").agg(F.min("row").alias("first"))
    dropped = groups.join(first, "component_id").filter("row <> first").select(F.col("row").alias(row))
    return rows_of.join(small(saved(dropped, "dropped")), row, "left_anti").select(*docs.columns)


def _sketch(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, rng = texts.WordFinder(), np.random.default_rng(1)
        factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for low, high in texts.chunks(batch["text"]):
                part = batch.slice(low, high - low)
                shingles, begins = texts.windows(find(part["text"]), words)
                counts, digests = _digests(shingles, begins)
                some = np.flatnonzero(counts)
                minima = np.zeros((len(counts), BANDS * ROWS), np.uint64)
                for k, factor in enumerate(factors if len(some) else []):
                    minima[some, k] = np.minimum.reduceat(shingles * factor, begins[some])
                bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(counts), 0)
                for k in range(ROWS):
                    bands = texts.mix(bands * np.uint64(texts.BASE) + minima[:, k::ROWS])
                low_bits = (minima & np.uint64((1 << BITS) - 1)).astype(np.uint8)
                packed = np.packbits(np.unpackbits(low_bits[:, :, None], axis=2)[:, :, -BITS:].reshape(len(counts), -1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["id"], pa.array(counts), pa.array(digests, pa.binary()), pa.array([r.tobytes() for r in packed], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())],
                    ["row", "id", "n", "digest", "bits", "bands"])
    return run


def _digests(shingles: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The size of each text's shingle set and 128 bits that stand for the set."""
    counts, digests = np.zeros(len(begins) - 1, np.int64), []
    for d in range(len(counts)):
        own = np.unique(shingles[begins[d]:begins[d + 1]])
        counts[d] = len(own)
        digests.append(np.array([own.sum(), texts.mix(own).sum()], np.uint64).tobytes())
    return counts, digests


def _in_blocks(members: DataFrame, key: str, size: str, most: int) -> DataFrame:
    """Deal each group's rows to tasks so that every two rows meet in one.

    A group whose sizes add up to more than ``most`` is cut into blocks, and
    each pair of blocks gets a task; ``i`` and ``j`` name the pair.  Groups of
    one row are left out.
    """
    totals = (members.groupBy(key).agg(F.count("*").alias("rows"), F.sum(size).alias("total")).filter("rows > 1")
              .select(key, F.ceil(F.col("total") / most).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = members.join(totals, key).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "own", "other")


def _compare_bits(nodes: DataFrame, at_least: float) -> DataFrame:
    """Edges between sketches that share a band and look similar enough."""
    banded = nodes.select("node", F.explode("bands").alias("band"), F.lit(1).alias("one"))
    rows = _in_blocks(banded, "band", "one", BUCKET).join(nodes.select("node", "bits"), "node")
    keys = ["band", "i", "j"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            node, begins = table["node"].to_numpy(), group_starts(table, keys)
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
            group = np.repeat(np.arange(len(begins)), np.diff([*begins, len(node)]))
            longest = int(np.diff([*begins, len(node)]).max())
            found = []
            for apart in range(1, longest):
                at = np.flatnonzero(group[apart:] == group[:-apart])
                at = at[_estimate(bits[at], bits[at + apart]) >= at_least]
                found.append((at, at + apart))
            if found:
                root = roots(*map(np.concatenate, zip(*found, strict=True)), len(node))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[root])], ["a", "b"])

    return rows.select(*keys, "node", "bits").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed low bits: the share of equal minima, less those equal by chance."""
    differ = a ^ b
    for shift in (1, 2):
        differ = differ | (differ >> np.uint64(shift))
    different = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0 ** -BITS
    return (1 - different / (BANDS * ROWS) - chance) / (1 - chance)


def _compare_sets(texts_of: DataFrame, members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Edges that join the documents of each proposed group whose full sets are similar."""
    keys = ["group", "i", "j"]
    # A short text counts as a full share of its block, which limits their number.
    share = F.greatest("n", F.lit(SHINGLES // DOCUMENTS)).alias("share")
    # Saved, so that its size decides how the texts come to it.
    dealt = small(saved(_in_blocks(members.select("node", "group", "id", "digest", share), "group", "share", SHINGLES), "members"))
    rows = texts_of.drop("row").join(dealt, "id").select(*keys, "node", "digest", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = texts.WordFinder()
        for table in whole_groups(batches, keys):
            begins = group_starts(table, keys)
            sets: list[np.ndarray] = []
            text = table["text"].combine_chunks()
            for low, high in texts.chunks(text):
                shingles, at = texts.windows(find(text.slice(low, high - low)), words)
                sets += [np.unique(shingles[at[d]:at[d + 1]]) for d in range(high - low)]
            node, digest = table["node"].to_numpy(), table["digest"].to_pylist()
            for low, high in zip(begins, [*begins[1:], len(node)], strict=True):
                # Rows that share an id with another text aren't this node's.
                own = {node[d]: d for d in range(low, high)
                       if np.array([sets[d].sum(), texts.mix(sets[d]).sum()], np.uint64).tobytes() == digest[d]}
                at = np.array(list(own.values()), np.int64)
                if len(at) > 1:
                    root = roots(*_similar([sets[d] for d in at], similarity), len(at))
                    yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[at[root]])], ["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _similar(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sets whose intersection is large enough for their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column, owner = column[shared[column] > 1], owner[shared[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 4_000_000 // len(sets))
    step = 0
    while step < len(column):
        stop = int(np.searchsorted(column, column[step] + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[step:stop], column[step:stop] - column[step]] = 1
        common += part @ part.T
        step = stop
    union = sizes[:, None] + sizes[None] - common
    # Whole numbers up to 2**24 are exact here, more shingles than a block has.
    u, v = np.nonzero(100 * common.astype(np.float64) >= round(100 * similarity) * union)
    return u[u < v], v[u < v]
