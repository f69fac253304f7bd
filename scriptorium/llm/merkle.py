"""A Merkle tree over a dataset: one root hash that vouches for every row.

Each group of rows has a tree of its own, and the groups' roots are the leaves of
the tree above them.  Trees are worked on in blocks of successive nodes.  A first
pass reduces each block to its top node, the tops form the next, much smaller level,
and so on to the root.  On the way back each block is cogrouped with the nodes
outside it that its rows' proofs need, and one task completes the proofs of its rows
and folds them.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..shipping import ship_by_value
from .tables import saved

#: Levels of the tree, and so the power of two of nodes, in one block.
LEVELS = 12
TREE = ["unnamed", "tree"]
NODE = "unnamed boolean, tree string, place long, total long, hash string"
PATH = "unnamed boolean, tree string, place long, path array<string>, lefts array<boolean>, top string"


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 in hex of a row's values: each as its length in UTF-8 bytes, a
    colon and the value itself, or ``-`` for null, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def dataset_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
                     copy: Mapping[str, Column] | None = None) -> DataFrame:
    """Hash all rows into one tree, and check a copy of each row against it.

    Within a group (null is one), leaves go by ``id_col``, null first, then by hash; equal
    rows are leaves of their own.  Nodes are joined in pairs, level by level, as long as there
    are several; the last one may be alone.  Groups go by name, null first.
    ``copy`` gives columns of the copy that may differ; by default it is the same.

    Returns one row per input row: ``id_col``, ``leaf``, ``subroot`` of the group, ``root``,
    ``proof`` (the neighbour's hash at each level, empty where there is none), ``lefts``
    (whether that neighbour stands left), ``folded_root``, which the copy's hash and
    the proof lead to, and ``verified``, whether that is the root.
    """
    ship_by_value()
    group, copy = F.col(group_col).cast("string"), copy or {}
    leaves = saved(docs.select(
        group.isNull().alias("unnamed"), F.coalesce(group, F.lit("")).alias("tree"), F.col(id_col).alias("id"),
        leaf_hash([F.col(c) for c in columns]).alias("hash"),
        leaf_hash([copy.get(c, F.col(c)) for c in columns]).alias("copied")), "leaves")
    leaves = saved(_placed(leaves, TREE, ["id", "hash", "copied"]), "placed-leaves")
    groups = _outer(leaves)
    # The groups' own roots make up the tree above.
    subroots = (groups.filter("place = 0").select(F.lit(False).alias("unnamed"), F.lit("").alias("tree"), F.col("top").alias("hash"),
                                                  (~F.col("unnamed")).alias("named"), F.col("tree").alias("name")))
    subroots = saved(_placed(subroots, TREE, ["named", "name"]), "subroots")
    above = subroots.select("place", "named", "name").join(_with_paths(subroots).drop(*TREE), "place")
    above = above.select((~F.col("named")).alias("unnamed"), F.col("name").alias("tree"), F.col("path").alias("more"), F.col("lefts").alias("more_lefts"),
                         F.col("top").alias("root"))
    outer = groups.join(above, TREE).select(
        *TREE, F.col("place").alias("block"), F.concat("path", "more").alias("path"), F.concat("lefts", "more_lefts").alias("lefts"),
        F.col("top").alias("subroot"), "root")
    kind = docs.schema[id_col].dataType.simpleString()
    return (_cogrouped(leaves, outer).applyInPandas(
        _folded, f"id {kind}, leaf string, subroot string, root string, proof array<string>, lefts array<boolean>, folded_root string")
        .withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root")))


def _placed(nodes: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Number each tree's nodes from 0, and add how many there are."""
    totals = nodes.groupBy(*tree).agg(F.count("*").alias("total"))
    return number_rows(nodes, tree, order, "place").withColumn("place", F.col("place") - 1).join(totals, tree)


def _outer(nodes: DataFrame) -> DataFrame:
    """For each block of nodes: the path from its top to the tree's root."""
    tops = saved(nodes.select(*TREE, _block(), "place", "total", "hash").groupBy(*TREE, "block").applyInPandas(_top, NODE), "tops")
    if tops.filter("total > 1").isEmpty():
        return tops.select(*TREE, "place", F.array().cast("array<string>").alias("path"), F.array().cast("array<boolean>").alias("lefts"),
                           F.col("hash").alias("top"))
    return _with_paths(tops)


def _with_paths(nodes: DataFrame) -> DataFrame:
    """For each node: the path from it to the tree's root."""
    return _cogrouped(nodes, _outer(nodes).withColumnRenamed("place", "block")).applyInPandas(_path, PATH)


def _block() -> Column:
    return F.shiftright("place", LEVELS).alias("block")


def _cogrouped(nodes: DataFrame, outer: DataFrame):
    return nodes.withColumn("block", _block()).groupBy(*TREE, "block").cogroup(outer.groupBy(*TREE, "block"))


def _joined(*hashes: str) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _reduced(block: pd.DataFrame) -> list[list[str]]:
    """All levels of a block: up to its top, which a block that is a whole tree
    reaches as soon as one node is left."""
    levels, whole = [block["hash"].tolist()], block["total"].iloc[0] <= 1 << LEVELS
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        low = levels[-1]
        levels.append([_joined(*low[k:k + 2]) for k in range(0, len(low), 2)])
    return levels


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    top = block.iloc[:1][["unnamed", "tree"]].copy()
    top["place"], top["total"] = block["block"].iloc[0], -(-block["total"].iloc[0] >> LEVELS)
    top["hash"] = _reduced(block)[-1][0]
    return top


def _steps(block: pd.DataFrame, outer: pd.DataFrame) -> tuple[list[list[str]], list[list[bool]]]:
    """Each node's neighbours on the way to the root, and whether they stand left."""
    levels = _reduced(block)[:-1]
    path, lefts = list(outer["path"].iloc[0]), list(outer["lefts"].iloc[0])
    padded = [[*level, ""] for level in levels]
    return ([[padded[k][at >> k ^ 1] for k in range(len(levels))] + path for at in range(len(block))],
            [[bool(at >> k & 1) for k in range(len(levels))] + lefts for at in range(len(block))])


def _path(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    out = block[["unnamed", "tree", "place"]].copy()
    out["path"], out["lefts"] = _steps(block, outer)
    out["top"] = outer["top"].iloc[0]
    return out


def _folded(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    paths, lefts = _steps(block, outer)
    folded = []
    for node, path, sides in zip(block["copied"], paths, lefts, strict=True):
        for other, left in zip(path, sides, strict=True):
            node = _joined(other, node) if left else _joined(node, other)
        folded.append(node)
    return pd.DataFrame({"id": block["id"], "leaf": block["hash"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
                         "proof": paths, "lefts": lefts, "folded_root": folded})
