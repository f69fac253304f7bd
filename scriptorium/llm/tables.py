"""Steps that several operators share: saved tables, rows of whole groups in
one task, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that what
    follows neither repeats the work nor depends on the executors that did it."""
    path = fresh_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(docs: DataFrame, stored: bool = False) -> tuple[DataFrame, str]:
    """Add a column that names each row for good, and say what it is called.

    It holds the row's file and its place there, which a second scan finds again
    however files are split.  ``stored`` says that ``docs`` is a Parquet table as
    read, of which no copy is needed; anything else is saved first.
    """
    name = spare_name(docs, "_row")
    docs = docs if stored else saved(docs, "documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return docs.select("*", place.alias(name)), name


def spare_name(docs: DataFrame, name: str) -> str:
    """This name, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Have a saved table of a few numbers per row sent to every task, if it has at
    most this many rows; otherwise leave the way to join it to Spark."""
    return F.broadcast(table) if table.count() <= rows else table


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, sample: int) -> DataFrame:
    """``id, label`` of at most ``sample`` labelled documents, chosen by a hash of
    their ids.  Null labels don't count, and of several the greatest does."""
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
             .groupBy("id").agg(F.max("label").alias("label")))
    return docs.select(F.col(id_col).alias("id")).join(known, "id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 20_000, size: int = 4_000_000) -> Iterator[pa.Table]:
    """Gather sorted batches into tables of some length that never part rows
    with equal keys."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows:
            held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < rows and sum(t.nbytes for t in held) < size:
            continue
        table = pa.concat_tables(held).combine_chunks()
        begins = group_starts(table, keys)
        if begins[-1]:
            yield table.slice(0, begins[-1])
        held = [table.slice(begins[-1])]
    if held:
        yield pa.concat_tables(held).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of rows with equal (non-null number) keys begins."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def roots(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each of n nodes' component, given the edges u-v."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[label]
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a graph with the smallest node they can reach.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node, root`` for
    every node that has an edge to another one.  Each pass points neighbours
    at the smallest node around them (first the larger neighbours of each
    node, then the smaller ones) until only stars are left, which takes a
    number of passes logarithmic in the longest path.  A node with very many
    edges is reduced inside each task first, and its join can be split.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.filter("a <> b").select(pair.alias("p")).select("p.*").distinct()
    edges, before = saved(edges, "edges"), None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.select("a", "b").union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).filter("a <> b").distinct())
        edges = saved(edges, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
