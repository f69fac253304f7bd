"""Remove passages that repeat across documents.

Texts are cut into chunks where a gear rolling hash of the last few words
says so.  As cuts depend on nearby words alone, an insertion moves only the
cuts around it, white space moves none, and a shared passage falls into the
same chunks wherever it stands.  What is compared, by digest, are runs of
successive chunks that together have enough words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from . import texts
from .tables import saved, small, spare_name

#: Words that decide on a cut behind them, a power of two.
WINDOW = 2


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 20) -> DataFrame:
    """Keep each repeated passage only in the document with the smallest id.

    Returns the rows of ``docs``, with ``text_col`` without what was removed, and
    ``removed`` (``_removed`` if there is such a column) behind the other columns, an array
    of ``start, end`` character positions in the old text.  A passage goes when successive chunks that add up to
    ``min_words`` words also follow each other in one document with a smaller
    id.  A chunk has four words on average, and the ends of a passage mostly
    lie inside chunks that differ, so the default catches passages of 50 words
    and leaves a few words at their ends.  White space between words doesn't
    matter.  Repeats within one document stay, as do null texts and the texts
    of rows whose id is null.
    """
    ship_by_value()
    removed = spare_name(docs, "removed")
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("others")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), others)
    runs = rows.select("id", "text").filter("id is not null").mapInArrow(_digests(min_words), "id long, digest long")
    # Runs outnumber documents by far, so they are made and moved only once.
    owned = runs.withColumn("owner", F.min("id").over(Window.partitionBy("digest")))
    repeats = saved(owned.filter("id > owner").groupBy("id").agg(F.collect_set("digest").alias("repeats")), "repeats")
    affected = small(repeats.select("id"))
    kind = f"others {rows.schema['others'].dataType.simpleString()}, text string, removed array<struct<start: long, end: long>>"
    # Only texts that lose something have to meet their repeats.
    cut = rows.join(affected, "id", "left_semi").join(repeats, "id").drop("id").mapInArrow(_without(min_words), kind)
    whole = rows.join(affected, "id", "left_anti").select("others", "text", F.array().cast("array<struct<start: long, end: long>>").alias("removed"))
    return cut.union(whole).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"others.`{c}`") for c in docs.columns], F.col("removed").alias(removed))


def _digests(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = Chunker(min_words)
        for batch in batches:
            for low, high in texts.chunks(batch["text"]):
                _, _, _, first, digests = cut(batch["text"].slice(low, high - low))
                ids = batch["id"].to_numpy(zero_copy_only=False)[low:high]
                runs = pa.table({"id": np.repeat(ids, np.diff(first)), "digest": digests})
                # A line that a document repeats counts once, so no digest has more rows than there are documents.
                yield from runs.group_by(["id", "digest"], use_threads=False).aggregate([]).to_batches()
    return run


class Chunker:
    """Cuts texts into chunks of whole words and joins successive chunks into
    runs of at least ``min_words`` words; make one in each task."""

    def __init__(self, min_words: int):
        self.min_words = max(1, min_words)
        self.find = texts.WordFinder(lower=False)

    def __call__(self, column: pa.Array) -> tuple[texts.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words, the first word of each run and the one behind it, the
        first run of each text (and the end), and the digest of each run.  A
        run begins at every chunk that has enough words from there on."""
        found = self.find(column)
        n = len(found.start)
        if not n:
            none = np.zeros(0, np.int64)
            return found, none, none, np.zeros(len(column) + 1, np.int64), none
        rolling = found.hashes.copy()
        step = 1
        while step < WINDOW:  # sums over twice as many words each time
            rolling[step:] += rolling[:-step] << np.uint64(step * 64 // WINDOW)
            step *= 2
        from_start = np.arange(1, n + 1) - np.repeat(found.first[:-1], np.diff(found.first))
        # The two highest bits depend on all words of the window.
        after = (rolling >> np.uint64(62) == 0) & (from_start >= WINDOW)
        begins = np.ones(n + 1, bool)
        begins[1:] = after
        begins[found.first] = True
        begins = np.flatnonzero(begins)
        if n > len(self.find.powers):
            self.find.grow(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(found.hashes * self.find.powers[:n], out=sums[1:])
        last = np.searchsorted(begins, begins + self.min_words)
        text_end = found.first[np.searchsorted(found.first, begins, "right").clip(max=len(column))]
        whole = np.append(begins, n + 1)[last] <= text_end
        begin, end = begins[whole], begins[last[whole]]
        digests = texts.mix((sums[end] - sums[begin]) * self.find.inverses[begin])
        return found, begin, end, np.searchsorted(begin, found.first), digests.view(np.int64)


def _without(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = Chunker(min_words)
        for batch in batches:
            for low, high in texts.chunks(batch["text"]):
                part = batch.slice(low, high - low)
                out, removed = part["text"].to_pylist(), [[] for _ in range(high - low)]
                found, begin, end, first, digests = cut(part["text"])
                ends = np.append(found.start, len(found.data))
                for d, repeats in enumerate(part["repeats"]):
                    if not repeats.is_valid or out[d] is None:
                        continue
                    repeated = np.flatnonzero(np.isin(digests[first[d]:first[d + 1]], repeats.values.to_numpy())) + first[d]
                    if not len(repeated):
                        continue
                    # Runs that overlap or touch go as one passage.
                    apart = begin[repeated[1:]] > end[repeated[:-1]]
                    passages = zip(begin[repeated[np.append(True, apart)]], end[repeated[np.append(apart, True)]], strict=True)
                    text, base = out[d].encode(), texts.text_offsets(part["text"])
                    base, keep, at = base[d] - base[0], [], 0
                    for a, b in passages:
                        start = int(found.start[a] - base)
                        stop = int(ends[b] - base) if b < found.first[d + 1] else len(text)
                        keep.append(text[at:start])
                        removed[d].append({"start": len(text[:start].decode()), "end": len(text[:stop].decode())})
                        at = stop
                    out[d] = b"".join([*keep, text[at:]]).decode()
                yield pa.RecordBatch.from_arrays(
                    [part["others"], pa.array(out, pa.string()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["others", "text", "removed"])
    return run
