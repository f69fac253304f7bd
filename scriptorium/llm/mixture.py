"""Mix sources to target weights by entropy balancing.

Everything here is DataFrame functions.  Each document gets a rate at which
the mix repeats it.  Among all rates that give every source its target, the
ones closest to 1 in relative entropy (per word) are ``exp(l)``, with one
multiplier ``l`` for each source's constraint; Newton's method finds the
multipliers from the convex dual.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from .tables import located, saved, small, spare_name

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 60
#: How often one document's copies are changed to bring a source nearer its target.
CORRECTIONS = 4


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               row_col: str | None = None) -> DataFrame:
    """Decide how often each document goes into the mix.

    Sources in code point order, null last, weigh ``weights``, again and again,
    and share the total number of words.  No source gets more than ``most``
    times its own words; what it can't take goes to the others by weight.

    Returns one row per input row: ``id_col``, ``size`` in words (null text: 0),
    ``source_size``, the source's ``target``, ``copies`` (0 to ``most``),
    ``taken``, which is copies times size, and ``row``, the row's
    number from ``row_col``, without which rows are numbered for this result
    only.  Repeated rows count one by one, and reruns agree.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(
        row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = saved(rows, "sizes")
    sources = _with_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rated = sources.withColumn("rate", F.least(_rate(F.col("target") / F.col("source_size")), F.lit(float(most))))
    dealt = rows.join(rated.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    # In order of size, neighbours make up for each other's rounding.
    dealt = saved(number_rows(dealt, ["place"], ["size", F.xxhash64("id"), "id", "row"], "nth"), "dealt")
    chosen = dealt.withColumn("copies", F.round(F.col("nth") * F.col("rate")) - F.round((F.col("nth") - 1) * F.col("rate")))
    for _ in range(CORRECTIONS):
        chosen = _correct(chosen, most)
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
                         (F.col("copies") * F.col("size")).cast("long").alias("taken"), "row")


def mix(docs: DataFrame, stored: bool = False, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_copies`` says.
    ``stored`` is as in ``tables.located``."""
    rows_of, row = located(docs, stored)
    chosen = mix_copies(rows_of, row_col=row, **options).filter("copies > 0")
    copies = spare_name(docs, "_copies")
    taken = saved(chosen.select(F.col("row").alias(row), F.sequence(F.lit(1), "copies").alias(copies)), "copies")
    return rows_of.join(small(taken), row).select(*docs.columns, F.explode(copies).alias(copies)).drop(copies)


def _with_targets(sources: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Add each source's place in order and its target number of words."""
    placed = number_rows(sources.withColumn("all", F.lit(0)), ["all"], [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array([F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = saved(placed.select("source", "source_size", "place", weight.alias("weight")), "sources")
    cap, level, held = most * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        now = placed.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if now[3] == held or not now[2]:
            return placed.withColumn("target", F.least(F.col("weight") * level, cap).cast("double"))
        held, level = now[3], ((now[0] or 0) - (now[1] or 0)) / now[2]


def _rate(ratio: Column) -> Column:
    """Minimise the dual ``exp(l) - ratio * l``, which each source has for itself."""
    start, steps = F.lit(0.0), F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    multiplier = F.aggregate(steps, start, lambda at, _: at - (F.exp(at) - ratio) / F.exp(at))
    return F.when(ratio > 0, F.exp(multiplier)).otherwise(0.0)


def _correct(chosen: DataFrame, most: int) -> DataFrame:
    """Add or drop one copy in each source that is off its target: of the
    document whose size comes nearest to what is missing or too much."""
    off = chosen.groupBy("place").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("off"))
    change = F.signum("off")
    able = (F.col("copies") + change).between(0, most) & (F.abs(F.abs("off") - F.col("size")) < F.abs("off"))
    best = F.min(F.struct(F.abs(F.abs("off") - F.col("size")).alias("rest"), "row", change.alias("change"))).alias("best")
    changes = saved(chosen.join(off, "place").filter(able).groupBy("place").agg(best)
                    .select("place", F.col("best.row").alias("at"), "best.change"), "changes")
    return (chosen.join(changes, "place", "left")
            .withColumn("copies", F.col("copies") + F.when(F.col("row") == F.col("at"), F.col("change")).otherwise(0)).drop("at", "change"))
