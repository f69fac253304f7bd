"""Quality rules: text statistics and a learned decision list over them.

Everything here is DataFrame functions.  The list is learned by sequential
covering: each rule is grown condition by condition on one part of the
labelled documents, pruned on the rest, and the documents it rejects are set
aside before the next.  The result is an ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import labelled_sample, saved, spare_name

SPACES = r"[\x20\x09-\x0D]+"
#: What rules may test, as shares, so that they don't depend on a text's length.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "chars_per_word": "word_chars / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "distinct_share": "n_distinct_words / n_words",
}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: str | None = None) -> DataFrame:
    """Count what quality rules look at, over whole texts; null counts as empty.

    Returns ``id_col``, the column ``carry`` if named, and, as longs: ``n_words``; ``word_chars``, their
    characters; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in a run of
    three that the text has twice or more, the first included; ``n_marks``,
    characters other than letters, digits and spaces; ``n_capitals``;
    ``n_distinct_words``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    step = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.col(carry or id_col).alias("carried"))
    step = step.select(
        "id", "carried", F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        *[F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in (
            ("n_symbols", r"[#*$%&|<>]"), ("n_marks", r"[^\p{L}\p{N}\s]"), ("n_capitals", r"\p{Lu}"))])
    # Sorting by hash brings equal runs of three words together.
    step = step.withColumn("runs", F.expr("""
        CASE WHEN size(words) < 3 THEN array() ELSE sort_array(transform(sequence(0, size(words) - 3), i -> struct(
            xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place))) END"""))
    same = """(x.hash = runs[{0}].hash AND words[x.place] = words[runs[{0}].place]
               AND words[x.place + 1] = words[runs[{0}].place + 1] AND words[x.place + 2] = words[runs[{0}].place + 2])"""
    step = step.withColumn("places", F.expr(f"""
        sort_array(transform(filter(runs, (x, i) -> (i > 0 AND {same.format('greatest(i - 1, 0)')})
                                                    OR (i < size(runs) - 1 AND {same.format('least(i + 1, size(runs) - 1)')})),
            x -> bigint(coalesce(x.place, 0))))"""))
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(places, struct(-3L AS last, 0L AS n),
                            (a, x) -> struct(x AS last, a.n + least(3L, x - a.last) AS n), a -> a.n)""").alias("n_repeat_words"),
        "n_marks", "n_capitals", F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"))
    # Behind a generator, so that filters on the counts don't compute them anew.
    return step.select(F.col("id").alias(id_col), *[F.col("carried").alias(c) for c in [carry] if c], F.inline(F.array(counts)))


def base_failed() -> Column:
    """Too short to judge, or more than half of it in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a document is kept: false from the first rule whose conditions
    all hold, true if none does."""
    kept = F
    for rule in rules:
        kept = kept.when(_all(rule), F.lit(False))
    return kept.otherwise(F.lit(True)) if rules else F.lit(True)


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", carry: str | None = None, sample: int = 20_000) -> DataFrame:
    """Judge every document by the base rules and a list learned from labels.

    ``labels`` has ``id_col`` and ``label_col``, 0 for documents to reject; rules are learned
    from at most ``sample`` of them, and then are an expression over each row's statistics.
    Returns the statistics (see ``text_statistics``), ``base_failed`` and ``kept``,
    one row per input row.  Empty and null texts fail the base rules.  Without usable labels no
    rule is learned, and only the base rules reject.
    """
    wanted = labelled_sample(docs, labels, id_col, label_col, sample).select(F.col("id").alias("wanted"), (F.col("label") == 0).alias("bad"))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(wanted), F.col("id") == F.col("wanted"))
    known = text_statistics(chosen.select("id", "text", "bad"), "id", "text", "bad")
    rules = learn_rules(saved(known.filter(~base_failed()), "labelled-statistics"))
    stats = text_statistics(docs, id_col, text_col, carry).withColumn("base_failed", base_failed())
    return stats.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps."""
    carry = spare_name(docs, "_whole")
    whole = docs.select("*", F.struct("*").alias(carry))
    return quality_verdicts(whole, labels, carry=carry, **columns).filter("kept").select(f"{carry}.*")


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, thresholds: int = 40,
                min_precision: float = 0.9, min_rows: int = 5) -> list[list[Condition]]:
    """Learn rules that reject documents whose ``bad`` is true.

    Two thirds of the rows grow a rule, the rest prune it: conditions are
    dropped from its end while that does not lower its precision there, and a
    rule stays only if it reaches ``min_precision``.  Only counts per measure
    and threshold reach the driver.
    """
    grid = labelled.select([F.expr(f"percentile_approx({expr}, array({', '.join(str((k + 0.5) / thresholds) for k in range(thresholds))}))")
                            .alias(name) for name, expr in MEASURES.items()]).first().asDict()
    cuts = {name: sorted(set(values)) for name, values in grid.items() if values}
    if not cuts:
        return []
    # For each measure, how many of its thresholds lie below the document's value.
    bins = F.array([_cuts_below(F.expr(MEASURES[name]), values) for name, values in cuts.items()])
    columns = {c for c in labelled.columns if c.startswith("n_") or c == "word_chars"}
    rows = labelled.select("bad", (F.pmod(F.xxhash64(*sorted(columns)), F.lit(3)) == 0).alias("prunes"), bins.alias("bins"), *columns)
    rows = saved(rows, "labelled")
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = rows.filter(verdict(rules))
        rule = _prune(left.filter("prunes"), _grow(left.filter("not prunes"), cuts, max_conditions, min_rows), min_precision)
        if not rule:
            break
        rules.append(rule)
    return rules


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array([F.lit(float(c)) for c in cuts]), lambda cut: value > cut))


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int, min_rows: int) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < most:
        counts = (rows.filter(_all(rule)).select("bad", F.posexplode("bins").alias("measure", "bin"))
                  .groupBy("measure", "bin").agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("n")).collect())
        bad, n = (sum(r[c] for r in counts if r["measure"] == 0) for c in ("bad", "n"))
        if not bad or bad == n:
            break
        best = (0.0, None)
        for m, (name, values) in enumerate(cuts.items()):
            for k, cut in enumerate(values):
                for above in (True, False):
                    inside = [r for r in counts if r["measure"] == m and (r["bin"] > k) == above]
                    p, t = sum(r["bad"] for r in inside), sum(r["n"] for r in inside)
                    if p >= min_rows:
                        gain = p * (log2(p / t) - log2(bad / n))
                        best = max(best, (gain, Condition(name, above, cut)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[Condition], min_precision: float) -> list[Condition]:
    if not rule:
        return []
    sums = []
    for k in range(1, len(rule) + 1):
        hit = _all(rule[:k])
        sums += [F.count_if(hit & F.col("bad")), F.count_if(hit)]
    counts = rows.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()
    precision = [counts[2 * k] / counts[2 * k + 1] if counts[2 * k + 1] else 0.0 for k in range(len(rule))]
    best = max(precision)
    return rule[:precision.index(best) + 1] if best >= min_precision else []
