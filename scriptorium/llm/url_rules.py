"""Allow and block URLs by rules on host suffixes and path prefixes.

Everything here is DataFrame functions.  A URL is expanded into the host and
path pairs that a rule for it could name; these meet the rules in an equi-join
on a short hash prefix, and full digests then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import located

PREFIX_HEX = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null and without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", stored: bool = False) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  Of several fitting
    rules the longest host and path wins, then the longer host, then ``block``
    before ``allow``.  Returns ``id_col, host, path, rule, verdict``, one row
    per input row; without a fitting rule ``rule`` is null and the verdict is
    ``default``.  Null URLs, and those without a host, fit no rule.  ``stored`` says
    that ``pages`` is a Parquet table as read, of which no copy is needed.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "host",
        F.col("verdict").alias("says"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest")).dropna().distinct()
    # Only prefixes as long as some rule's path, and suffixes of as many labels as some
    # rule's host, can match.  Both are fewer than the longest rule has characters.
    sizes = rules.agg(F.collect_set("path_length"), F.collect_set(F.size(F.split("host", "[.]")))).first()
    lengths, labels = (F.array([F.lit(n) for n in sorted(s)]).cast("array<int>") for s in sizes)
    pages, row = located(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), stored)
    rows = pages.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col(row).alias("row"))
    parts = F.size(F.split("host", "[.]"))
    hosts = F.filter(F.transform(F.filter(labels, lambda n: n <= parts), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)), lambda h: h != "")
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", 1, n))
    pairs = (rows.withColumn("suffix", F.explode(hosts)).withColumn("start", F.explode(paths))
             .select("row", F.sha2(F.concat_ws("\n", "suffix", "start"), 256).alias("digest")))
    prefix = F.substring("digest", 1, PREFIX_HEX)
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("says") == "block").alias("blocks"), "rule", "says")
    found = (pairs.withColumn("prefix", prefix).join(rules.withColumn("prefix", prefix).withColumnRenamed("digest", "full"), "prefix")
             .filter("digest = full").groupBy("row").agg(F.max(rank).alias("best")))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.says", F.lit(default)).alias("verdict"))
