"""Groups of documents on the same subject."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import fresh_dir

#: What counts as a word here: runs of letters, as digits and short words say little.
WORD = r"\p{L}{3,}"
#: Words in fewer documents join nothing; they would only make groups of one document.
SHARED_BY = 5


def document_subjects(archive: DataFrame, subjects: int = 20, telling: int = 8, vocabulary: int = 20_000) -> DataFrame:
    """``path, resource_name, subject, telling_words`` for every archived document.

    Documents are grouped by k-means on the angles between their words' counts, weighted
    by rarity, so that long texts don't weigh more.  ``subject`` numbers the groups
    from 0, the largest first; ``telling_words`` are up to ``telling`` words that stand
    out most against the whole archive.  Case doesn't matter.  A document without words
    has neither; those whose words hardly any other has may be in any group.
    Small archives may give fewer than ``subjects`` groups.

    Only the ``vocabulary`` most frequent words are looked at, which bounds the model
    (``subjects`` times ``vocabulary`` numbers); all documents shape it.
    """
    spark = archive.sparkSession
    out = fresh_dir(spark, "subjects")
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    archive.select("path", "resource_name", words.alias("words")).write.parquet(f"{out}/words")
    docs = spark.read.parquet(f"{out}/words")
    worded = docs.where(F.size("words") > 0)
    none = docs.where(F.coalesce(F.size("words"), F.lit(0)) <= 0).select(
        "path", "resource_name", F.lit(None).cast("int").alias("subject"), F.lit(None).cast("array<string>").alias("telling_words"))
    if worded.isEmpty():
        return none

    # The angle to a text without shared words is undefined, so all texts have a little of something else.
    worded = worded.withColumn("other", F.lit(0.001))
    weigh = Pipeline(stages=[CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary),
                             IDF(inputCol="counts", outputCol="weights", minDocFreq=SHARED_BY),
                             VectorAssembler(inputCols=["weights", "other"], outputCol="all"),
                             Normalizer(inputCol="all", outputCol="features")]).fit(worded)
    weigh.transform(worded).select("path", "resource_name", "features").write.parquet(f"{out}/vectors")
    vectors = spark.read.parquet(f"{out}/vectors")
    model = KMeans(k=max(2, subjects), seed=1, distanceMeasure="cosine", predictionCol="cluster").fit(vectors)
    model.transform(vectors).select("path", "resource_name", "cluster").write.parquet(f"{out}/clusters")
    grouped = spark.read.parquet(f"{out}/clusters")

    sizes = {r["cluster"]: r["n"] for r in grouped.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    centers, known = np.array(model.clusterCenters())[:, :-1], weigh.stages[0].vocabulary
    largest = sorted(sizes, key=lambda c: (-sizes[c], c))
    mean = np.average(centers[largest], axis=0, weights=[sizes[c] for c in largest])
    named = []
    for subject, cluster in enumerate(largest):
        # One group alone stands out against nothing: its heaviest words name it.
        above = centers[cluster] - (mean if len(largest) > 1 else 0)
        named.append((cluster, subject, [known[w] for w in np.argsort(-above, kind="stable")[:telling] if above[w] > 0]))
    names = spark.createDataFrame(named, "cluster int, subject int, telling_words array<string>")
    return grouped.join(F.broadcast(names), "cluster").select("path", "resource_name", "subject", "telling_words").union(none)
