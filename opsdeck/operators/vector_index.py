"""A stored vector index: vectors in Parquet, partitioned by the list of their nearest centre.

The centres are found once, from a bounded sample.  Later vectors are appended to their lists, and a
search compares each query only with the lists nearest to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from opsdeck.operators.ranking import top_n_per_group

# Vectors that the centres are found from, about.
SAMPLE_VECTORS = 50_000
# Vectors of a list that are compared in one task, about.
GROUP_VECTORS = 20_000
# Queries of a list that are compared in one task, about, and those scored at once.
GROUP_QUERIES, BLOCK_QUERIES = 20_000, 128


def usable(embedding: str, width: int) -> Column:
    """Whether a vector has ``width`` components, none null, and is not zero."""
    v = F.col(embedding)
    return F.coalesce((F.size(v) == width) & F.forall(v, lambda x: x.isNotNull()) & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors as rows."""
    rows = np.vstack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest_lists(embedding: str, centres: np.ndarray, count: int) -> Column:
    @pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-(_matrix(vectors) @ centres.T), axis=1, kind="stable")[:, :count]
        return pd.Series(list(order.astype(np.int32)))
    return nearest(embedding)


def _centres(spark: SparkSession, folder: str) -> np.ndarray:
    """The centres, in the order of their lists: one small row for each."""
    rows = spark.read.parquet(f"{folder}/centres").orderBy("list_id").collect()
    return np.array([r.centre for r in rows], np.float64)


def create(vectors: DataFrame, folder: str, lists: int, seed: int = 7) -> None:
    """Write a new index of ``vectors`` (id, embedding; all usable) to ``folder``, which must not exist."""
    rate = min(1.0, SAMPLE_VECTORS / max(vectors.count(), 1))
    steps = 1 << 30
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(steps)) <= int(rate * steps)) \
        .select(array_to_vector("embedding").alias("features"))
    centres = [[1.0]]
    if not sample.isEmpty():
        model = KMeans(k=lists, seed=seed, distanceMeasure="cosine", maxIter=15).fit(sample)
        centres = [list(map(float, c / (np.linalg.norm(c) or 1.0))) for c in model.clusterCenters()]
    vectors.sparkSession.createDataFrame(list(enumerate(centres)), "list_id int, centre array<double>") \
        .write.parquet(f"{folder}/centres")
    add(vectors, folder)


def add(vectors: DataFrame, folder: str) -> None:
    """Append ``vectors`` (id, embedding) with ids that the index does not hold yet."""
    chosen = _nearest_lists("embedding", _centres(vectors.sparkSession, folder), 1)
    vectors.select("id", "embedding", chosen[0].alias("list_id")).repartition("list_id") \
        .write.mode("append").partitionBy("list_id").parquet(f"{folder}/vectors")


def _compare(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of some vectors for each query, ties by smaller id.  Only a block of queries has its scores
    in memory at a time."""
    found = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("id")
        ids, matrix = vectors["id"].to_numpy(), _matrix(vectors["embedding"]).T
        for start in range(0, len(queries), BLOCK_QUERIES):
            block = queries.iloc[start:start + BLOCK_QUERIES]
            scores = _matrix(block["embedding"]) @ matrix
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({"query_id": np.repeat(block["query_id"].to_numpy(), best.shape[1]),
                                       "id": ids[best].ravel(),
                                       "similarity": np.take_along_axis(scores, best, axis=1).ravel()}))
    return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "id", "similarity"])


def search(queries: DataFrame, folder: str, k: int, probes: int) -> DataFrame:
    """The ``k`` most similar vectors of the ``probes`` lists nearest to each query (query_id, embedding):
    query_id, rank, id, similarity (cosine)."""
    spark = queries.sparkSession
    stored = spark.read.schema("id long, embedding array<float>, list_id int").parquet(f"{folder}/vectors")
    # Large lists are compared in several parts, each with one group of queries at a time.
    groups = F.lit(max(1, -(-queries.count() // GROUP_QUERIES)))
    sizes = stored.groupBy("list_id").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts"))
    asked = queries.select("query_id", "embedding", F.explode(
        _nearest_lists("embedding", _centres(spark, folder), probes)).alias("list_id")).join(sizes, "list_id")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("group", F.pmod(F.xxhash64("query_id"), groups).cast("int"))
    lists = asked.select(F.col("list_id").alias("list"), "parts").distinct()
    probed = stored.join(lists, stored["list_id"] == lists["list"]) \
        .select("id", stored["embedding"], "list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("slice"),
                F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"))
    near = asked.groupBy("list_id", "part", "group").cogroup(probed.groupBy("list", "slice", "group")).applyInPandas(
        lambda q, v: _compare(q, v, k), "query_id long, id long, similarity double")
    return top_n_per_group(near, ["query_id"], [F.desc("similarity"), F.asc("id")], k) \
        .select("query_id", "rank", "id", "similarity")
