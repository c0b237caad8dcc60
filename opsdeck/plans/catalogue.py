"""Catalogue search: exact vector neighbours, filters and thresholds,
recommendations, centroids, near duplicates, similarity distribution,
clustering, an inverted-file approximate search, text relevance, hybrid
ranking, chunking and embedding.

A product takes part in vector search when its embedding is non-null, 384
wide and not all zero.  Query sets are the ten such products with the
smallest ids; the search operators take any query table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from opsdeck.operators import vector_index
from opsdeck.operators.ranking import top_k, top_n_per_group
from opsdeck.operators.similarity_join import close_pairs
from opsdeck.operators.textrank import query_terms, text_scores
from opsdeck.operators.vector_index import usable
from opsdeck.operators.vectors import knn, pair_scores, recommend_unseen, valid_vectors
from opsdeck.session import new_output_dir
from opsdeck.sources.tables import read_distinct, read_table

WIDTH = 384
N_QUERIES = 10


def valid_products(spark: SparkSession, base: str) -> DataFrame:
    """Products whose embedding is non-null, 384 wide and not all zero."""
    products = read_table(spark, base, "products")
    return products.where(valid_vectors(products, "embedding", WIDTH))


def query_products(valid: DataFrame, n: int = N_QUERIES) -> DataFrame:
    """The ``n`` valid products with the smallest ids (a bounded top-n)."""
    return valid.orderBy("product_id").limit(n) \
        .select(F.col("product_id").alias("query_id"), "embedding", "name")


def _knn(corpus, queries, k, metric="cosine", **kwargs):
    """Exact search with the catalogue as the shipped side: the product table
    is bounded (it does not grow with the shop), while query tables such as
    customer profiles grow with the data and stream through the tasks."""
    return knn(corpus, queries, k, metric, ship="corpus", **kwargs)


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def _norm(a):
    return F.sqrt(_dot(a, a))


def cosine(a, b):
    """Cosine of two array columns in double; null when a norm is zero."""
    denom = _norm(a) * _norm(b)
    return F.when(denom > 0, _dot(a, b) / denom)


# ---------------------------------------------------------------- exact search

def product_knn_cosine(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Exact cosine top-k neighbours of the query products among all valid products."""
    valid = valid_products(spark, base)
    return _knn(valid, query_products(valid), k, "cosine") \
        .select("query_id", "rank", "product_id", "similarity")


def product_knn_l2_dot(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Exact top-k neighbours by Euclidean distance and by inner product, one row per metric."""
    valid = valid_products(spark, base)
    queries = query_products(valid)
    out = None
    for metric in ("l2", "dot"):
        part = _knn(valid, queries, k, metric, score_col="score") \
            .select(F.lit(metric).alias("metric"), "query_id", "rank", "product_id", "score")
        out = part if out is None else out.unionByName(part)
    return out


def product_knn_filtered(spark: SparkSession, base: str, category: str = "audio",
                         max_price: float = 50.0, k: int = 5) -> DataFrame:
    """Cosine neighbours among products passing a filter applied before
    ranking, so every query gets min(k, candidates) rows."""
    valid = valid_products(spark, base)
    candidates = valid.where((F.col("category") == category)
                             & (F.col("price") < F.lit(max_price).cast("decimal(10,2)")))
    return _knn(candidates, query_products(valid), k, "cosine") \
        .select("query_id", "rank", "product_id", "similarity")


def products_above_similarity(spark: SparkSession, base: str, min_sim: float = 0.7,
                              limit: int = 20) -> DataFrame:
    """Products at or above a cosine threshold to each query, best first, up to a limit."""
    valid = valid_products(spark, base)
    return _knn(valid, query_products(valid), limit, "cosine", min_score=min_sim) \
        .select("query_id", "rank", "product_id", "similarity")


def metric_comparison(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five nearest products by Euclidean distance, with cosine and inner
    product beside it."""
    valid = valid_products(spark, base)
    queries = query_products(valid)
    near = _knn(valid, queries, k, "l2", score_col="l2")
    vecs = valid.select("product_id", F.col("embedding").alias("_v"))
    qvecs = queries.select("query_id", F.col("embedding").alias("_q"))
    return near.join(qvecs, "query_id").join(vecs, "product_id").select(
        "query_id", "rank", "product_id", "l2", cosine("_q", "_v").alias("cosine"),
        _dot("_q", "_v").alias("dot"))


def similar_products(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Neighbours of each seed product, the seed itself excluded."""
    valid = valid_products(spark, base)
    seeds = query_products(valid).withColumn("_self", F.array(F.col("query_id")))
    return _knn(valid, seeds, k, "cosine", exclude_col="_self") \
        .select(F.col("query_id").alias("seed_id"), "rank", "product_id", "similarity")


def recommend_products(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five unseen products closest to each customer's profile: the mean
    embedding of the distinct valid products in their orders (any status).
    Only each customer's set of product ids is shuffled (a partial
    ``collect_set``, bounded by the catalogue), never vectors."""
    valid = valid_products(spark, base)
    orders = read_distinct(spark, base, "shop_orders").select("order_id", "customer_id")
    lines = read_table(spark, base, "order_lines").select("order_id", "product_id")
    seen = orders.join(lines, "order_id").groupBy("customer_id") \
        .agg(F.collect_set("product_id").alias("seen"))
    return recommend_unseen(valid, seen, k).select("customer_id", "rank", "product_id",
                                                   "similarity")


# ---------------------------------------------------------------- centroids

def _with_category(spark, base):
    products = read_table(spark, base, "products")
    return products.where(F.col("category").isNotNull() & F.col("embedding").isNotNull()
                          & (F.size("embedding") == WIDTH))


def category_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise mean embedding per category (all-zero vectors count)."""
    return _with_category(spark, base).groupBy("category").agg(
        F.count(F.lit(1)).alias("vectors"),
        Summarizer.mean(array_to_vector(F.col("embedding"))).alias("_m")) \
        .select("category", "vectors", vector_to_array("_m", "float64").alias("centroid"))


def centroid_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of every unordered pair of category centroids."""
    c = category_centroids(spark, base)
    a = c.select(F.col("category").alias("category_a"), F.col("centroid").alias("_a"))
    b = c.select(F.col("category").alias("category_b"), F.col("centroid").alias("_b"))
    return a.join(b, F.col("category_a") < F.col("category_b")) \
        .select("category_a", "category_b", cosine("_a", "_b").alias("similarity"))


# ---------------------------------------------------------------- pairs

def near_duplicate_products(spark: SparkSession, base: str, min_sim: float = 0.95,
                            limit: int = 20) -> DataFrame:
    """The most similar pairs a < b at or above ``min_sim``."""
    vectors = valid_products(spark, base).select(F.col("product_id").alias("id"), F.col("embedding").alias("vector"))
    pairs = close_pairs(vectors, min_sim, best=limit).select(
        F.col("id_a").alias("product_id_a"), F.col("id_b").alias("product_id_b"), "similarity")
    return top_k(pairs, [F.col("similarity").desc(), F.col("product_id_a").asc(),
                         F.col("product_id_b").asc()], limit) \
        .select("rank", "product_id_a", "product_id_b", "similarity")


BANDS = (("lt_0.3", None, 0.3), ("0.3_0.5", 0.3, 0.5), ("0.5_0.7", 0.5, 0.7),
         ("0.7_0.9", 0.7, 0.9), ("ge_0.9", 0.9, None))


def similarity_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cosine over every pair a < b of valid products, in five bands with
    count, mean, minimum and maximum.  Pairs are never materialised: each
    task reduces its block to five rows of partial sums."""
    def band_stats(ids_i, mat_i, ids_j, mat_j, cos):
        mask = ids_j[None, :] > ids_i[:, None]
        s = cos[mask]
        s = s[~np.isnan(s)]
        rows = []
        for name, lo, hi in BANDS:
            sel = np.ones(s.shape, dtype=bool)
            if lo is not None:
                sel &= s >= lo
            if hi is not None:
                sel &= s < hi
            v = s[sel]
            if v.size:
                rows.append((name, int(v.size), float(v.sum()), float(v.min()), float(v.max())))
        return pd.DataFrame(rows, columns=["band", "n", "total", "lo", "hi"])

    parts = pair_scores(valid_products(spark, base), band_stats,
                        "band string, n long, total double, lo double, hi double")
    agg = parts.groupBy("band").agg(F.sum("n").alias("pairs"), F.sum("total").alias("_t"),
                                    F.min("lo").alias("min_sim"), F.max("hi").alias("max_sim"))
    bands = spark.createDataFrame([(b[0],) for b in BANDS], "band string")
    return bands.join(agg, "band", "left").select(
        "band", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        (F.col("_t") / F.col("pairs")).alias("mean_sim"), "min_sim", "max_sim")


def embedding_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows with and without an embedding, all-zero embeddings and the widths found."""
    p = read_table(spark, base, "products")
    e = F.col("embedding")
    return p.agg(
        F.count(F.lit(1)).alias("rows"), F.count(e).alias("with_vector"),
        F.count_if(e.isNull()).alias("without_vector"),
        F.count_if(e.isNotNull() & F.forall(e, lambda x: x == 0.0)).alias("zero_vectors"),
        F.min(F.size(F.when(e.isNotNull(), e))).cast("int").alias("min_width"),
        F.max(F.size(F.when(e.isNotNull(), e))).cast("int").alias("max_width")) \
        .select(F.lit("products").alias("table_name"), "*")


EMBEDDING_COVERAGE_SQL = """
SELECT 'products' AS table_name, count(*) AS rows, count(embedding) AS with_vector,
       count(*) - count(embedding) AS without_vector,
       count(*) FILTER (WHERE embedding IS NOT NULL AND list_max(list_transform(embedding, lambda x: abs(x))) = 0) AS zero_vectors,
       CAST(min(len(embedding)) AS INT) AS min_width, CAST(max(len(embedding)) AS INT) AS max_width
FROM products
"""


# ---------------------------------------------------------------- clustering

def _kmeans_points(spark, base):
    return valid_products(spark, base).select(
        "product_id", "category", array_to_vector(F.col("embedding")).alias("features"))


def fit_kmeans(points: DataFrame, k: int, starts: int, seed: int,
               distance: str = "euclidean"):
    """Best of ``starts`` k-means runs by training cost."""
    best = None
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=100, tol=0.0,
                       distanceMeasure=distance).fit(points)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1]


def product_clusters(spark: SparkSession, base: str, k: int = 5, starts: int = 10,
                     seed: int = 42) -> DataFrame:
    """Five k-means clusters (best of ten starts) with size, centroid and
    dominant category.  After training, points are reassigned to their
    nearest centroid and centroids recomputed until the assignment is
    stable, so every point belongs to its nearest centroid's cluster and
    every centroid is the mean of its points."""
    points = _kmeans_points(spark, base).cache()
    model = fit_kmeans(points, k, starts, seed)
    centres = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
    assigned = _assign(points, centres)
    while True:
        stats = assigned.groupBy("cluster").agg(
            Summarizer.mean(F.col("features")).alias("_m")).collect()
        new = {r.cluster: r._m.toArray() for r in stats}
        centres = _refilled([new.get(i, c) for i, c in enumerate(centres)],
                            [i for i in range(len(centres)) if i not in new], assigned)
        again = _assign(points, centres)
        moved = assigned.join(again.select("product_id", F.col("cluster").alias("_c2")), "product_id") \
            .where(F.col("cluster") != F.col("_c2")).count()
        assigned = again
        if moved == 0:
            break
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        Summarizer.mean(F.col("features")).alias("_m"))
    dominant = assigned.where(F.col("category").isNotNull()) \
        .groupBy("cluster", "category").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("cluster").agg(F.min(F.struct((-F.col("n")).alias("neg"), "category"))
                                .alias("_d"))
    out = sizes.join(dominant, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "size",
        vector_to_array("_m", "float64").alias("centroid"),
        F.col("_d.category").alias("dominant_category"))
    return out


def _assign(points: DataFrame, centres: list) -> DataFrame:
    """Nearest centre by Euclidean distance (ties to the smaller label) and the squared distance to it;
    the k centres (a bounded list) travel with the task closure."""
    mat = np.vstack(centres)

    @pandas_udf("cluster int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        x = np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])
        d = ((x[:, None, :] - mat[None, :, :]) ** 2).sum(axis=2)
        return pd.DataFrame({"cluster": np.argmin(d, axis=1).astype(np.int32), "distance": d.min(axis=1)})

    return points.withColumn("_a", nearest(vector_to_array("features", "float64"))) \
        .select(*points.columns, "_a.cluster", "_a.distance")


def _refilled(centres: list, empty: list[int], assigned: DataFrame) -> list:
    """Move the centres of empty clusters to the points farthest from their own centre.  Equal points
    count once, and with fewer different points than clusters some stay empty."""
    if not empty:
        return centres
    far = assigned.where("distance > 0").withColumn("features", vector_to_array("features", "float64")) \
        .groupBy("features").agg(F.max("distance").alias("distance")) \
        .orderBy(F.desc("distance"), "features").limit(len(empty)).collect()
    moved = {i: np.asarray(r.features) for i, r in zip(empty, far)}
    return [moved.get(i, c) for i, c in enumerate(centres)]


# ---------------------------------------------------------------- inverted file

def ivf_build(valid: DataFrame, lists: int = 10, seed: int = 42):
    """Coarse clusters of unit vectors (cosine k-means) and each product's
    list id: the index is just a column to join on."""
    points = valid.select("product_id", "embedding",
                          array_to_vector(F.col("embedding")).alias("features"))
    model = fit_kmeans(points, lists, 1, seed, distance="cosine")
    centres = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
    indexed = model.transform(points).select(
        "product_id", "embedding", F.col("prediction").alias("list_id"))
    return indexed, centres


def ivf_search(spark: SparkSession, base: str, lists: int = 10, probes: int = 5,
               k: int = 5) -> DataFrame:
    """Approximate cosine top-k that scores only the products in each query's
    ``probes`` nearest lists, then re-ranks them exactly."""
    valid = valid_products(spark, base)
    return ivf_query(valid, query_products(valid), lists, probes, k)


def ivf_query(valid: DataFrame, queries: DataFrame, lists: int, probes: int,
              k: int) -> DataFrame:
    """Inverted-file search of ``queries`` over ``valid`` with ``lists`` clusters and ``probes`` probes."""
    indexed, centres = ivf_build(valid, lists)
    unit = np.vstack([c / (np.linalg.norm(c) or 1.0) for c in centres])

    @pandas_udf("array<int>")
    def nearest_lists(vectors: pd.Series) -> pd.Series:
        x = np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        order = np.argsort(-(x @ unit.T), axis=1, kind="stable")[:, :probes]
        return pd.Series([row.astype(np.int32).tolist() for row in order])

    probe = queries.select("query_id", F.col("embedding").alias("_q"),
                           F.explode(nearest_lists("embedding")).alias("list_id"))
    scored = indexed.join(F.broadcast(probe), "list_id") \
        .withColumn("similarity", cosine("_q", "embedding"))
    return top_n_per_group(scored, ["query_id"], [F.col("similarity").desc(),
                                                  F.col("product_id").asc()], k) \
        .select("query_id", "rank", "product_id", "similarity")


def ann_recall(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Recall at k of the inverted-file search against exact search."""
    valid = valid_products(spark, base)
    queries = query_products(valid)
    approx = ivf_query(valid, queries, 10, 5, k).select("query_id", "product_id")
    exact = _knn(valid, queries, k, "cosine").select("query_id", "product_id") \
        .withColumn("_hit", F.lit(1))
    per_query = queries.select("query_id").join(
        approx.join(exact, ["query_id", "product_id"], "left")
        .groupBy("query_id").agg(F.count("_hit").alias("exact_hits")), "query_id", "left")
    return per_query.select("query_id",
                            F.coalesce("exact_hits", F.lit(0)).cast("int").alias("exact_hits"),
                            (F.coalesce("exact_hits", F.lit(0)) / F.lit(float(k))).alias("recall"))


# ---------------------------------------------------------------- text

TEXT_QUERIES = [("q1", "wireless speaker"), ("q2", "steel kitchen knife"),
                ("q3", "kids puzzle and ball")]


def _product_text():
    return F.concat_ws(" ", F.col("name"), F.col("description"))


def product_text_rank(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Text relevance of products to the fixed text queries, top k per query."""
    products = read_table(spark, base, "products")
    queries = spark.createDataFrame(TEXT_QUERIES, "query_id string, text string")
    scores = text_scores(products, "product_id", _product_text(),
                         query_terms(queries, "query_id", "text"))
    return top_n_per_group(scores, ["query_id"], [F.col("score").desc(),
                                                  F.col("product_id").asc()], k) \
        .select("query_id", "rank", "product_id", "score")


def hybrid_product_search(spark: SparkSession, base: str, k: int = 8,
                          weights=(0.6, 0.4)) -> DataFrame:
    """Every valid product ranked by 0.6 * cosine + 0.4 * text relevance to
    each query product (its name is the text query)."""
    valid = valid_products(spark, base)
    queries = query_products(valid)
    everyone = _knn(valid, queries, valid.count(), "cosine", score_col="cosine")
    texts = text_scores(valid, "product_id", _product_text(),
                        query_terms(queries, "query_id", "name"))
    scored = everyone.drop("rank").join(texts.withColumnRenamed("score", "text_score"),
                                        ["query_id", "product_id"], "left") \
        .withColumn("text_score", F.coalesce("text_score", F.lit(0.0))) \
        .withColumn("score", F.lit(weights[0]) * F.col("cosine")
                    + F.lit(weights[1]) * F.col("text_score"))
    return top_n_per_group(scored, ["query_id"], [F.col("score").desc(),
                                                  F.col("product_id").asc()], k) \
        .select("query_id", "rank", "product_id", "cosine", "text_score", "score")


def description_chunks(spark: SparkSession, base: str, words: int = 100) -> DataFrame:
    """Fixed-size word chunks of each description with JSON metadata."""
    products = read_table(spark, base, "products")
    w = F.filter(F.split(F.col("description"), r"(?U)\s+"), lambda t: F.length(t) > 0)
    with_words = products.select("product_id", "category", w.alias("_w"))
    n_chunks = F.ceil(F.size("_w") / F.lit(words)).cast("int")
    chunks = with_words.where(F.size("_w") > 0).select(
        "product_id", "category", "_w",
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_index"))
    part = F.slice("_w", F.col("chunk_index") * words + 1, words)
    return chunks.select(
        "product_id", F.col("chunk_index").cast("int"), F.array_join(part, " ").alias("content"),
        F.size(part).cast("int").alias("word_count"),
        F.to_json(F.struct("product_id", "category", F.col("chunk_index").cast("int")
                           .alias("chunk_index")), {"ignoreNullFields": "false"})
        .alias("metadata"))


# ---------------------------------------------------------------- embedding

ENCODER_NAME = "feature-hash-384"
ENCODER_WIDTH = 384


def _hash_vector(text: str, width: int) -> np.ndarray:
    v = np.zeros(width, dtype=np.float64)
    for token in text.lower().split():
        h = int.from_bytes(hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest(),
                           "little")
        v[h % width] += 1.0 if (h >> 63) & 1 else -1.0
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


def embed_text(text: F.Column, dim: int = WIDTH) -> F.Column:
    """Deterministic feature-hash encoder: a unit vector of ENCODER_WIDTH,
    truncated or zero-padded to ``dim`` without renormalising, with the
    white-space token count and the encoder name."""
    @pandas_udf(f"struct<embedding:array<float>,n_tokens:int,model:string>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        vecs, counts = [], []
        for t in texts:
            t = t or ""
            v = _hash_vector(t, ENCODER_WIDTH)
            v = v[:dim] if dim <= ENCODER_WIDTH else np.pad(v, (0, dim - ENCODER_WIDTH))
            vecs.append(v.astype(np.float32).tolist())
            counts.append(len(t.split()))
        return pd.DataFrame({"embedding": vecs, "n_tokens": counts,
                             "model": [ENCODER_NAME] * len(vecs)})
    return encode(text)


def rag_context(questions: DataFrame, chunks: DataFrame, faq: DataFrame, n: int = 3, n_faq: int = 2) -> DataFrame:
    """A prompt for every question, with the ``n`` most relevant chunks and ``n_faq`` FAQ entries, best first.

    All three tables have text_id, content and embedding, ``faq`` also answer.  Relevance is the cosine
    similarity of the stored embeddings; texts without a usable one are never chosen, and a question without
    one gets no context.  No model is called; the prompt is the output.
    """
    asked = questions.where(usable("embedding", WIDTH)).select(F.col("text_id").alias("question_id"), "embedding")

    def best(texts: DataFrame, count: int, *more: str) -> DataFrame:
        found = knn(texts.where(usable("embedding", WIDTH)), asked, count, "cosine", corpus_id="text_id", query_id="question_id")
        row = F.struct("rank", "text_id", "similarity", "content", *[F.coalesce(c, F.lit("")).alias(c) for c in more])
        return found.join(texts.drop("embedding"), "text_id").groupBy("question_id").agg(F.array_sort(F.collect_list(row)).alias("found"))

    def field(texts: str, name: str, kind: str) -> Column:
        return F.coalesce(F.transform(texts, lambda x: x[name]), F.array().cast(f"array<{kind}>"))

    def lines(texts: str, layout: str, *names: str) -> Column:
        return F.array_join(F.transform(texts, lambda x: F.format_string(layout, *[x[c] for c in names])), "\n")

    context = questions.select(F.col("text_id").alias("question_id"), "content") \
        .join(best(chunks, n).withColumnRenamed("found", "c"), "question_id", "left") \
        .join(best(faq, n_faq, "answer").withColumnRenamed("found", "f"), "question_id", "left")
    return context.select(
        "question_id", field("c", "text_id", "bigint").alias("chunk_ids"), field("c", "similarity", "double").alias("chunk_relevance"),
        field("f", "text_id", "bigint").alias("faq_ids"), field("f", "similarity", "double").alias("faq_relevance"),
        F.concat_ws("\n\n", F.lit("Answer the question from the following context only."),
                    lines("c", "[%d] (%.3f) %s", "rank", "similarity", "content"),
                    lines("f", "FAQ (%.3f) %s\nAnswer: %s", "similarity", "content", "answer"),
                    F.concat(F.lit("Question: "), "content")).alias("prompt"))


def help_prompts(spark: SparkSession, base: str) -> DataFrame:
    """A prompt for every question of the help texts, from their document chunks and FAQ entries."""
    texts = read_table(spark, base, "help_texts")
    kind = lambda name, *more: texts.where(F.col("kind") == name).select("text_id", "content", "embedding", *more)
    return rag_context(kind("question"), kind("chunk"), kind("faq", "answer"))


def chunk_index_search(spark: SparkSession, base: str, lists: int = 16, probes: int = 8, k: int = 5) -> DataFrame:
    """The most similar document chunks for every question of the help texts, from a stored index.

    The index is built from the chunks with odd ids; the others arrive later and are added to it.
    """
    texts = read_table(spark, base, "help_texts").where(usable("embedding", WIDTH))
    chunks = texts.where("kind = 'chunk'").select(F.col("text_id").alias("id"), "embedding")
    folder = new_output_dir(spark, "chunk_index")
    vector_index.create(chunks.where("id % 2 <> 0"), folder, lists)
    vector_index.add(chunks.where("id % 2 = 0"), folder)
    questions = texts.where("kind = 'question'").select(F.col("text_id").alias("query_id"), "embedding")
    return vector_index.search(questions, folder, k, probes).select(
        F.col("query_id").alias("question_id"), "rank", F.col("id").alias("chunk_id"), "similarity")


def product_embed(spark: SparkSession, base: str) -> DataFrame:
    """Hash-encoder embedding of each product's name and description, with token count and encoder name."""
    products = read_table(spark, base, "products")
    text = F.concat_ws(". ", F.col("name"), F.col("description"))
    return products.select("product_id", embed_text(text).alias("_e")) \
        .select("product_id", "_e.embedding", "_e.n_tokens", "_e.model")


def refresh_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Next version of the product vectors, flagging products whose price-list entry was inserted or
    updated.  All vectors come from the same encoder, so they can be compared with each other."""
    products = read_table(spark, base, "products")
    changed = read_distinct(spark, base, "row_changes") \
        .where((F.col("table_name") == "price_list") & F.col("op").isin("INSERT", "UPDATE")) \
        .select(F.col("row_key").alias("product_id")).distinct() \
        .withColumn("_changed", F.lit(True))
    text = F.concat_ws(". ", F.col("name"), F.col("description"))
    return products.join(changed, "product_id", "left").select(
        "product_id", embed_text(text)["embedding"].alias("embedding"),
        F.coalesce("_changed", F.lit(False)).alias("refreshed"))
