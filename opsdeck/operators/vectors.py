"""Exact vector search and pairwise similarity over embedding tables.

Scoring runs in ``mapInPandas`` tasks with NumPy matrix products: Spark's array
lambdas are interpreted per element, while one BLAS call scores a whole Arrow
batch.  The side that is shipped to every task is collected in chunks whose
row count is checked against ``MAX_BROADCAST_VECTORS``; a larger side is
processed chunk by chunk, so nothing unbounded passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdeck.operators.ranking import top_n_per_group

# Largest number of vectors shipped to every task at once (float32, 384 wide:
# about 150 MB).  Larger sides are split into chunks of this size.
MAX_BROADCAST_VECTORS = 100_000
# Queries scored together in one matrix product inside a task.
_QUERY_BLOCK = 256

METRICS = ("cosine", "l2", "dot")


def valid_vectors(df: DataFrame, vec_col: str = "embedding", width: int = 384) -> Column:
    """Non-null vector of the expected width with non-zero norm."""
    v = F.col(vec_col)
    return v.isNotNull() & (F.size(v) == width) & \
        F.exists(v, lambda x: x != F.lit(0.0))


def _chunks(df: DataFrame, id_col: str, cols: list[str]) -> Iterator[pd.DataFrame]:
    """Collect ``df`` in chunks of about MAX_BROADCAST_VECTORS rows or fewer,
    split by a hash of ``id_col`` so each chunk is one bounded collect."""
    total = df.count()
    if total == 0:
        return
    if total <= MAX_BROADCAST_VECTORS:
        yield df.select(*cols).toPandas()
        return
    # Hash buckets sized with slack, so each stays near the cap.
    pieces = -(-total * 5 // (MAX_BROADCAST_VECTORS * 4))
    bucketed = df.withColumn("_chunk", F.pmod(F.xxhash64(id_col), F.lit(pieces)))
    for i in range(pieces):
        chunk = bucketed.where(F.col("_chunk") == i).select(*cols).toPandas()
        if len(chunk):
            yield chunk


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _scores(metric: str, probe: np.ndarray, probe_norm: np.ndarray,
            build: np.ndarray, build_norm: np.ndarray) -> np.ndarray:
    """Score matrix (probe rows x build rows); larger is better for cosine and
    dot, smaller for l2."""
    dots = probe @ build.T
    if metric == "dot":
        return dots
    if metric == "cosine":
        denom = np.outer(probe_norm, build_norm)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(denom > 0, dots / denom, np.nan)
    # Euclidean distance computed from differences, not from the expanded
    # square, so identical vectors give exactly 0.
    out = np.empty((probe.shape[0], build.shape[0]))
    for i in range(probe.shape[0]):
        diff = build - probe[i]
        out[i] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _block_top(scores: np.ndarray, ids_sorted: np.ndarray, k: int, descending: bool,
               excluded: list | None, min_score: float | None):
    """Best k columns of every row of a score block, ties by smaller id.

    Columns are in ascending id order, so a stable sort of the scores keeps
    ties in id order.  Returns (row index, column index) pairs of the kept
    entries, rows in order and columns best first."""
    key = -scores if descending else scores.copy()
    key[np.isnan(key)] = np.inf
    if min_score is not None:
        key[(scores < min_score) if descending else (scores > min_score)] = np.inf
    if excluded:
        for r, ex in enumerate(excluded):
            if ex is None or len(ex) == 0:
                continue
            ex = np.asarray(ex, dtype=np.int64)
            pos = np.searchsorted(ids_sorted, ex)
            inside = pos < len(ids_sorted)
            pos, ex = pos[inside], ex[inside]
            key[r, pos[ids_sorted[pos] == ex]] = np.inf
    take = min(k, key.shape[1])
    order = np.argsort(key, axis=1, kind="stable")[:, :take]
    rows = np.repeat(np.arange(key.shape[0]), take)
    cols = order.reshape(-1)
    keep = np.isfinite(key[rows, cols])
    return rows[keep], cols[keep]


def knn(corpus: DataFrame, queries: DataFrame, k: int, metric: str = "cosine", *,
        corpus_id: str = "product_id", query_id: str = "query_id",
        vec_col: str = "embedding", query_vec: str = "embedding",
        exclude_col: str | None = None, min_score: float | None = None,
        score_col: str = "similarity", ship: str | None = None) -> DataFrame:
    """Exact top-k neighbours in ``corpus`` for every row of ``queries``.

    Returns (query_id, corpus_id, score, rank).  Ties go to the smaller corpus
    id.  ``exclude_col`` names an array column of corpus ids a query must not
    return (its own id, items already seen).  ``min_score`` keeps only scores
    at or above it (cosine and dot) or at or below it (l2).

    One side is shipped to every task in checked chunks and the other streams
    through ``mapInPandas``.  ``ship`` names the side known to be small
    ("corpus" or "queries"); without it the smaller side by count is shipped.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    descending = metric != "l2"
    q = queries.select(F.col(query_id).alias("_qid"), F.col(query_vec).alias("_qvec"),
                       (F.col(exclude_col) if exclude_col else
                        F.lit(None).cast("array<bigint>")).alias("_excl"))
    c = corpus.select(F.col(corpus_id).alias("_cid"), F.col(vec_col).alias("_cvec"))
    spark = corpus.sparkSession
    if ship is None:
        ship = "queries" if q.count() <= c.count() else "corpus"
    schema = "_qid long, _cid long, _score double"
    order = [F.col("_score").desc() if descending else F.col("_score").asc(),
             F.col("_cid").asc()]
    parts = []
    if ship == "queries":
        # Every corpus task keeps its own top-k per query; a window merges them.
        for chunk in _chunks(q, "_qid", ["_qid", "_qvec", "_excl"]):
            payload = spark.sparkContext.broadcast(
                (chunk["_qid"].to_numpy(np.int64), _matrix(chunk["_qvec"]).astype(np.float32),
                 [None if e is None else np.sort(np.asarray(e, dtype=np.int64))
                  for e in chunk["_excl"]]))
            parts.append(c.mapInPandas(
                _score_corpus_batches(payload, metric, k, descending, min_score), schema))
        ranked = top_n_per_group(_union(parts), ["_qid"], order, k, "rank")
    else:
        # Each query row gets its exact top-k against every shipped chunk; with
        # one chunk that is the answer and no shuffle is needed.
        for chunk in _chunks(c, "_cid", ["_cid", "_cvec"]):
            chunk = chunk.sort_values("_cid", kind="stable")
            payload = spark.sparkContext.broadcast(
                (chunk["_cid"].to_numpy(np.int64), _matrix(chunk["_cvec"]).astype(np.float32)))
            parts.append(q.mapInPandas(
                _score_query_batches(payload, metric, k, descending, min_score),
                schema + ", rank int"))
        if len(parts) == 1:
            ranked = parts[0]
        elif parts:
            ranked = top_n_per_group(_union(parts).drop("rank"), ["_qid"], order, k, "rank")
    if not parts:
        return spark.createDataFrame([], f"{query_id} long, {corpus_id} long, "
                                         f"{score_col} double, rank int")
    return ranked.select(F.col("_qid").alias(query_id), F.col("_cid").alias(corpus_id),
                         F.col("_score").alias(score_col), F.col("rank").cast("int"))


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _score_corpus_batches(payload, metric, k, descending, min_score):
    def run(batches):
        qids, qmat32, excl = payload.value
        qmat = qmat32.astype(np.float64)
        qnorm = np.linalg.norm(qmat, axis=1)
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.sort_values("_cid", kind="stable")
            ids = pdf["_cid"].to_numpy(np.int64)
            cmat = _matrix(pdf["_cvec"])
            cnorm = np.linalg.norm(cmat, axis=1)
            frames = []
            for start in range(0, len(qids), _QUERY_BLOCK):
                stop = start + _QUERY_BLOCK
                block = _scores(metric, qmat[start:stop], qnorm[start:stop], cmat, cnorm)
                rows, cols = _block_top(block, ids, k, descending, excl[start:stop], min_score)
                frames.append(pd.DataFrame({"_qid": qids[start:stop][rows], "_cid": ids[cols],
                                            "_score": block[rows, cols]}))
            yield pd.concat(frames, ignore_index=True)
    return run


def _score_query_batches(payload, metric, k, descending, min_score):
    def run(batches):
        ids, cmat32 = payload.value
        cmat = cmat32.astype(np.float64)
        cnorm = np.linalg.norm(cmat, axis=1)
        for pdf in batches:
            if pdf.empty:
                continue
            qids = pdf["_qid"].to_numpy(np.int64)
            qmat = _matrix(pdf["_qvec"])
            qnorm = np.linalg.norm(qmat, axis=1)
            excl = [None if e is None else np.sort(np.asarray(e, dtype=np.int64))
                    for e in pdf["_excl"]]
            frames = []
            for start in range(0, len(qids), _QUERY_BLOCK):
                stop = start + _QUERY_BLOCK
                block = _scores(metric, qmat[start:stop], qnorm[start:stop], cmat, cnorm)
                rows, cols = _block_top(block, ids, k, descending, excl[start:stop], min_score)
                rank = np.concatenate([np.arange(1, n + 1) for n in
                                       np.bincount(rows, minlength=block.shape[0])]) \
                    if len(rows) else np.zeros(0, dtype=np.int64)
                frames.append(pd.DataFrame({"_qid": qids[start:stop][rows], "_cid": ids[cols],
                                            "_score": block[rows, cols], "rank": rank}))
            yield pd.concat(frames, ignore_index=True)
    return run


def pair_scores(df: DataFrame, scorer, schema: str, *, id_col: str = "product_id",
                vec_col: str = "embedding") -> DataFrame:
    """Run ``scorer(ids_i, mat_i, ids_j, mat_j, cos)`` over every block of rows
    against every shipped chunk, for pairs i < j of one table.

    ``cos`` is the cosine matrix of the block against the chunk.  The scorer
    returns a pandas frame of partial results (for example band counts, or the
    best pairs of the block); callers combine them with a Spark aggregate.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
    out = None
    for chunk in _chunks(rows, "_id", ["_id", "_vec"]):
        payload = spark.sparkContext.broadcast(
            (chunk["_id"].to_numpy(np.int64), _matrix(chunk["_vec"]).astype(np.float32)))

        def run(batches, payload=payload):
            ids_j, mat32 = payload.value
            mat_j = mat32.astype(np.float64)
            norm_j = np.linalg.norm(mat_j, axis=1)
            for pdf in batches:
                if pdf.empty:
                    continue
                ids_i = pdf["_id"].to_numpy(np.int64)
                mat_i = _matrix(pdf["_vec"])
                norm_i = np.linalg.norm(mat_i, axis=1)
                denom = np.outer(norm_i, norm_j)
                with np.errstate(divide="ignore", invalid="ignore"):
                    cos = np.where(denom > 0, (mat_i @ mat_j.T) / denom, np.nan)
                res = scorer(ids_i, mat_i, ids_j, mat_j, cos)
                if res is not None and len(res):
                    yield res

        part = rows.mapInPandas(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def recommend_unseen(corpus: DataFrame, seen: DataFrame, k: int, *,
                     corpus_id: str = "product_id", vec_col: str = "embedding",
                     user_col: str = "customer_id", seen_col: str = "seen") -> DataFrame:
    """Top-k unseen items per user by cosine to the mean vector of the items
    the user saw.

    Only the id lists travel with the users; each task averages the shipped
    vectors of a user's seen items itself.  Seen ids missing from the corpus
    do not count towards the mean but are still excluded; a user with no
    known item, or a zero mean, gets no rows.  A corpus too large to ship at once is
    joined with the seen ids to average them, and then searched chunk by chunk."""
    c = corpus.select(F.col(corpus_id).alias("_cid"), F.col(vec_col).alias("_cvec"))
    n = c.count()
    if n > MAX_BROADCAST_VECTORS:
        return _recommend_by_join(c, seen, k, corpus_id, user_col, seen_col)
    spark = corpus.sparkSession
    pdf = c.toPandas().sort_values("_cid", kind="stable")
    payload = spark.sparkContext.broadcast(
        (pdf["_cid"].to_numpy(np.int64), _matrix(pdf["_cvec"]).astype(np.float32)))

    def run(batches):
        ids, mat32 = payload.value
        mat = mat32.astype(np.float64)
        norms = np.linalg.norm(mat, axis=1)
        for part in batches:
            if part.empty:
                continue
            users, profiles, excluded = [], [], []
            for user, items in zip(part["_user"], part["_seen"]):
                items = np.sort(np.asarray(items, dtype=np.int64))
                pos = np.searchsorted(ids, items)
                inside = pos < len(ids)
                pos = pos[inside][ids[pos[inside]] == items[inside]]
                if pos.size == 0:
                    continue
                profile = mat[pos].mean(axis=0)
                if not np.any(profile != 0):
                    continue
                users.append(user)
                profiles.append(profile)
                excluded.append(items)
            if not users:
                continue
            users = np.asarray(users, dtype=np.int64)
            prof = np.vstack(profiles)
            frames = []
            for start in range(0, len(users), _QUERY_BLOCK):
                stop = start + _QUERY_BLOCK
                block = _scores("cosine", prof[start:stop],
                                np.linalg.norm(prof[start:stop], axis=1), mat, norms)
                rows, cols = _block_top(block, ids, k, True, excluded[start:stop], None)
                rank = np.concatenate([np.arange(1, m + 1) for m in
                                       np.bincount(rows, minlength=block.shape[0])]) \
                    if len(rows) else np.zeros(0, dtype=np.int64)
                frames.append(pd.DataFrame({"_user": users[start:stop][rows], "_cid": ids[cols],
                                            "_score": block[rows, cols], "rank": rank}))
            yield pd.concat(frames, ignore_index=True)

    lists = seen.select(F.col(user_col).alias("_user"), F.col(seen_col).alias("_seen"))
    out = lists.mapInPandas(run, "_user long, _cid long, _score double, rank int")
    return out.select(F.col("_user").alias(user_col), F.col("_cid").alias(corpus_id),
                      F.col("_score").alias("similarity"), "rank")


def _recommend_by_join(corpus: DataFrame, seen: DataFrame, k: int, corpus_id: str, user_col: str,
                       seen_col: str) -> DataFrame:
    """``recommend_unseen`` for a corpus (_cid, _cvec) of any size."""
    items = seen.select(F.col(user_col).alias("_user"), F.explode(seen_col).alias("_cid"))
    means = items.join(corpus, "_cid").groupBy("_user").agg(
        Summarizer.mean(array_to_vector("_cvec")).alias("_mean"))
    lists = seen.select(F.col(user_col).alias("_user"), F.col(seen_col).alias("_seen"))
    profiles = means.join(lists, "_user").select(
        "_user", "_seen", vector_to_array("_mean", "float64").alias("_profile"))
    return knn(corpus, profiles, k, "cosine", corpus_id="_cid", query_id="_user", vec_col="_cvec",
               query_vec="_profile", exclude_col="_seen", ship="corpus") \
        .select(F.col("_user").alias(user_col), F.col("_cid").alias(corpus_id), "similarity", "rank")
