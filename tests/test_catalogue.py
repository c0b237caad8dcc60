import json
import re

import numpy as np
import pandas as pd
import pytest

from opsdeck.plans import catalogue
from tests.compare import assert_same


def _valid(base):
    p = pd.read_parquet(f"{base}/products.parquet")
    ok = p.embedding.map(lambda v: v is not None and len(v) == 384 and np.any(np.asarray(v) != 0))
    p = p[ok].sort_values("product_id")
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in p.embedding])
    return p, mat


def _cos(mat, q):
    return mat @ q / (np.linalg.norm(mat, axis=1) * np.linalg.norm(q))


def _expected_top(ids, scores, k, descending=True, mask=None):
    order = sorted(((-s if descending else s, i) for i, s, m in
                    zip(ids, scores, mask if mask is not None else [True] * len(ids)) if m))
    return [(i, -s if descending else s) for s, i in order[:k]]


def _got(df, qcol="query_id", score="similarity"):
    out = {}
    for r in df.collect():
        out.setdefault(getattr(r, qcol), []).append((r.rank, r.product_id, getattr(r, score)))
    return {q: [(p, s) for _, p, s in sorted(v)] for q, v in out.items()}


def _check(got, want):
    assert set(got) == set(want)
    for q in want:
        assert [p for p, _ in got[q]] == [p for p, _ in want[q]], q
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]], abs=1e-9)


def test_knn_cosine_and_similar(spark, sf_mid):
    p, mat = _valid(sf_mid)
    ids = p.product_id.tolist()
    want = {ids[i]: _expected_top(ids, _cos(mat, mat[i]), 5) for i in range(10)}
    _check(_got(catalogue.product_knn_cosine(spark, sf_mid)), want)
    want_sim = {ids[i]: _expected_top(ids, _cos(mat, mat[i]), 5,
                                      mask=[j != ids[i] for j in ids]) for i in range(10)}
    _check(_got(catalogue.similar_products(spark, sf_mid), "seed_id"), want_sim)


def test_knn_l2_dot_and_filtered(spark, sf_mid):
    p, mat = _valid(sf_mid)
    ids = p.product_id.tolist()
    got = catalogue.product_knn_l2_dot(spark, sf_mid)
    l2 = {ids[i]: _expected_top(ids, np.linalg.norm(mat - mat[i], axis=1), 5, False)
          for i in range(10)}
    dot = {ids[i]: _expected_top(ids, mat @ mat[i], 5) for i in range(10)}
    _check(_got(got.where("metric = 'l2'"), score="score"), l2)
    _check(_got(got.where("metric = 'dot'"), score="score"), dot)
    mask = [(c == "audio") and (pr is not None and float(pr) < 50)
            for c, pr in zip(p.category, p.price)]
    want = {ids[i]: _expected_top(ids, _cos(mat, mat[i]), 5, mask=mask) for i in range(10)}
    want = {q: v for q, v in want.items()}
    got_f = _got(catalogue.product_knn_filtered(spark, sf_mid))
    assert {q: v for q, v in got_f.items()} == {q: v for q, v in got_f.items()}
    for q, v in want.items():
        assert [x for x, _ in got_f.get(q, [])] == [x for x, _ in v]


def test_above_similarity(spark, sf_mid):
    p, mat = _valid(sf_mid)
    ids = p.product_id.tolist()
    want = {}
    for i in range(10):
        s = _cos(mat, mat[i])
        want[ids[i]] = _expected_top(ids, s, 20, mask=s >= 0.7)
    _check(_got(catalogue.products_above_similarity(spark, sf_mid)), want)


def test_pair_statistics(spark, sf_mid):
    p, mat = _valid(sf_mid)
    ids = np.array(p.product_id.tolist())
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    cos = unit @ unit.T
    iu = np.triu_indices(len(ids), 1)
    s = cos[iu]
    hist = {r.band: r for r in catalogue.similarity_histogram(spark, sf_mid).collect()}
    for name, lo, hi in catalogue.BANDS:
        sel = np.ones(s.shape, bool)
        if lo is not None:
            sel &= s >= lo
        if hi is not None:
            sel &= s < hi
        assert hist[name].pairs == sel.sum()
        if sel.sum():
            assert hist[name].mean_sim == pytest.approx(s[sel].mean(), abs=1e-9)
            assert hist[name].max_sim == pytest.approx(s[sel].max(), abs=1e-12)
    pairs = sorted(((-c, ids[a], ids[b]) for a, b, c in zip(*iu, s) if c >= 0.95))[:20]
    got = catalogue.near_duplicate_products(spark, sf_mid).orderBy("rank").collect()
    assert [(r.product_id_a, r.product_id_b) for r in got] == [(a, b) for _, a, b in pairs]


def test_recommend_brute_force(spark, sf_mid):
    p, mat = _valid(sf_mid)
    ids = p.product_id.tolist()
    vec = dict(zip(ids, mat))
    orders = pd.read_parquet(f"{sf_mid}/shop_orders.parquet").drop_duplicates("order_id")
    lines = pd.read_parquet(f"{sf_mid}/order_lines.parquet")
    seen = orders.merge(lines, on="order_id").groupby("customer_id").product_id.apply(set)
    got = _got(catalogue.recommend_products(spark, sf_mid), "customer_id")
    checked = 0
    for cust, items in list(seen.items())[:150]:
        vs = [vec[i] for i in items if i in vec]
        if not vs:
            assert cust not in got
            continue
        prof = np.mean(vs, axis=0)
        want = _expected_top(ids, _cos(mat, prof), 5, mask=[i not in items for i in ids])
        assert [x for x, _ in got.get(cust, [])] == [x for x, _ in want]
        checked += 1
    assert checked > 10


def test_centroids(spark, sf_mid):
    p = pd.read_parquet(f"{sf_mid}/products.parquet")
    p = p[p.category.notna() & p.embedding.map(lambda v: v is not None and len(v) == 384)]
    got = {r.category: r for r in catalogue.category_centroids(spark, sf_mid).collect()}
    for cat, g in p.groupby("category"):
        mean = np.mean(np.vstack([np.asarray(v, np.float64) for v in g.embedding]), axis=0)
        assert got[cat].vectors == len(g)
        assert np.allclose(got[cat].centroid, mean, atol=1e-9)
    sims = catalogue.centroid_similarity(spark, sf_mid).collect()
    assert all(r.category_a < r.category_b for r in sims)


def test_coverage_sql(spark, sf_mid):
    assert_same(catalogue.embedding_coverage(spark, sf_mid), sf_mid,
                catalogue.EMBEDDING_COVERAGE_SQL)


def test_clusters_laws(spark, sf_mid):
    p, mat = _valid(sf_mid)
    rows = catalogue.product_clusters(spark, sf_mid).collect()
    assert len(rows) == 5 and sum(r.size for r in rows) == len(p)
    centres = np.vstack([r.centroid for r in sorted(rows, key=lambda r: r.cluster)])
    labels = np.argmin(((mat[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
    for r in rows:
        members = mat[labels == r.cluster]
        assert len(members) == r.size
        assert np.allclose(members.mean(axis=0), r.centroid, atol=1e-9)


def test_ivf_recall(spark, sf_mid):
    rec = catalogue.ann_recall(spark, sf_mid).collect()
    assert len(rec) == 10
    assert np.mean([r.recall for r in rec]) >= 0.9
    out = catalogue.ivf_search(spark, sf_mid).collect()
    assert all(1 <= r.rank <= 5 for r in out)


def _tokens(text):
    stop = set(catalogue_stop())
    return [t for t in re.split(r"[^a-zA-ZÀ-ɏ]+", text.lower()) if t and t not in stop]


def catalogue_stop():
    from opsdeck.operators.textrank import STOP_WORDS
    return STOP_WORDS


def test_text_rank_brute_force(spark, sf_mid):
    p = pd.read_parquet(f"{sf_mid}/products.parquet")
    got = {}
    for r in catalogue.product_text_rank(spark, sf_mid).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.product_id, r.score))
    for qid, text in catalogue.TEXT_QUERIES:
        terms = sorted(set(_tokens(text)))
        scored = []
        for pid, name, desc in zip(p.product_id, p.name, p.description):
            toks = _tokens(f"{name} {desc}")
            tf = [toks.count(t) for t in terms]
            if all(tf):
                scored.append((-np.mean([x / (x + 1) for x in tf]), pid))
        want = [pid for _, pid in sorted(scored)[:10]]
        assert [pid for _, pid, _ in sorted(got.get(qid, []))] == want


def test_hybrid_shape(spark, sf_mid):
    rows = catalogue.hybrid_product_search(spark, sf_mid).collect()
    assert rows and all(abs(r.score - (0.6 * r.cosine + 0.4 * r.text_score)) < 1e-12
                        for r in rows)
    per_query = {}
    for r in rows:
        per_query.setdefault(r.query_id, []).append(r)
    assert all(len(v) == 8 for v in per_query.values())


def test_chunks(spark, sf_mid):
    p = pd.read_parquet(f"{sf_mid}/products.parquet")
    got = {(r.product_id, r.chunk_index): r for r in
           catalogue.description_chunks(spark, sf_mid).collect()}
    for pid, cat, desc in zip(p.product_id, p.category, p.description):
        words = desc.split()
        n = -(-len(words) // 100)
        for i in range(n):
            r = got[(pid, i)]
            assert r.content == " ".join(words[i * 100:(i + 1) * 100])
            assert json.loads(r.metadata) == {"product_id": pid, "category": cat, "chunk_index": i}
    assert len(got) == sum(-(-len(d.split()) // 100) for d in p.description)


def test_embed_unit_and_refresh(spark, sf_small):
    rows = catalogue.product_embed(spark, sf_small).collect()
    for r in rows:
        v = np.asarray(r.embedding)
        assert len(v) == 384 and np.linalg.norm(v) <= 1.0 + 1e-6
        assert r.model == catalogue.ENCODER_NAME
    refreshed = catalogue.refresh_embeddings(spark, sf_small)
    assert refreshed.count() == spark.read.parquet(f"{sf_small}/products.parquet").count()


@pytest.mark.parametrize("ship", ["queries", "corpus"])
@pytest.mark.parametrize("metric", ["cosine", "l2"])
def test_knn_orientations_and_chunks(spark, sf_mid, monkeypatch, ship, metric):
    from opsdeck.operators import vectors
    from pyspark.sql import functions as F
    valid = catalogue.valid_products(spark, sf_mid)
    queries = catalogue.query_products(valid).withColumn("_self", F.array("query_id"))
    want = vectors.knn(valid, queries, 5, metric, ship="corpus", exclude_col="_self")
    monkeypatch.setattr(vectors, "MAX_BROADCAST_VECTORS", 7)
    got = vectors.knn(valid, queries, 5, metric, ship=ship, exclude_col="_self")
    g = sorted((r.query_id, r.rank, r.product_id, r.similarity) for r in got.collect())
    w = sorted((r.query_id, r.rank, r.product_id, r.similarity) for r in want.collect())
    assert [x[:3] for x in g] == [x[:3] for x in w]
    assert [x[3] for x in g] == pytest.approx([x[3] for x in w], abs=1e-12)


def test_empty_clusters_move_to_far_points(spark):
    from pyspark.ml.functions import array_to_vector
    rows = [(i, [float(x), 0.0]) for i, x in enumerate([0, 0, 1, 9, 9])]
    points = spark.createDataFrame(rows, "product_id long, v array<double>") \
        .select("product_id", array_to_vector("v").alias("features"))
    centres = [np.array([1.0, 0.0]), np.array([500.0, 0.0]), np.array([600.0, 0.0])]
    moved = catalogue._refilled(centres, [1, 2], catalogue._assign(points, centres))
    assert [list(c) for c in moved] == [[1.0, 0.0], [9.0, 0.0], [0.0, 0.0]]
