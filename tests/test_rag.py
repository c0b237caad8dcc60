"""Prompts and the stored index over help texts, against a plain comparison of all embeddings."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from opsdeck.operators import vector_index
from opsdeck.plans import catalogue


def texts_of(folder):
    """Help texts by kind, and the usable unit vectors by id."""
    rows = pq.read_table(f"{folder}/help_texts.parquet").to_pylist()
    kinds, vectors = {"question": {}, "chunk": {}, "faq": {}}, {}
    for r in rows:
        kinds[r["kind"]][r["text_id"]] = r
        v = r["embedding"]
        if v is not None and len(v) == 384 and None not in v and any(v):
            vectors[r["text_id"]] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    return kinds, vectors


def best(question, texts, vectors, k):
    if question not in vectors:
        return []
    return sorted((-float(vectors[question] @ vectors[t]), t) for t in texts if t in vectors)[:k]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prompts_hold_the_most_relevant_texts(spark, data_root, folder):
    kinds, vectors = texts_of(f"{data_root}/{folder}")
    rows = catalogue.help_prompts(spark, f"{data_root}/{folder}").collect()
    assert {r.question_id for r in rows} == set(kinds["question"]) and len(rows) == len(kinds["question"])
    for r in rows:
        for kind, k, ids, relevance in (("chunk", 3, r.chunk_ids, r.chunk_relevance), ("faq", 2, r.faq_ids, r.faq_relevance)):
            want = best(r.question_id, kinds[kind], vectors, k)
            assert relevance == pytest.approx([-s for s, _ in want], abs=1e-6)
            assert [-float(vectors[r.question_id] @ vectors[i]) for i in ids] == pytest.approx([s for s, _ in want], abs=1e-6)
        at = 0
        parts = [x for i, c in zip(r.chunk_ids, r.chunk_relevance) for x in (f"{c:.3f}", kinds["chunk"][i]["content"])]
        for i, c in zip(r.faq_ids, r.faq_relevance):
            parts += [f"{c:.3f}", kinds["faq"][i]["content"], kinds["faq"][i]["answer"] or ""]
        for part in [*parts, kinds["question"][r.question_id]["content"]]:
            at = r.prompt.index(part, at) + len(part)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_index_finds_nine_of_ten(spark, data_root, folder):
    kinds, vectors = texts_of(f"{data_root}/{folder}")
    found = {}
    for r in catalogue.chunk_index_search(spark, f"{data_root}/{folder}").collect():
        assert r.similarity == pytest.approx(float(vectors[r.question_id] @ vectors[r.chunk_id]), abs=1e-6)
        found.setdefault(r.question_id, []).append((r.rank, -r.similarity, r.chunk_id))
    recall = []
    for question in set(kinds["question"]) & set(vectors):
        held, want = sorted(found[question]), best(question, kinds["chunk"], vectors, 5)
        assert [h[0] for h in held] == list(range(1, len(want) + 1)) and held == sorted(held, key=lambda h: h[1:])
        recall.append(len({h[2] for h in held} & {t for _, t in want}) / len(want))
    assert np.mean(recall) >= 0.9


def test_index_takes_new_vectors_and_splits_large_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_index, "GROUP_VECTORS", 20)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)))]
    vectors = spark.createDataFrame(rows, "id long, embedding array<float>")
    vector_index.create(vectors.where("id < 100"), f"{tmp_path}/index", 3)
    vector_index.add(vectors.where("id >= 100"), f"{tmp_path}/index")
    asked = vectors.where("id % 30 = 0").withColumnRenamed("id", "query_id")
    got = {(r.query_id, r.rank): r.id for r in vector_index.search(asked, f"{tmp_path}/index", 4, 3).collect()}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    # With every list probed the search is exact.
    assert got == {(q, rank): int(i) for q in range(0, 300, 30)
                   for rank, i in enumerate(np.argsort(-(unit @ unit[q]))[:4], 1)}


def test_index_of_no_vectors(spark, tmp_path):
    none = spark.createDataFrame([], "id long, embedding array<float>")
    vector_index.create(none, f"{tmp_path}/index", 3)
    asked = spark.createDataFrame([(1, [1.0])], "query_id long, embedding array<float>")
    assert vector_index.search(asked, f"{tmp_path}/index", 4, 3).collect() == []


def test_index_search_keeps_few_scores_in_memory():
    rng = np.random.default_rng(3)
    vectors = pd.DataFrame({"id": np.arange(3000), "embedding": list(rng.normal(size=(3000, 4)))})
    queries = pd.DataFrame({"query_id": np.arange(3000), "embedding": list(rng.normal(size=(3000, 4)))})
    tracemalloc.start()
    found = vector_index._compare(queries, vectors, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000 * 8 / 2
    a, b = (np.array(list(t["embedding"])) for t in (queries, vectors))
    scores = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
    assert found["id"].tolist() == np.argsort(-scores, axis=1)[:, :2].ravel().tolist()
    assert np.allclose(found["similarity"], -np.sort(-scores, axis=1)[:, :2].ravel())


def test_index_search_in_groups_of_queries(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(90, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, embedding array<float>")
    vector_index.create(vectors, f"{tmp_path}/index", 3)
    asked = vectors.withColumnRenamed("id", "query_id")
    want = sorted(r[:3] for r in vector_index.search(asked, f"{tmp_path}/index", 3, 2).collect())
    monkeypatch.setattr(vector_index, "GROUP_QUERIES", 20)
    assert sorted(r[:3] for r in vector_index.search(asked, f"{tmp_path}/index", 3, 2).collect()) == want
    assert len(want) == 270
