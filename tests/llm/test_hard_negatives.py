import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsdeck.llm import hard_negatives as hn


@pytest.mark.parametrize("width, size", [(1, 3), (64, 300), (3000, 5), (7, 10 ** 7)])
def test_scores_are_exact(width, size):
    rnd = np.random.default_rng(width)
    a, b = rnd.integers(-size, size + 1, (20, width)), rnd.integers(-size, size + 1, (30, width))
    primes = hn.primes_for(width, width * size * size)
    got = hn.Residues.of(a, primes).scores(hn.Residues.of(b, primes))
    assert got.tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def plain(rows, is_anchor):
    """All results by comparing every anchor with every row."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    out = []
    for i, label, v in kept:
        if not is_anchor(i):
            continue
        scores = sorted((-score(v, w), j, other) for j, other, w in kept)
        for s, j, _ in [t for t in scores if t[2] == label and t[1] != i][:5]:
            inside = [t for t in scores if t[2] != label and 80 * -s <= 100 * -t[0] <= 100 * -s][:5]
            out += [(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_values", [hn.BLOCK_VALUES, 60])
def test_all_negatives_are_found(spark, block_values):
    # Made-up vectors with many ties, copies, and rows that take no part.
    rnd = random.Random(2)
    rows = [(i, rnd.randrange(3), [rnd.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(rnd.choice([4, 4, 3, 0]))])
            for i in range(300)]
    rows += [(300 + i, 1, [1.0, 1.0, 0.5, 1.0]) for i in range(200)]
    rows += [(1000, None, [1.0]), (1010, 1, None), (1020, 1, [None, 1.0]), (1030, 1, [math.nan]), (1040, 1, [math.inf])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5)
    got = hn.mine(vectors, vectors.where("vec_id % 10 = 0"), block_values=block_values)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_empty_tables_repeated_anchors_and_text_labels(spark):
    schema = "vec_id long, label string, embedding array<double>"
    empty = spark.createDataFrame([], schema)
    assert hn.mine(empty, empty).collect() == []
    rows = [(1, "a", [1.0]), (1, "a", [1.0]), (2, "a", [1.0]), (3, "b", [0.9]), (None, "b", [0.9])]
    vectors = spark.createDataFrame(rows, schema).withColumn("id", F.lit("clash"))
    got = hn.mine(vectors, vectors.where("vec_id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 256 * 230)]
    with pytest.raises(ValueError):
        hn.mine(spark.createDataFrame([(1, "a", [1e30])], schema), vectors)
