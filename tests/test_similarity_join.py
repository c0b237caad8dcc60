import numpy as np
import pytest

from opsdeck.operators.similarity_join import close_pairs


def brute_force(ids, vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(unit @ unit.T >= least, 1))
    return sorted((min(a, b), max(a, b)) for a, b in zip(ids[i], ids[j]))


@pytest.mark.parametrize("least", [0.95, 0.6])
def test_finds_exactly_the_pairs_of_brute_force(spark, least):
    """Vectors made up for the test: clusters of all widths, noise, and a third of all rows nearly equal."""
    random = np.random.default_rng(3)
    middles = random.normal(size=(12, 16))
    vectors = middles[random.integers(0, 12, 500)] + random.normal(size=(500, 16)) * random.uniform(0.05, 0.8, (500, 1))
    vectors[:160] = vectors[0] + random.normal(size=(160, 16)) * 0.2
    vectors[160:170] = vectors[160]
    ids = random.permutation(500) * 7
    rows = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)],
                                 "id long, vector array<double>").repartition(5)
    want = brute_force(ids, vectors, least)
    for cell_vectors in (20, 1000):
        got = close_pairs(rows, least, cell_vectors=cell_vectors).collect()
        assert len(want) > 500 and sorted((r.id_a, r.id_b) for r in got) == want


def test_small_tables(spark):
    schema = "id long, vector array<float>"
    assert close_pairs(spark.createDataFrame([], schema), 0.9).collect() == []
    assert close_pairs(spark.createDataFrame([(1, [1.0, 0.0])], schema), 0.9).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], schema)
    assert close_pairs(same, 1 - 1e-9, cell_vectors=1).count() == 6
