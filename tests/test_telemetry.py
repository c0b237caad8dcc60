import pytest
from pyspark.sql import functions as F

from opsdeck.plans import statements


def test_wait_profile_percentages(spark):
    from opsdeck.functions.common import pct
    df = spark.createDataFrame([(3893651,), (706051,), (571,), (136,), (23,)], "n long")
    total = sum(r.n for r in df.collect())
    got = [r.p for r in df.select(pct("n", F.lit(total), 2).alias("p")).collect()]
    assert got == [84.64, 15.35, 0.01, 0.0, 0.0]


def test_normalise_statement():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("SELECT * FROM t1 WHERE a = 42 AND b = 'x''y' AND c = 1.5  ",)],
                               "q string")
    out = df.select(statements.normalise_statement("q").alias("s")).first().s
    assert out == "SELECT * FROM t1 WHERE a = ? AND b = ?? AND c = ?"


def _brute_chains(edges, max_depth=5):
    """Depth-first expansion of blocking chains, for comparison."""
    out = set()
    by_from = {}
    for key, b, w in edges:
        by_from.setdefault((key, b), set()).add(w)
    roots = {(key, b) for key, b, _ in edges}
    for key, root in roots:
        stack = [[root, w] for w in by_from.get((key, root), ())]
        while stack:
            path = stack.pop()
            nexts = by_from.get((key, path[-1]), set())
            cycle = any(n in path for n in nexts)
            out.add((key, tuple(path), cycle))
            if len(path) - 1 < max_depth:
                stack.extend(path + [n] for n in nexts if n not in path)
    return out


def test_statement_summary_pools_stddev(spark, sf_mid):
    rows = statements.statement_summary(spark, sf_mid).collect()
    assert rows and all(r.stddev_ms >= 0 for r in rows)
    assert all(list(r.queryids) == sorted(r.queryids) for r in rows)
