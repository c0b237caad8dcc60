import pandas as pd
import pytest

from opsdeck.plans import statements


def test_statement_trends_add_up(spark, sf_mid):
    from pyspark.sql import functions as F
    trends = statements.statement_trends(spark, sf_mid)
    deltas = statements.statement_deltas(spark, sf_mid)
    stats = spark.read.parquet(f"{sf_mid}/statement_stats.parquet")
    monitor = stats.where(F.lower("query").contains("pg_stat_statements")) \
        .select("instance", "captured_at", "queryid", "dbname", "username").distinct()
    kept = deltas.join(monitor, ["instance", "captured_at", "queryid", "dbname", "username"],
                       "left_anti")
    want = kept.groupBy("instance", "captured_at").agg(F.sum("calls_delta").alias("c"))
    got = trends.groupBy("instance", "captured_at").agg(F.sum("calls").alias("c"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_statement_deltas(spark, sf_mid):
    rows = statements.statement_deltas(spark, sf_mid).collect()
    assert rows
    for r in rows:
        if r.previous_at is not None and not r.reset:
            assert r.calls_delta >= 0
        if r.reset:
            assert r.previous_at is not None
    firsts = [r for r in rows if r.previous_at is None]
    assert firsts and all(r.calls_delta is not None for r in firsts)
