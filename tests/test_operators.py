"""Small made-up inputs for the generic operators."""

import datetime as dt

from opsdeck.operators.graph import hierarchy
from opsdeck.operators.logs import select_logs, to_metrics
from opsdeck.plans.migration import reconcile


def test_hierarchy_paths(spark):
    # Role memberships made up for the test, with a cycle between c and d.
    edges = spark.createDataFrame([("admin", "a"), ("admin", "b"), ("a", "c"), ("c", "d"),
                                   ("d", "c"), ("reader", "b")], "parent string, child string")
    nodes = spark.createDataFrame([(n,) for n in ["admin", "a", "b", "c", "d", "reader"]],
                                  "node string")
    rows = {tuple(r.path): (r.parent, r.level) for r in hierarchy(nodes, edges).collect()}
    assert rows[("admin",)] == (None, 0) and rows[("reader",)] == (None, 0)
    assert rows[("admin", "a", "c", "d")] == ("c", 3)
    assert ("reader", "b") in rows and ("admin", "b") in rows
    assert all(len(set(p)) == len(p) for p in rows)


def test_select_logs_and_template(spark):
    # Log lines made up for the test.
    logs = spark.createDataFrame([("postgres", "primary", "ERROR: deadlock detected"),
                                  ("postgres", "replica", "LOG: checkpoint"),
                                  ("backup", "primary", "ERROR: disk full")],
                                 "job string, node string, message string")
    out = select_logs(logs, {"job": "postgres", "node": ("=~", "prim.*")}, contains=["ERROR"],
                      template="{node}: {message}").collect()
    assert [r.line for r in out] == ["primary: ERROR: deadlock detected"]
    assert select_logs(logs, {"node": ("=~", "prim")}).count() == 0


def test_to_metrics(spark):
    df = spark.createDataFrame([("db1", "shop", 5, 100)], "instance string, datname string, "
                                                          "active int, commits long")
    rows = {r.metric: r for r in to_metrics(df, ["instance", "datname"],
                                            {"active": "gauge", "commits": "counter"},
                                            prefix="pg_").collect()}
    assert rows["pg_active"].value == 5.0 and rows["pg_commits"].kind == "counter"
    assert rows["pg_active"].labels == {"instance": "db1", "datname": "shop"}


def test_reconcile(spark):
    t = dt.datetime(2025, 1, 1)
    src = spark.createDataFrame([(1, 10.0, t), (2, 5.5, t + dt.timedelta(days=1))],
                                "id int, amount double, at timestamp")
    dst = spark.createDataFrame([(1, 10.0, t)], "id int, amount double, at timestamp")
    checks = {r.check: r for r in reconcile(src, dst, sums=["amount"], times=["at"],
                                            recent_col="at").collect()}
    assert not checks["rows"].match and checks["type_amount"].match
    assert checks["rows_not_copied"].source == "1"
