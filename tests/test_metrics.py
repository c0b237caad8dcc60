import datetime as dt

import numpy as np
import pandas as pd
import pytest


def _samples(base):
    df = pd.read_parquet(f"{base}/metric_samples.parquet")
    df["ts"] = pd.to_datetime(df["ts"], utc=True)
    return df


def _value_at(s: pd.DataFrame, t, lookback=pd.Timedelta(minutes=5), inclusive=True):
    lo = (s["ts"] >= t - lookback) if inclusive else (s["ts"] > t - lookback)
    w = s[lo & (s["ts"] <= t)]
    if w.empty:
        return None
    return w.sort_values(["ts", "value"]).iloc[-1]["value"]


T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MINUTE, WAIT = dt.timedelta(minutes=1), dt.timedelta(seconds=30)


def routed(spark, rows, minutes):
    """Notifications of made-up alerts: rule, severity, instance, subject, and the minutes they fire and resolve."""
    from opsdeck.plans import alerting
    at = lambda m: None if m is None else T0 + m * MINUTE
    alerts = spark.createDataFrame(
        [(*r[:4], at(r[4]), at(r[5])) for r in rows],
        "rule string, severity string, instance string, subject string, fired_at timestamp, resolved_at timestamp")
    out = alerting.route_alerts(alerts, F_lit(pd.Timestamp(at(minutes)))).collect()
    return sorted(((r.notify_at.replace(tzinfo=dt.timezone.utc) - T0 - WAIT) / MINUTE, r.rule, r.severity, r.instance,
                   r.kind, r.subjects, r.resolved_subjects) for r in out)


def test_alerts_repeat_by_severity(spark):
    rows = [("down", "critical", "db1", None, 0, 120), ("slow", "warning", "db1", None, 0, 180),
            ("slow", "warning", "db2", None, 0, None), ("short", "warning", "db2", None, 0, 0.4)]
    assert routed(spark, rows, 600) == sorted(
        [(m, "down", "critical", "db1", "firing", [""], []) for m in (0, 60)]
        + [(120, "down", "critical", "db1", "resolved", [], [""])]
        + [(0, "slow", "warning", "db1", "firing", [""], []), (180, "slow", "warning", "db1", "resolved", [], [""])]
        + [(m, "slow", "warning", "db2", "firing", [""], []) for m in (0, 240, 480)])


def test_changes_of_a_group_are_announced_at_its_next_look(spark):
    rows = [("slot", "warning", "db1", "a", 0, 200), ("slot", "warning", "db1", "b", 11, 300),
            ("slot", "warning", "db1", "a", 400, 401)]
    found = [(m, kind, now, ended) for m, _, _, _, kind, now, ended in routed(spark, rows, 600)]
    assert found == [(0, "firing", ["a"], []), (15, "firing", ["a", "b"], []), (200, "firing", ["b"], ["a"]),
                     (300, "resolved", [], ["b"]), (400, "firing", ["a"], []), (405, "resolved", [], ["a"])]


def test_a_critical_alert_silences_warnings_of_its_rule_only(spark):
    rows = [("lag", "critical", "db1", None, 0, 60), ("lag", "warning", "db1", None, 0, 100),
            ("lag", "warning", "db2", None, 0, None), ("other", "warning", "db1", None, 0, None)]
    warnings = [r[:4] + r[4:5] for r in routed(spark, rows, 120) if r[2] == "warning"]
    assert warnings == [(0, "lag", "warning", "db2", "firing"), (0, "other", "warning", "db1", "firing"),
                        (60, "lag", "warning", "db1", "firing"), (100, "lag", "warning", "db1", "resolved")]


def F_lit(ts):
    from pyspark.sql import functions as F
    return F.lit(ts.to_pydatetime()).cast("timestamp")


def test_alert_routing_runs(spark, sf_small):
    from opsdeck.plans import alerting
    rows = alerting.alert_routing(spark, sf_small).collect()
    assert all(r.kind in ("firing", "resolved") for r in rows)
