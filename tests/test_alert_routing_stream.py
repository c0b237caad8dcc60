"""The streaming form of alert routing sends the notifications of the batch form."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from opsdeck.plans import alerting
from opsdeck.streaming import routing

T0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
ALERTS = ("rule string, severity string, instance string, subject string, fired_at timestamp, "
          "resolved_at timestamp")


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def made_up_alerts(seed: int):
    """Alerts made up for the test: short, long, open and repeated ones, warnings under critical alerts."""
    pick = random.Random(seed)
    rows = []
    for rule, instance in (("lag", "db1"), ("lag", "db2"), ("slots", "db1"), ("quiet", None)):
        for severity in ("critical", "warning", "info"):
            for subject in (None, "a", "b"):
                t = pick.randrange(0, 300)
                while t < 1200 and pick.random() < 0.8:
                    end = t + pick.choice([0.25, 1, 4, 30, 300])
                    rows.append((rule, severity, instance, subject, at(t), at(end) if end < 1440 else None))
                    t = end + pick.choice([1, 3, 5, 6, 90, 400])
    return rows


def rows_of(df):
    return sorted((str(r) for r in df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_in_parts_equals_batch(spark, tmp_path, seed):
    alerts = spark.createDataFrame(made_up_alerts(seed), ALERTS)
    instant = lambda minutes: F.lit(at(minutes)).cast("timestamp")
    before = -1
    for i, until in enumerate((400, 401, 900, 1440)):
        routing.alert_events(alerts, instant(before), instant(until)).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "events"))
        routing.notifications_into(spark, str(tmp_path / "events"), str(tmp_path))
        got = rows_of(routing.notifications_table(spark, str(tmp_path)))
        if i in (0, 3):  # alerts known at that time: later ones have not fired, later ends are open
            known = alerts.where(F.col("fired_at") <= instant(until)).withColumn(
                "resolved_at", F.when(F.col("resolved_at") <= instant(until), F.col("resolved_at")))
            want = rows_of(alerting.route_alerts(known, instant(until)))
            assert want and got == want
        before = until


def test_query_equals_batch_form(spark, sf_small):
    got = rows_of(routing.alert_routing_stream(spark, sf_small))
    assert got == rows_of(alerting.alert_routing(spark, sf_small))
