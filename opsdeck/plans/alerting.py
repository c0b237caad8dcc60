"""Alert routing: turn firing alerts into notifications.

Alerts of one rule and server form a group.  Its first notification goes out ``group_wait_s`` after the
first alert fires.  From then on the group is looked at every ``group_interval_s``: alerts that joined or
ended since the last notification are announced, and a group that only keeps firing is repeated after the
interval of its severity.  A critical alert silences warnings of the same rule and server while it fires.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsdeck.plans import alert_rules
from opsdeck.sources.tables import read_table


@dataclass(frozen=True)
class Routing:
    """Waits in seconds, by severity where they differ."""
    group_wait_s: int = 30
    group_interval_s: int = 300
    repeat_s: dict = field(default_factory=lambda: {"critical": 3600, "warning": 4 * 3600})
    default_repeat_s: int = 12 * 3600

    def micros(self, severity: str) -> tuple[int, int, int]:
        """Group wait, group interval and repetition of a severity in microseconds."""
        repeat = self.repeat_s.get(severity, self.default_repeat_s)
        return self.group_wait_s * SECOND, self.group_interval_s * SECOND, repeat * SECOND


GROUP = ["rule", "severity", "instance"]
FOREVER = 1 << 62
SECOND = 1_000_000


def incidents(alerts: DataFrame, gap_s: int) -> DataFrame:
    """Number the stretches (``incident``) in which a group has firing alerts, without breaks longer than ``gap_s``.
    No notification depends on an earlier stretch."""
    by_start = Window.partitionBy(*GROUP).orderBy("fired")
    before = F.max("resolved").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = (before.isNull() | (F.col("fired") > before + gap_s * SECOND)).cast("int")
    return alerts.withColumn("starts", starts).withColumn("incident", F.sum("starts").over(by_start)).drop("starts")


@dataclass
class Stretch:
    """What is known of one stretch: its alerts (subject, fired, resolved), the time of the next look, and the
    time and firing subjects of the last notification."""
    alerts: list
    now: int
    last: int = 0
    told: list = field(default_factory=list)


Notice = tuple[int, list[str], list[str]]


def notify(stretch: Stretch, silences: list[tuple[int, int]], wait: int, interval: int, repeat: int,
           until: int) -> list[Notice]:
    """Look at a stretch up to the instant ``until``: time, firing and ended subjects of each notification.

    ``silences`` are the times during which nothing is sent.  The stretch is looked at only when something can
    have changed, and is left ready for the first look after ``until``.
    """
    sent: list[Notice] = []
    alerts, now, last, told = stretch.alerts, stretch.now, stretch.last, set(stretch.told)
    changes = sorted({t for a in alerts for t in a[1:]} | {t for s in silences for t in s} | {until + 1})
    while now <= until:
        firing = {subject for subject, fired, resolved in alerts if fired <= now < resolved}
        silent = any(low <= now < high for low, high in silences)
        ended = told - firing
        if not silent and (firing - told or ended or (firing and now - last >= repeat)):
            sent.append((now, sorted(firing), sorted(ended)))
            told, last = firing, now
        if firing:
            # The next look after a change or when the repetition is due.
            due = min(changes[bisect_right(changes, now)], max(last + repeat, now + 1))
            now += -(-(due - now) // interval) * interval
        elif told:
            now += interval
        else:
            later = [fired for _, fired, _ in alerts if fired > now]
            if not later:
                break
            now = min(later) + wait
    stretch.now, stretch.last, stretch.told = now, last, sorted(told)
    return sent


NOTICE_SCHEMA = "rule string, severity string, instance string, at long, firing array<string>, ended array<string>"


def notice_rows(sent: DataFrame) -> DataFrame:
    """Rows of ``NOTICE_SCHEMA`` in the form in which notifications are kept."""
    return sent.select(
        F.concat_ws("|", "rule", "instance").alias("group_key"), *GROUP,
        F.when(F.size("firing") > 0, "firing").otherwise("resolved").alias("kind"), F.timestamp_micros("at").alias("notify_at"),
        (F.size("firing") + F.size("ended")).cast("long").alias("alerts"), F.col("firing").alias("subjects"),
        F.col("ended").alias("resolved_subjects"))


def route_alerts(alerts: DataFrame, end: Column, routing: Routing = Routing()) -> DataFrame:
    """Notifications for alerts (rule, severity, instance, subject, fired_at, resolved_at) up to the instant ``end``:
    one row each, with the subjects that fire and those that ended since the notification before."""
    def micros(column: str) -> Column:
        return F.coalesce(F.unix_micros(column), F.lit(FOREVER))

    rows = alerts.select(*GROUP, F.coalesce("subject", F.lit("")).alias("subject"), micros("fired_at").alias("fired"),
                         micros("resolved_at").alias("resolved"), F.unix_micros(end).alias("end"))
    critical = rows.where("severity = 'critical'").groupBy("rule", "instance") \
        .agg(F.array_sort(F.collect_set(F.struct("fired", "resolved"))).alias("silences")) \
        .select(F.col("rule").alias("_rule"), F.col("instance").alias("_instance"), "silences")
    silenced = incidents(rows, routing.group_interval_s).join(
        critical, (F.col("severity") == "warning") & (F.col("rule") == F.col("_rule"))
        & F.col("instance").eqNullSafe(F.col("_instance")), "left").drop("_rule", "_instance")

    def notices(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        silences = [] if first["silences"] is None else [(s["fired"], s["resolved"]) for s in first["silences"]]
        stretch = Stretch(list(zip(group["subject"], group["fired"], group["resolved"])),
                          min(group["fired"]) + routing.group_wait_s * SECOND)
        sent = notify(stretch, silences, *routing.micros(first["severity"]), first["end"])
        found = pd.DataFrame(sent, columns=["at", "firing", "ended"])
        return found.assign(**{c: first[c] for c in GROUP})[[*GROUP, "at", "firing", "ended"]]

    return notice_rows(silenced.groupBy(*GROUP, "incident").applyInPandas(notices, NOTICE_SCHEMA))


def alert_routing(spark: SparkSession, base: str) -> DataFrame:
    """Notifications for all metric alert rules, evaluated over the scraped samples."""
    samples = read_table(spark, base, "metric_samples")
    return route_alerts(alert_rules.all_alerts(samples), alert_rules.alert_end(samples))
