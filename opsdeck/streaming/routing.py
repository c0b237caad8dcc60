"""Streaming form of alert routing.

Alert changes arrive as events: one when an alert fires, one when it resolves.  The state of each rule and server
holds its open stretches of firing alerts and wakes up by event-time timers, so that waits, group intervals and
repetitions are met without new events.  An event waits in the state until the watermark passes it; the
notifications are those of the batch form, whatever the order of arrival within the watermark's delay.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsdeck.plans import alert_rules
from opsdeck.plans.alerting import FOREVER, GROUP, NOTICE_SCHEMA, Routing, Stretch, notice_rows, notify
from opsdeck.session import new_output_dir
from opsdeck.sources.tables import read_table

EVENTS = ("rule string, severity string, instance string, subject string, fired_at timestamp, "
          "resolved_at timestamp, at timestamp")
NOTICES = ("group_key string, rule string, severity string, instance string, kind string, notify_at timestamp, "
           "alerts long, subjects array<string>, resolved_subjects array<string>")
# Events may arrive this much later than newer ones.
DELAY_S = 600


def alert_events(alerts: DataFrame, after: Column, until: Column, delay_s: int = DELAY_S) -> DataFrame:
    """Changes of ``alerts`` later than ``after`` and up to ``until``, and a row without an alert that tells the
    stream that nothing up to ``until`` is missing.  Without it time would stand still while no alert changes."""
    alerts = alerts.select(*GROUP, "subject", "fired_at", "resolved_at")
    changes = alerts.withColumn("resolved_at", F.lit(None).cast("timestamp")).withColumn("at", F.col("fired_at")) \
        .unionByName(alerts.where("resolved_at IS NOT NULL").withColumn("at", F.col("resolved_at"))) \
        .where((F.col("at") > after) & (F.col("at") <= until))
    complete = alerts.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in (*GROUP, "subject")],
        *[F.lit(None).cast("timestamp").alias(c) for c in ("fired_at", "resolved_at")],
        (until + F.expr(f"INTERVAL {delay_s} SECONDS")).alias("at"))
    return changes.unionByName(complete)


class RuleState:
    """Open stretches of one rule and server by severity, its critical alerts, and events not yet due."""

    def __init__(self, text: str | None, routing: Routing):
        kept = json.loads(text) if text else {"events": [], "stretches": [], "critical": []}
        self.routing = routing
        self.events = kept["events"]
        self.critical = kept["critical"]
        self.stretches = [(severity, end, Stretch(**stretch)) for severity, end, stretch in kept["stretches"]]

    def to_json(self) -> str:
        return json.dumps({"events": self.events, "critical": self.critical,
                           "stretches": [(severity, end, asdict(s)) for severity, end, s in self.stretches]})

    def take_events(self, until: int) -> None:
        """Apply the events up to ``until`` in order of time."""
        due = sorted((e for e in self.events if e[0] <= until), key=lambda e: (e[0], e[4] is None))
        self.events = [e for e in self.events if e[0] > until]
        for _, severity, subject, fired, resolved in due:
            if resolved is None:
                self.fire(severity, subject, fired)
            else:
                self.resolve(severity, subject, fired, resolved)

    def fire(self, severity: str, subject: str, fired: int) -> None:
        wait, gap, _ = self.routing.micros(severity)
        alert = [subject, fired, FOREVER]
        if severity == "critical":
            self.critical.append(alert)
        for i, (of, end, stretch) in enumerate(self.stretches):
            if of == severity and fired <= end + gap:
                if alert not in stretch.alerts:
                    stretch.alerts.append(alert)
                self.stretches[i] = (of, FOREVER, stretch)
                return
        self.stretches.append((severity, FOREVER, Stretch([alert], fired + wait)))

    def resolve(self, severity: str, subject: str, fired: int, resolved: int) -> None:
        for i, (of, _, stretch) in enumerate(self.stretches):
            if of == severity and [subject, fired, FOREVER] in stretch.alerts:
                stretch.alerts[stretch.alerts.index([subject, fired, FOREVER])] = [subject, fired, resolved]
                # Events come in order of time, so the last to resolve ends latest.
                still = any(a[2] == FOREVER for a in stretch.alerts)
                self.stretches[i] = (of, FOREVER if still else resolved, stretch)
        self.critical = [[s, f, resolved if severity == "critical" and (s, f) == (subject, fired) else r]
                         for s, f, r in self.critical]

    def notices(self, until: int) -> Iterator[tuple]:
        """Notifications up to ``until``; forgets what no later one can depend on."""
        silences = [(fired, resolved) for _, fired, resolved in self.critical]
        kept = []
        for severity, end, stretch in self.stretches:
            wait, gap, repeat = self.routing.micros(severity)
            for at, firing, ended in notify(stretch, silences if severity == "warning" else [], wait, gap, repeat, until):
                yield severity, at, firing, ended
            stretch.alerts = [a for a in stretch.alerts if a[2] > stretch.now]
            if stretch.alerts or stretch.told or stretch.now > until or end + gap > until:
                kept.append((severity, end, stretch))
        self.stretches = kept
        self.critical = [a for a in self.critical if a[2] > until]

    def next_time(self, until: int) -> int | None:
        """The first instant after ``until`` at which something is to be done, if any."""
        times = [e[0] for e in self.events]
        times += [s.now if s.now > until else end + self.routing.micros(severity)[1]
                  for severity, end, s in self.stretches]
        times += [a[2] for a in self.critical if a[2] != FOREVER]
        return min(times, default=None)


def notification_stream(events: DataFrame, routing: Routing = Routing(), delay_s: int = DELAY_S) -> DataFrame:
    """Notifications for a stream of ``EVENTS``, one row each, as ``route_alerts`` gives them."""
    micros = [F.unix_micros(c).alias(c) for c in ("fired_at", "resolved_at")]
    rows = events.withWatermark("at", f"{delay_s} seconds").select(
        *GROUP, F.coalesce("subject", F.lit("")).alias("subject"), *micros, "at",
        F.unix_micros("at").alias("at_micros"))

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        until = max(state.getCurrentWatermarkMs(), 0) * 1000
        memory = RuleState(state.get[0] if state.exists else None, routing)
        if not state.hasTimedOut:
            for frame in frames:
                alerts = frame[frame["fired_at"].notna()]
                memory.events += [
                    [int(at), severity, subject, int(fired), None if pd.isna(resolved) else int(resolved)]
                    for at, severity, subject, fired, resolved in zip(
                        alerts["at_micros"], alerts["severity"], alerts["subject"], alerts["fired_at"],
                        alerts["resolved_at"])]
        memory.take_events(until)
        found = pd.DataFrame(memory.notices(until), columns=["severity", "at", "firing", "ended"])
        due = memory.next_time(until)
        if due is None:
            if state.exists:
                state.remove()
        else:
            state.update((memory.to_json(),))
            # A timer goes off once the watermark has passed it, so it is set just before the instant.
            state.setTimeoutTimestamp(max(-(-due // 1000) - 1, until // 1000, 1))
        if len(found):
            yield found.assign(rule=key[0], instance=key[1])[["rule", "severity", "instance", "at", "firing", "ended"]]

    return notice_rows(rows.groupBy("rule", "instance").applyInPandasWithState(
        step, NOTICE_SCHEMA, "memory string", "append", GroupStateTimeout.EventTimeTimeout))


def notifications_into(spark: SparkSession, events_dir: str, out: str, routing: Routing = Routing()) -> None:
    """Route the events that ``events_dir`` holds now and has not held before; append to ``out/notices``."""
    events = spark.readStream.schema(EVENTS).parquet(events_dir)
    query = notification_stream(events, routing).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start(f"{out}/notices")
    query.awaitTermination()


def notifications_table(spark: SparkSession, out: str) -> DataFrame:
    """All notifications sent so far."""
    return spark.read.schema(NOTICES).parquet(f"{out}/notices")


def alert_routing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Notifications produced by the stream of changes of all metric alerts."""
    out = new_output_dir(spark, "alert_routing_stream")
    samples = read_table(spark, base, "metric_samples")
    end = alert_rules.alert_end(samples)
    alert_events(alert_rules.all_alerts(samples), F.timestamp_micros(F.lit(0)), end) \
        .write.parquet(f"{out}/events")
    notifications_into(spark, f"{out}/events", out)
    return notifications_table(spark, out)
