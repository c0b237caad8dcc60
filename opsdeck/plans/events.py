"""Application event reports: summaries, error rates, backlog, buckets and the
event-to-log latency comparison.

Events are redelivered as identical copies; every report keeps one row per
``event_id``.  Severity labels arrive with mixed case and spacing and are
cleaned before grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsdeck.functions.common import (clean_lower, decimal_pct, floor_to,
                                      round_half_up, trunc_seconds)
from opsdeck.functions.jsonfields import field_number
from opsdeck.operators.ranking import top_k
from opsdeck.sources.tables import read_distinct, read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 12, 31, tzinfo=UTC)
ERROR_SEVERITIES = ("error", "critical")
# Largest number of distinct origin tokens shipped to every task for the
# substring join; beyond it the join goes through a trigram equi-join.
MAX_BROADCAST_TOKENS = 50_000


def _events(spark, base, where=None):
    return read_distinct(spark, base, "app_events", where) \
        .withColumn("severity", clean_lower("severity"))


def _ts(value):
    return F.lit(value).cast("timestamp")


def event_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per event type, severity and origin: total, unprocessed, mean payload
    latency and time of the last event."""
    latency = field_number("payload", "latency_ms", "decimal(30,6)")
    return _events(spark, base).withColumn("latency", latency) \
        .groupBy("event_type", "severity", "origin") \
        .agg(F.count(F.lit(1)).alias("total"),
             F.count_if(~F.col("processed")).alias("pending"),
             round_half_up(F.avg("latency"), 2).cast("decimal(16,2)").alias("avg_latency_ms"),
             F.max("created_at").alias("last_event"))


EVENT_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN
             CAST(TRY_CAST(json_extract_string(payload, '$.latency_ms') AS DECIMAL(30,6)) * 1000000 AS HUGEINT) END AS millionths
           FROM app_events)
SELECT event_type, lower(trim(severity)) AS severity, origin, count(*) AS total,
       count(*) FILTER (WHERE NOT processed) AS pending,
       -- The mean in hundredths, rounded half up in whole numbers.
       CAST(CAST((2 * sum(millionths) + 10000 * count(millionths)) // (20000 * count(millionths)) AS DECIMAL(16,0)) * 0.01
            AS DECIMAL(16,2)) AS avg_latency_ms,
       max(created_at) AS last_event
FROM e GROUP BY 1, 2, 3
"""


def error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of error and critical events per origin, with the last error."""
    is_error = F.col("severity").isin(*ERROR_SEVERITIES)
    per_origin = _events(spark, base).groupBy("origin").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_error).alias("total_errors"),
        F.max(F.when(is_error, F.col("created_at"))).alias("last_error"))
    return per_origin.select(
        "origin", "total_events", "total_errors",
        decimal_pct("total_errors", "total_events", 2, 5).alias("pct_error"),
        "last_error")


ERROR_RATE_SQL = """
SELECT origin, count(*) AS total_events,
       count(*) FILTER (WHERE lower(trim(severity)) IN ('error', 'critical')) AS total_errors,
       CAST(round(100.0 * count(*) FILTER (WHERE lower(trim(severity)) IN ('error', 'critical'))
                  / count(*), 2) AS DECIMAL(5,2)) AS pct_error,
       max(created_at) FILTER (WHERE lower(trim(severity)) IN ('error', 'critical')) AS last_error
FROM (SELECT DISTINCT * FROM app_events) GROUP BY 1
"""


def error_rate_last_hour(spark: SparkSession, base: str) -> DataFrame:
    """Error share per origin over the hour ending at the newest event.

    The newest instant is a scalar subquery, so the hour filter is one plan
    and nothing is collected to the driver."""
    as_of = read_table(spark, base, "app_events").select(F.max("created_at")).scalar()
    recent = _events(spark, base, (F.col("created_at") > as_of - F.expr("INTERVAL 1 HOUR"))
                     & (F.col("created_at") <= as_of))
    is_error = F.col("severity").isin(*ERROR_SEVERITIES)
    return recent.groupBy("origin").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_error).alias("total_errors")) \
        .withColumn("pct_error", decimal_pct("total_errors", "total_events", 1, 4))


ERROR_RATE_LAST_HOUR_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events),
m AS (SELECT max(created_at) AS as_of FROM app_events)
SELECT origin, count(*) AS total_events,
       count(*) FILTER (WHERE lower(trim(severity)) IN ('error', 'critical')) AS total_errors,
       CAST(round(100.0 * count(*) FILTER (WHERE lower(trim(severity)) IN ('error', 'critical'))
                  / count(*), 1) AS DECIMAL(4,1)) AS pct_error
FROM e, m WHERE created_at > as_of - INTERVAL 1 HOUR AND created_at <= as_of
GROUP BY 1
"""


def event_backlog(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unprocessed events per origin with the oldest one and its age."""
    pending = _events(spark, base, ~F.col("processed")) \
        .groupBy("origin").agg(F.count(F.lit(1)).alias("pending"),
                               F.min("created_at").alias("_oldest"))
    age = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("_oldest"))
                  / F.lit(60_000_000)).cast("long")
    return pending.select("origin", "pending", trunc_seconds("_oldest").alias("oldest"),
                          age.alias("age_minutes"))


EVENT_BACKLOG_SQL = """
SELECT origin, count(*) AS pending, date_trunc('second', min(created_at)) AS oldest,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-12-31 00:00:00+00') - epoch_us(min(created_at)))
                  / 60000000.0) AS BIGINT) AS age_minutes
FROM (SELECT DISTINCT * FROM app_events) WHERE NOT processed GROUP BY 1
"""


def event_buckets(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF,
                  hours: int = 2, width_minutes: int = 10) -> DataFrame:
    """Event counts per fixed-width bucket and severity over a trailing range."""
    start = as_of - dt.timedelta(hours=hours)
    recent = _events(spark, base,
                     (F.col("created_at") > _ts(start)) & (F.col("created_at") <= _ts(as_of)))
    return recent.groupBy(floor_to("created_at", width_minutes * 60).alias("bucket"),
                          "severity") \
        .agg(F.count(F.lit(1)).alias("events"))


EVENT_BUCKETS_SQL = """
SELECT to_timestamp(floor(epoch(created_at) / 600) * 600) AS bucket,
       lower(trim(severity)) AS severity, count(*) AS events
FROM (SELECT DISTINCT * FROM app_events)
WHERE created_at > TIMESTAMPTZ '2025-12-30 22:00:00+00' AND created_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
GROUP BY 1, 2
"""


def severity_share(spark: SparkSession, base: str) -> DataFrame:
    """Event count per severity and its share of all events.  The share is
    taken over the grouped rows (one per severity), not over the events."""
    counts = _events(spark, base).groupBy("severity").agg(F.count(F.lit(1)).alias("total"))
    all_events = F.sum("total").over(Window.partitionBy())
    return counts.withColumn("pct", decimal_pct(F.col("total"), all_events, 1, 4))


SEVERITY_SHARE_SQL = """
SELECT severity, total, CAST(round(100.0 * total / sum(total) OVER (), 1) AS DECIMAL(4,1)) AS pct
FROM (SELECT lower(trim(severity)) AS severity, count(*) AS total
      FROM (SELECT DISTINCT * FROM app_events) GROUP BY 1)
"""


def event_endpoint_latency(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF,
                           days: int = 7, k: int = 20) -> DataFrame:
    """Recent events paired with log records whose endpoint contains the
    origin's first name token; pair counts and both mean latencies per origin
    and event type.

    Pairs are never materialised.  Events are summed per (origin, type) and
    records per endpoint; the substring join runs between distinct tokens and
    distinct endpoints, and the means are recombined from weighted sums
    (each pair of a group shares the group's event count).
    """
    events = _events(spark, base, F.col("created_at") > _ts(as_of - dt.timedelta(days=days)))
    payload = field_number("payload", "latency_ms", "double")
    groups = events.groupBy("origin", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(payload).alias("pay_sum"),
        F.count(payload).alias("pay_n")) \
        .withColumn("token", F.split_part("origin", F.lit("-"), F.lit(1)))
    records = read_distinct(spark, base, "app_logs", F.col("endpoint").isNotNull()) \
        .groupBy("endpoint").agg(F.count(F.lit(1)).alias("n_records"),
                                 F.sum("response_time_ms").alias("resp_sum"),
                                 F.count("response_time_ms").alias("resp_n"))
    tokens = groups.select("token").distinct()
    matches = substring_join(tokens, records, "token", "endpoint")
    per_token = matches.groupBy("token").agg(
        F.sum("n_records").alias("n_records"), F.sum("resp_sum").alias("resp_sum"),
        F.sum("resp_n").alias("resp_n"))
    joined = groups.join(per_token, "token") \
        .select("origin", "event_type",
                (F.col("n_events") * F.col("n_records")).alias("pairs"),
                round_half_up(F.try_divide(F.col("resp_sum").cast("double"), F.col("resp_n")), 2)
                .alias("avg_response_ms"),
                round_half_up(F.try_divide(F.col("pay_sum"), F.col("pay_n")), 2)
                .alias("avg_payload_ms"))
    ranked = top_k(joined, [F.col("pairs").desc(), F.col("origin").asc(),
                            F.col("event_type").asc()], k)
    return ranked.select("rank", "origin", "event_type", "pairs", "avg_response_ms",
                         "avg_payload_ms")


def substring_join(needles: DataFrame, texts: DataFrame, needle_col: str,
                   text_col: str) -> DataFrame:
    """Rows of (needle, text) where the text contains the needle.

    Needles are shipped to every task when their count is under
    MAX_BROADCAST_TOKENS; otherwise needles of three or more characters meet
    texts through an equi-join on their leading trigram (each text emits its
    trigrams), and only the few shorter needles are shipped.
    """
    n = needles.count()
    cond = F.col(text_col).contains(F.col(needle_col))
    if n <= MAX_BROADCAST_TOKENS:
        return texts.join(F.broadcast(needles), cond)
    short = needles.where(F.length(needle_col) < 3)
    long_ = needles.where(F.length(needle_col) >= 3) \
        .withColumn("_gram", F.substring(needle_col, 1, 3))
    grams = texts.withColumn("_pos", F.explode(F.sequence(
        F.lit(1), F.greatest(F.length(text_col) - 2, F.lit(1))))) \
        .withColumn("_gram", F.substring(text_col, F.col("_pos"), 3)) \
        .drop("_pos").dropDuplicates([text_col, "_gram"])
    # A needle has one leading trigram and each text lists a trigram once,
    # so every matching (text, needle) pair appears exactly once.
    via_gram = grams.join(long_, "_gram").where(cond).drop("_gram")
    via_short = texts.join(F.broadcast(short), cond)
    return via_gram.unionByName(via_short)


EVENT_ENDPOINT_LATENCY_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events WHERE created_at > TIMESTAMPTZ '2025-12-24 00:00:00+00'),
l AS (SELECT DISTINCT * FROM app_logs WHERE endpoint IS NOT NULL),
p AS (SELECT e.origin, e.event_type, l.response_time_ms,
             CASE WHEN json_valid(e.payload) THEN TRY_CAST(json_extract_string(e.payload, '$.latency_ms') AS DOUBLE) END AS lat
      FROM e JOIN l ON contains(l.endpoint, split_part(e.origin, '-', 1))),
g AS (SELECT origin, event_type, count(*) AS pairs, round(avg(response_time_ms), 2) AS avg_response_ms,
             round(avg(lat), 2) AS avg_payload_ms FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, origin, event_type) AS INT) AS rank, origin, event_type,
       pairs, avg_response_ms, avg_payload_ms
FROM g ORDER BY rank LIMIT 20
"""
