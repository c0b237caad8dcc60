"""Server health in one table, session gauges, and the saved log searches of the dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.functions.common import contains_ci, round_half_up
from opsdeck.operators.ranking import latest_per_key, top_n_per_group
from opsdeck.sources.tables import read_table


def _alerts(df: DataFrame, kind: str, subject: Column, value: Column, critical: Column | None,
            warning: Column) -> DataFrame:
    severity = F.when(warning, "warning")
    if critical is not None:
        severity = F.when(critical, "critical").otherwise(severity)
    return df.select("instance", F.lit(kind).alias("alert_type"), subject.alias("subject"),
                     value.cast("double").alias("value"), severity.alias("severity")) \
        .where(F.col("severity").isNotNull())


def health_alert_report(spark: SparkSession, base: str) -> DataFrame:
    """Slow statements, temporary files, cache hit share, lock waits and blocked sessions of every
    server, each with its severity.  Healthy values give no row."""
    stats = read_table(spark, base, "statement_stats")
    newest = stats.groupBy("instance").agg(F.max("captured_at").alias("captured_at"))
    now = stats.join(newest, ["instance", "captured_at"]).where(~contains_ci("query", "pg_stat"))
    queryid = F.col("queryid").cast("string")
    slow = top_n_per_group(now.where("calls > 10 AND mean_exec_time > 100"), ["instance"],
                           [F.desc("mean_exec_time"), F.asc("queryid")], 5)
    temp = top_n_per_group(now.where("temp_blks_written > 100"), ["instance"],
                           [F.desc("temp_blks_written"), F.asc("queryid")], 3)

    blocks = read_table(spark, base, "metric_samples").where(F.col("metric").isin(
        "pg_stat_database_blks_hit", "pg_stat_database_blks_read"))
    last = latest_per_key(blocks, ["instance", "datname", "metric"], ["ts"], ["value"])
    hit = F.sum(F.when(F.col("metric").endswith("_hit"), F.col("value")))
    read = F.sum(F.when(F.col("metric").endswith("_read"), F.col("value")))
    cache = last.groupBy("instance", "datname").agg(hit.alias("hit"), read.alias("read")) \
        .withColumn("pct", round_half_up(F.try_divide(100 * F.col("hit"), F.col("hit") + F.col("read")), 2))

    activity = read_table(spark, base, "activity_samples")
    waiting = activity.where("wait_event_type = 'Lock'")
    locks = waiting.groupBy("instance").agg(F.count("*").alias("n"))
    sampled = activity.groupBy("instance").agg(F.max("sampled_at").alias("sampled_at"))
    blocked = waiting.where("NOT coalesce(application_name = 'dbmonitor', false)") \
        .join(sampled, ["instance", "sampled_at"]).groupBy("instance").agg(F.count("*").alias("n"))

    mean, pct, n = F.col("mean_exec_time"), F.col("pct"), F.col("n")
    parts = [
        _alerts(slow, "slow_query", queryid, mean, mean >= 1000, F.lit(True)),
        _alerts(temp, "temp_files", queryid, F.col("temp_blks_written"), None, F.lit(True)),
        _alerts(cache, "cache_hit", F.col("datname"), pct, pct < 95, pct < 99),
        _alerts(locks, "lock_waits", F.lit("Lock"), n, n >= 1000, n >= 100),
        _alerts(blocked, "blocked_sessions", F.lit("sessions"), n, None, n > 3),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


HEALTH_ALERT_REPORT_SQL = """
WITH s AS (SELECT * FROM statement_stats
           WHERE (instance, captured_at) IN (SELECT (instance, max(captured_at)) FROM statement_stats GROUP BY instance)
             AND NOT coalesce(query ILIKE '%pg_stat%', false)),
c AS (SELECT instance, datname,
             arg_max(value, ts) FILTER (metric = 'pg_stat_database_blks_hit') AS h,
             arg_max(value, ts) FILTER (metric = 'pg_stat_database_blks_read') AS r
      FROM metric_samples GROUP BY ALL),
p AS (SELECT instance, datname, round(100 * h / (h + r), 2) AS pct FROM c WHERE h + r <> 0),
k AS (SELECT * FROM activity_samples WHERE wait_event_type = 'Lock'),
b AS (SELECT instance, count(*) AS n FROM k WHERE application_name IS DISTINCT FROM 'dbmonitor'
        AND (instance, sampled_at) IN (SELECT (instance, max(sampled_at)) FROM activity_samples GROUP BY instance)
      GROUP BY 1)
SELECT instance, 'slow_query' AS alert_type, CAST(queryid AS VARCHAR) AS subject, mean_exec_time AS value,
       CASE WHEN mean_exec_time >= 1000 THEN 'critical' ELSE 'warning' END AS severity
FROM s WHERE calls > 10 AND mean_exec_time > 100
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY mean_exec_time DESC, queryid) <= 5
UNION ALL
SELECT instance, 'temp_files', CAST(queryid AS VARCHAR), temp_blks_written, 'warning' FROM s WHERE temp_blks_written > 100
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY temp_blks_written DESC, queryid) <= 3
UNION ALL
SELECT instance, 'cache_hit', datname, pct, CASE WHEN pct < 95 THEN 'critical' ELSE 'warning' END FROM p WHERE pct < 99
UNION ALL
SELECT instance, 'lock_waits', 'Lock', count(*), CASE WHEN count(*) >= 1000 THEN 'critical' ELSE 'warning' END
FROM k GROUP BY instance HAVING count(*) >= 100
UNION ALL
SELECT instance, 'blocked_sessions', 'sessions', n, 'warning' FROM b WHERE n > 3
"""


def _gauge(df: DataFrame, metric: str, value: Column, labels: list[str]) -> DataFrame:
    """One sample per label set; labels are written in the order given."""
    text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in labels]),
                     {"ignoreNullFields": "false"}) if labels else F.lit("{}")
    return df.groupBy("instance", F.col("sampled_at").alias("ts"), *labels).agg(value.alias("value")) \
        .where(F.col("value").isNotNull()) \
        .select(F.lit(metric).alias("metric"), "instance", "ts", text.alias("labels"),
                F.col("value").cast("double").alias("value"))


def session_metrics_export(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and locks of every sample as labelled gauges for the metrics table: counts and
    longest duration per state and wait, locks per mode, and blocked sessions."""
    sessions = read_table(spark, base, "activity_samples")
    locks = read_table(spark, base, "locks")
    lasted = (F.unix_micros("sampled_at") - F.unix_micros("query_start")) / 1e6
    sessions = sessions.withColumn("lasted", lasted)
    own = sessions.where("NOT coalesce(application_name = 'dbmonitor', false)")
    detail = ["state", "wait_event", "wait_event_type"]
    at = ["instance", "sampled_at"]
    waiters = sessions.where("wait_event_type = 'Lock'") \
        .select(*at, "lasted", F.explode(F.array_distinct("blocking_pids")).alias("pid"))
    pairs = waiters.join(sessions.select(*at, "pid"), [*at, "pid"])
    blocked = sessions.select(*at).distinct().withColumn("n", F.lit(0)) \
        .unionByName(pairs.select(*at, F.lit(1).alias("n")))
    return _gauge(own, "pg_stat_activity_detail_count", F.count("*"), detail) \
        .unionByName(_gauge(own, "pg_stat_activity_detail_max_duration_seconds", F.max("lasted"), detail)) \
        .unionByName(_gauge(locks, "pg_locks_detail_count", F.count("*"), ["granted", "mode"])) \
        .unionByName(_gauge(blocked, "pg_blocking_queries_blocked_count", F.sum("n"), [])) \
        .unionByName(_gauge(pairs, "pg_blocking_queries_max_wait_seconds", F.max("lasted"), []))


SESSION_METRICS_EXPORT_SQL = """
WITH s AS (SELECT *, (epoch_us(sampled_at) - epoch_us(query_start)) / 1e6 AS lasted FROM activity_samples),
o AS (SELECT * FROM s WHERE application_name IS DISTINCT FROM 'dbmonitor'),
p AS (SELECT w.instance, w.sampled_at, w.lasted FROM s w JOIN s b USING (instance, sampled_at)
      WHERE w.wait_event_type = 'Lock' AND list_contains(w.blocking_pids, b.pid))
SELECT 'pg_stat_activity_detail_count' AS metric, instance, sampled_at AS ts,
       CAST(json_object('state', state, 'wait_event', wait_event, 'wait_event_type', wait_event_type) AS VARCHAR) AS labels,
       CAST(count(*) AS DOUBLE) AS value FROM o GROUP BY ALL
UNION ALL
SELECT 'pg_stat_activity_detail_max_duration_seconds', instance, sampled_at,
       CAST(json_object('state', state, 'wait_event', wait_event, 'wait_event_type', wait_event_type) AS VARCHAR),
       max(lasted) FROM o GROUP BY ALL HAVING max(lasted) IS NOT NULL
UNION ALL
SELECT 'pg_locks_detail_count', instance, sampled_at,
       CAST(json_object('granted', CAST(granted AS VARCHAR), 'mode', mode) AS VARCHAR), count(*) FROM locks GROUP BY ALL
UNION ALL
SELECT 'pg_blocking_queries_blocked_count', instance, sampled_at, '{}', max(coalesce(n, 0))
FROM s LEFT JOIN (SELECT instance, sampled_at, count(*) AS n FROM p GROUP BY ALL) USING (instance, sampled_at) GROUP BY ALL
UNION ALL
SELECT 'pg_blocking_queries_max_wait_seconds', instance, sampled_at, '{}', max(lasted) FROM p GROUP BY ALL
HAVING max(lasted) IS NOT NULL
"""


# Name, job and text of each saved search; a line must hold the text as written.
LOG_SEARCHES = [
    ("errors", "postgresql", "ERROR"),
    ("archive_failed", "postgresql", "archive command failed"),
    ("recovery", "postgresql", "point-in-time recovery"),
]
BACKUP_STATUS = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] ([A-Za-z]+):(.*)$"


def saved_log_searches(spark: SparkSession, base: str) -> DataFrame:
    """All saved searches of the dashboards in one scan of the raw log lines: one row per search
    and matching line."""
    lines = read_table(spark, base, "server_log_lines")
    backup = F.col("file_name").endswith("/backup.log")
    line = F.col("line")
    found = [F.when(~backup & line.contains(text), F.struct(F.lit(name).alias("search"), line.alias("output")))
             for name, _, text in LOG_SEARCHES]
    status = F.concat(F.regexp_extract(line, BACKUP_STATUS, 1), F.lit(": "),
                      F.regexp_replace(F.regexp_extract(line, BACKUP_STATUS, 2), r"^\s+|\s+$", ""))
    found.append(F.when(backup & line.rlike(BACKUP_STATUS),
                        F.struct(F.lit("backup_status").alias("search"), status.alias("output"))))
    return lines.select("file_name", "line_no", F.explode(F.array_compact(F.array(*found))).alias("f")) \
        .select("f.search", "file_name", "line_no",
                F.substring_index("file_name", "/", 1).alias("node"), "f.output")


SAVED_LOG_SEARCHES_SQL = r"""
WITH l AS (SELECT *, file_name LIKE '%/backup.log' AS backup, split_part(file_name, '/', 1) AS node FROM server_log_lines)
SELECT 'errors' AS search, file_name, line_no, node, line AS output FROM l WHERE NOT backup AND contains(line, 'ERROR')
UNION ALL SELECT 'archive_failed', file_name, line_no, node, line FROM l WHERE NOT backup AND contains(line, 'archive command failed')
UNION ALL SELECT 'recovery', file_name, line_no, node, line FROM l WHERE NOT backup AND contains(line, 'point-in-time recovery')
UNION ALL
SELECT 'backup_status', file_name, line_no, node,
       regexp_extract(line, '^\[[^]]*\] ([A-Za-z]+):', 1) || ': ' || trim(regexp_extract(line, '^\[[^]]*\] [A-Za-z]+:(.*)$', 1), E' \t\r\n')
FROM l WHERE backup AND regexp_matches(line, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] [A-Za-z]+:')
"""
