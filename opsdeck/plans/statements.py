"""Statement statistics across many servers.

``statement_stats`` holds hourly snapshots of cumulative per-statement
counters.  Reports read each server's latest snapshot: the latest
``captured_at`` per instance is a small aggregate joined back on
(instance, captured_at), so no task has to hold one server's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsdeck.functions.common import not_monitor_statement, round_half_up
from opsdeck.operators.ranking import top_n_per_group
from opsdeck.operators.series import previous_in_order
from opsdeck.session import new_output_dir
from opsdeck.sources.sinks import append_new
from opsdeck.sources.tables import read_table

# Normalising statement text: quoted strings, then free-standing numbers,
# become placeholders; white-space runs collapse to one blank.
QUOTED = r"'[^']*'"
NUMBER_IN_LOGS = r"(?<![A-Za-z0-9_])[0-9]+(\.[0-9]+)?(?![A-Za-z0-9_])"
NUMBER_IN_STATS = r"(?<![A-Za-z0-9_$])[0-9]+(\.[0-9]+)?(?![A-Za-z0-9_$])"


def normalise_statement(c, number_pattern: str = NUMBER_IN_STATS):
    """Statement text with literals replaced by placeholders and blanks collapsed."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c, QUOTED, "?")
    text = F.regexp_replace(text, number_pattern, "?")
    text = F.regexp_replace(text, r"\s+", " ")
    return F.regexp_replace(text, r"^ | $", "")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each instance's latest snapshot, without the monitor's own
    statement."""
    stats = read_table(spark, base, "statement_stats")
    latest = stats.groupBy("instance").agg(F.max("captured_at").alias("captured_at"))
    return stats.join(latest, ["instance", "captured_at"]) \
        .dropDuplicates(["instance", "captured_at", "queryid", "dbname", "username"]) \
        .where(not_monitor_statement("query"))


def _ranked(df, order, n=10):
    return top_n_per_group(df, ["instance"], order + [F.col("queryid").asc()], n)


def statement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per server and normalised text: calls, time totals and extremes, pooled
    standard deviation and rows."""
    rows = latest_snapshot(spark, base).where(F.col("calls") != 0) \
        .withColumn("statement", normalise_statement("query"))
    grouped = rows.groupBy("instance", "statement").agg(
        F.sort_array(F.collect_set("queryid")).alias("queryids"),
        F.sum("calls").alias("calls"),
        F.sum("total_exec_time").alias("total_ms"),
        F.min("min_exec_time").alias("min_ms"),
        F.max("max_exec_time").alias("max_ms"),
        F.sum(F.col("calls") * (F.pow("stddev_exec_time", 2) + F.pow("mean_exec_time", 2)))
        .alias("_sq"),
        F.sum("rows").alias("rows"))
    mean = F.col("total_ms") / F.col("calls")
    var = F.col("_sq") / F.col("calls") - F.pow(mean, 2)
    return grouped.select(
        "instance", "statement", "queryids", "calls", "total_ms", mean.alias("mean_ms"),
        "min_ms", "max_ms", F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_ms"), "rows")


def top_by_total_time(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The statements of each server with the most total time and their share
    of all its time (taken before the limit)."""
    rows = latest_snapshot(spark, base).where(F.col("calls") > 0)
    totals = rows.groupBy("instance").agg(F.sum("total_exec_time").alias("_all"))
    ranked = _ranked(rows, [F.col("total_exec_time").desc()], n).join(totals, "instance")
    return ranked.select(
        "instance", "rank", "queryid", "calls",
        round_half_up("total_exec_time", 2).alias("total_ms"),
        round_half_up("mean_exec_time", 2).alias("mean_ms"),
        round_half_up("max_exec_time", 2).alias("max_ms"),
        round_half_up("stddev_exec_time", 2).alias("stddev_ms"),
        round_half_up(F.try_divide(F.col("total_exec_time") * 100, F.col("_all")), 2)
        .alias("pct_total"))


_LATEST_SQL = """
WITH s AS (SELECT DISTINCT s.* FROM statement_stats s
           JOIN (SELECT instance, max(captured_at) AS captured_at FROM statement_stats GROUP BY 1)
           USING (instance, captured_at)
           WHERE NOT coalesce(lower(query) LIKE '%pg_stat_statements%', false))
"""

TOP_BY_TOTAL_TIME_SQL = _LATEST_SQL + """
SELECT instance, CAST(rank AS INT) AS rank, queryid, calls, round(total_exec_time, 2) AS total_ms,
       round(mean_exec_time, 2) AS mean_ms, round(max_exec_time, 2) AS max_ms,
       round(stddev_exec_time, 2) AS stddev_ms, round(100 * total_exec_time / a, 2) AS pct_total
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY total_exec_time DESC, queryid) AS rank,
             sum(total_exec_time) OVER (PARTITION BY instance) AS a
      FROM s WHERE calls > 0)
WHERE rank <= 10
"""


def top_by_mean_time(spark: SparkSession, base: str, min_calls: int = 10,
                     n: int = 10) -> DataFrame:
    """The slowest statements on average, with a severity band and an
    instability flag."""
    rows = latest_snapshot(spark, base).where(F.col("calls") >= min_calls)
    mean = F.col("mean_exec_time")
    return _ranked(rows, [mean.desc()], n).select(
        "instance", "rank", "queryid", "calls",
        round_half_up(mean, 2).alias("mean_ms"),
        round_half_up("max_exec_time", 2).alias("max_ms"),
        round_half_up("stddev_exec_time", 2).alias("stddev_ms"),
        F.when(mean > 1000, "critical").when(mean > 100, "warning").otherwise("ok")
        .alias("severity"),
        F.when(F.col("stddev_exec_time") > mean, "unstable").otherwise("stable")
        .alias("stability"))


TOP_BY_MEAN_TIME_SQL = _LATEST_SQL + """
SELECT instance, CAST(rank AS INT) AS rank, queryid, calls, round(mean_exec_time, 2) AS mean_ms,
       round(max_exec_time, 2) AS max_ms, round(stddev_exec_time, 2) AS stddev_ms,
       CASE WHEN mean_exec_time > 1000 THEN 'critical' WHEN mean_exec_time > 100 THEN 'warning'
            ELSE 'ok' END AS severity,
       CASE WHEN stddev_exec_time > mean_exec_time THEN 'unstable' ELSE 'stable' END AS stability
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY mean_exec_time DESC, queryid) AS rank
      FROM s WHERE calls >= 10)
WHERE rank <= 10
"""


def _hit_pct():
    blocks = F.col("shared_blks_hit") + F.col("shared_blks_read")
    return round_half_up(F.try_divide(F.col("shared_blks_hit") * 100.0, blocks), 2)


def io_heavy_statements(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Statements reading the most blocks from disk, with hit share, I/O time
    and a likely-full-scan flag (integer blocks per call over 1000)."""
    rows = latest_snapshot(spark, base).where(F.col("shared_blks_read") > 0)
    blocks = F.col("shared_blks_hit") + F.col("shared_blks_read")
    per_call = F.when(F.col("calls") != 0, F.floor(blocks / F.col("calls")))
    return _ranked(rows, [F.col("shared_blks_read").desc()], n).select(
        "instance", "rank", "queryid", "calls", "shared_blks_read",
        _hit_pct().alias("hit_pct"),
        round_half_up(F.col("blk_read_time") + F.col("blk_write_time"), 2).alias("io_ms"),
        F.coalesce((F.col("calls") > 5) & (per_call > 1000), F.lit(False))
        .alias("likely_full_scan"))


IO_HEAVY_STATEMENTS_SQL = _LATEST_SQL + """
SELECT instance, CAST(rank AS INT) AS rank, queryid, calls, shared_blks_read,
       round(100.0 * shared_blks_hit / (shared_blks_hit + shared_blks_read), 2) AS hit_pct,
       round(blk_read_time + blk_write_time, 2) AS io_ms,
       coalesce(calls > 5 AND (shared_blks_hit + shared_blks_read) // nullif(calls, 0) > 1000, false)
           AS likely_full_scan
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY shared_blks_read DESC, queryid) AS rank
      FROM s WHERE shared_blks_read > 0)
WHERE rank <= 10
"""


def spill_and_wal(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Statements writing the most temporary blocks and the most WAL."""
    rows = latest_snapshot(spark, base)
    temp = _ranked(rows.where(F.col("temp_blks_written") > 0),
                   [F.col("temp_blks_written").desc()], n).select(
        "instance", F.lit("temp").alias("kind"), "rank", "queryid", "calls",
        round_half_up(F.col("temp_blks_written") * 8 / 1024.0, 2).alias("mb"),
        round_half_up(F.try_divide(F.col("temp_blks_written").cast("double"), F.col("calls")), 1)
        .alias("per_call"))
    wal = _ranked(rows.where(F.col("wal_bytes") > 0), [F.col("wal_bytes").desc()], n).select(
        "instance", F.lit("wal").alias("kind"), "rank", "queryid", "calls",
        round_half_up(F.col("wal_bytes") / 1048576.0, 2).alias("mb"),
        F.lit(None).cast("double").alias("per_call"))
    return temp.unionByName(wal)


SPILL_AND_WAL_SQL = _LATEST_SQL + """
SELECT instance, 'temp' AS kind, CAST(rank AS INT) AS rank, queryid, calls,
       round(temp_blks_written * 8 / 1024.0, 2) AS mb,
       round(temp_blks_written / nullif(calls, 0), 1) AS per_call
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY temp_blks_written DESC, queryid) AS rank
      FROM s WHERE temp_blks_written > 0) WHERE rank <= 10
UNION ALL
SELECT instance, 'wal', CAST(rank AS INT), queryid, calls, round(wal_bytes / 1048576.0, 2), NULL
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY wal_bytes DESC, queryid) AS rank
      FROM s WHERE wal_bytes > 0) WHERE rank <= 10
"""


def frequent_statements(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The most frequently called statements, with rows per call."""
    rows = latest_snapshot(spark, base).where(F.col("calls") > 10)
    return _ranked(rows, [F.col("calls").desc()], n).select(
        "instance", "rank", "queryid", "calls",
        round_half_up("total_exec_time", 2).alias("total_ms"),
        round_half_up("mean_exec_time", 4).alias("mean_ms"),
        round_half_up(F.col("rows") / F.col("calls"), 1).alias("rows_per_call"))


FREQUENT_STATEMENTS_SQL = _LATEST_SQL + """
SELECT instance, CAST(rank AS INT) AS rank, queryid, calls, round(total_exec_time, 2) AS total_ms,
       round(mean_exec_time, 4) AS mean_ms, round(rows / calls, 1) AS rows_per_call
FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY calls DESC, queryid) AS rank
      FROM s WHERE calls > 10) WHERE rank <= 10
"""


def cache_hit_ranking(spark: SparkSession, base: str, n: int = 10,
                      min_blocks: int = 500) -> DataFrame:
    """Statements with the worst buffer cache hit share among those touching
    more than ``min_blocks`` blocks."""
    blocks = F.col("shared_blks_hit") + F.col("shared_blks_read")
    rows = latest_snapshot(spark, base).where(blocks > min_blocks) \
        .withColumn("_share", F.col("shared_blks_hit") / blocks)
    return _ranked(rows, [F.col("_share").asc()], n).select(
        "instance", "rank", "queryid", "calls", "shared_blks_hit", "shared_blks_read",
        _hit_pct().alias("hit_pct"))


CACHE_HIT_RANKING_SQL = _LATEST_SQL + """
SELECT instance, CAST(rank AS INT) AS rank, queryid, calls, shared_blks_hit, shared_blks_read,
       round(100.0 * shared_blks_hit / (shared_blks_hit + shared_blks_read), 2) AS hit_pct
FROM (SELECT *, row_number() OVER (PARTITION BY instance
             ORDER BY shared_blks_hit / (shared_blks_hit + shared_blks_read), queryid) AS rank
      FROM s WHERE shared_blks_hit + shared_blks_read > 500) WHERE rank <= 10
"""


def workload_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per server: statements, calls, minutes of execution, the unweighted mean
    of means, hit share and WAL volume."""
    rows = latest_snapshot(spark, base)
    agg = rows.groupBy("instance").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("calls").alias("total_calls"),
        F.sum("total_exec_time").alias("_total"),
        F.avg("mean_exec_time").alias("_mom"),
        F.sum("shared_blks_hit").alias("_hit"),
        F.sum(F.col("shared_blks_hit") + F.col("shared_blks_read")).alias("_blocks"),
        F.sum("wal_bytes").alias("_wal"))
    return agg.select(
        "instance", "statements", "total_calls",
        round_half_up(F.col("_total") / 1000 / 60, 2).alias("total_minutes"),
        round_half_up("_mom", 2).alias("mean_of_means"),
        round_half_up(F.try_divide(F.col("_hit") * 100.0, F.col("_blocks")), 2).alias("hit_pct"),
        round_half_up(F.col("_wal") / 1048576.0, 2).alias("wal_mb"))


WORKLOAD_SUMMARY_SQL = _LATEST_SQL + """
SELECT instance, count(*) AS statements, sum(calls) AS total_calls,
       round(sum(total_exec_time) / 1000 / 60, 2) AS total_minutes,
       round(avg(mean_exec_time), 2) AS mean_of_means,
       round(100.0 * sum(shared_blks_hit) / nullif(sum(shared_blks_hit + shared_blks_read), 0), 2) AS hit_pct,
       round(sum(wal_bytes) / 1048576.0, 2) AS wal_mb
FROM s GROUP BY 1
"""


def statement_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Per statement and snapshot: calls, time, rows and blocks added since
    the statement's previous snapshot.  The counters are cumulative; when
    calls fall, statistics were reset and the snapshot's own values are the
    delta.  The previous snapshot comes from day-chunked windows with a
    carry, so a statement captured for years is not sorted in one task."""
    key_cols = ["instance", "queryid", "dbname", "username"]
    counters = ["calls", "total_exec_time", "rows", "shared_blks_hit", "shared_blks_read",
                "temp_blks_written", "wal_bytes"]
    stats = read_table(spark, base, "statement_stats") \
        .dropDuplicates(["instance", "captured_at", *key_cols[1:]]) \
        .withColumn("_k", F.to_json(F.struct(*key_cols)))
    paired = previous_in_order(stats, "_k", ["captured_at"], counters, F.to_date("captured_at"))
    reset = F.col("calls") < F.col("prev_calls")
    deltas = [F.when(F.col("prev_captured_at").isNull() | reset, F.col(c))
              .otherwise(F.col(c) - F.col(f"prev_{c}")).alias(f"{c}_delta") for c in counters]
    return paired.select(*key_cols, "captured_at",
                         F.col("prev_captured_at").alias("previous_at"),
                         F.coalesce(reset, F.lit(False)).alias("reset"), *deltas)


def statement_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per server, snapshot and normalised statement text: calls, execution
    time, mean time and rows of the interval since the previous snapshot,
    from the per-statement deltas (the monitor's own statement left out)."""
    deltas = statement_deltas(spark, base)
    texts = read_table(spark, base, "statement_stats") \
        .where(not_monitor_statement("query")) \
        .select("instance", "captured_at", "queryid", "dbname", "username",
                normalise_statement("query").alias("statement")) \
        .dropDuplicates(["instance", "captured_at", "queryid", "dbname", "username"])
    joined = deltas.join(texts, ["instance", "captured_at", "queryid", "dbname", "username"])
    per = joined.groupBy("instance", "captured_at", "statement").agg(
        F.sum("calls_delta").alias("calls"), F.sum("total_exec_time_delta").alias("total_ms"),
        F.sum("rows_delta").alias("rows"), F.count(F.lit(1)).alias("statements"))
    return per.select("instance", "captured_at", "statement", "statements", "calls",
                      round_half_up("total_ms", 3).alias("total_ms"),
                      round_half_up(F.try_divide(F.col("total_ms"), F.col("calls")), 3)
                      .alias("mean_ms"), "rows")


def statement_trend_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Statements whose mean time in a server's latest interval is above their mean over the intervals of
    the day before, ranked by the rise in percent.

    An interval runs between two snapshots of a statement; when calls or time fall, statistics
    were reset and the later snapshot's own values count.  Statements are compared by
    normalised text."""
    key = ["instance", "queryid", "dbname", "username"]
    stats = read_table(spark, base, "statement_stats")
    latest = stats.groupBy("instance").agg(F.max("captured_at").alias("latest"))
    rows = stats.where(not_monitor_statement("query")).dropDuplicates([*key, "captured_at"]) \
        .withColumn("_k", F.to_json(F.struct(*key)))
    closed = previous_in_order(rows, "_k", ["captured_at"], ["calls", "total_exec_time"], F.to_date("captured_at")) \
        .where("prev_captured_at is not null").join(latest, "instance") \
        .where(F.col("captured_at") >= F.col("latest") - F.expr("INTERVAL 24 HOURS"))
    reset = (F.col("calls") < F.col("prev_calls")) | (F.col("total_exec_time") < F.col("prev_total_exec_time"))
    recent = F.col("captured_at") == F.col("latest")

    def total(c, when):
        return F.sum(F.when(when, F.when(reset, F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}"))))

    means = closed.groupBy("instance", normalise_statement("query").alias("statement")).agg(
        total("calls", recent).alias("recent_calls"), total("calls", ~recent).alias("earlier_calls"),
        total("total_exec_time", recent).alias("recent_time"),
        total("total_exec_time", ~recent).alias("earlier_time")) \
        .where("recent_calls > 0 and earlier_calls > 0") \
        .withColumn("recent_ms", F.col("recent_time") / F.col("recent_calls")) \
        .withColumn("earlier_ms", F.col("earlier_time") / F.col("earlier_calls")).where("recent_ms > earlier_ms") \
        .withColumn("rise_pct", F.try_divide(100 * (F.col("recent_ms") - F.col("earlier_ms")), F.col("earlier_ms")))
    order = Window.partitionBy("instance").orderBy(F.desc_nulls_last("rise_pct"))
    return means.select("instance", "statement", "recent_calls", "earlier_calls", "recent_ms", "earlier_ms",
                        "rise_pct", F.rank().over(order).alias("rank"))


STATEMENT_TREND_REGRESSIONS_SQL = r"""
WITH s AS (SELECT DISTINCT instance, queryid, dbname, username, captured_at, calls, total_exec_time, query
           FROM statement_stats WHERE NOT coalesce(query ILIKE '%pg_stat_statements%', false)),
p AS (SELECT *, lag(calls) OVER w AS c0, lag(total_exec_time) OVER w AS t0 FROM s
      WINDOW w AS (PARTITION BY instance, queryid, dbname, username ORDER BY captured_at)),
l AS (SELECT instance, max(captured_at) AS latest FROM statement_stats GROUP BY 1),
i AS (SELECT instance, captured_at = latest AS recent,
             CASE WHEN calls < c0 OR total_exec_time < t0 THEN calls ELSE calls - c0 END AS n,
             CASE WHEN calls < c0 OR total_exec_time < t0 THEN total_exec_time ELSE total_exec_time - t0 END AS ms,
             trim(regexp_replace(regexp_replace(regexp_replace(query, '''[^'']*''', '?', 'g'),
                  '(^|[^A-Za-z0-9_$.])[0-9]+(\.[0-9]+)?\b', '\1?', 'g'), '\s+', ' ', 'g')) AS statement
      FROM p JOIN l USING (instance) WHERE c0 IS NOT NULL AND captured_at >= latest - INTERVAL 24 HOUR),
m AS (SELECT instance, statement, sum(n) FILTER (recent) AS rc, sum(n) FILTER (NOT recent) AS ec,
             sum(ms) FILTER (recent) / rc AS recent_ms, sum(ms) FILTER (NOT recent) / ec AS earlier_ms
      FROM i GROUP BY ALL)
SELECT instance, statement, CAST(rc AS BIGINT) AS recent_calls, CAST(ec AS BIGINT) AS earlier_calls, recent_ms,
       earlier_ms, 100 * (recent_ms - earlier_ms) / nullif(earlier_ms, 0) AS rise_pct,
       CAST(rank() OVER (PARTITION BY instance ORDER BY rise_pct DESC NULLS LAST) AS INT) AS rank
FROM m WHERE rc > 0 AND ec > 0 AND recent_ms > earlier_ms
"""


def regressions(stats: DataFrame, n: int = 15, min_delta_ms: float = 20.0) -> DataFrame:
    """Compare each statement at its server's latest snapshot with the same
    statement at its previous snapshot; keep those whose mean moved more than
    ``min_delta_ms`` while calls grew."""
    key = ["instance", "queryid", "dbname", "username"]
    stats = stats.dropDuplicates(["instance", "captured_at", *key[1:]]) \
        .where(not_monitor_statement("query"))
    latest = stats.groupBy("instance").agg(F.max("captured_at").alias("captured_at"))
    current = stats.join(latest, ["instance", "captured_at"])
    previous = stats.join(latest.withColumnRenamed("captured_at", "_cur"), "instance") \
        .where(F.col("captured_at") < F.col("_cur")).groupBy(*key) \
        .agg(F.max(F.struct("captured_at", "mean_exec_time", "calls")).alias("_p")) \
        .select(*key, F.col("_p.captured_at").alias("prev_captured_at"),
                F.col("_p.mean_exec_time").alias("prev_mean_ms"), F.col("_p.calls").alias("prev_calls"))
    pairs = current.join(previous, key) \
        .where((F.col("calls") > F.col("prev_calls"))
               & (F.abs(F.col("mean_exec_time") - F.col("prev_mean_ms")) > min_delta_ms))
    change = F.when(F.col("prev_mean_ms") != 0, round_half_up(
        (F.col("mean_exec_time") - F.col("prev_mean_ms")) * 100 / F.col("prev_mean_ms"), 1))
    pairs = pairs.withColumn("pct_change", change)
    ranked = top_n_per_group(pairs, ["instance"],
                             [F.abs("pct_change").desc_nulls_last(), F.col("queryid").asc()], n)
    return ranked.select(
        "instance", "queryid", "dbname", "username", "prev_captured_at", "captured_at",
        "prev_mean_ms", F.col("mean_exec_time").alias("mean_ms"), "pct_change",
        (F.col("calls") - F.col("prev_calls")).alias("calls_delta"), "rank")


def append_snapshot(stats: DataFrame, history_dir: str) -> None:
    """Append the latest snapshot of every server to the history table.
    Rows already present (same server, time and statement) are not added
    again, so a repeated run appends nothing."""
    latest = stats.groupBy("instance").agg(F.max("captured_at").alias("captured_at"))
    current = stats.join(latest, ["instance", "captured_at"]).select(*stats.columns)
    key = ["instance", "captured_at", "queryid", "dbname", "username"]
    append_new(current.dropDuplicates(key), history_dir, key)


def statement_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Append the latest snapshot to a history table and report regressions."""
    stats = read_table(spark, base, "statement_stats")
    append_snapshot(stats, new_output_dir(spark, "statement_history"))
    return regressions(stats)


STATEMENT_REGRESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM statement_stats
           WHERE NOT coalesce(lower(query) LIKE '%pg_stat_statements%', false)),
l AS (SELECT instance, max(captured_at) AS cur FROM s GROUP BY 1),
c AS (SELECT s.* FROM s JOIN l ON s.instance = l.instance AND s.captured_at = l.cur),
p AS (SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY s.instance, queryid, dbname, username
                                                    ORDER BY captured_at DESC) AS rn
                     FROM s JOIN l ON s.instance = l.instance AND s.captured_at < l.cur) WHERE rn = 1),
j AS (SELECT c.instance, c.queryid, c.dbname, c.username, p.captured_at AS prev_captured_at,
             c.captured_at, p.mean_exec_time AS prev_mean_ms, c.mean_exec_time AS mean_ms,
             CASE WHEN p.mean_exec_time <> 0 THEN
                  round((c.mean_exec_time - p.mean_exec_time) * 100 / p.mean_exec_time, 1) END AS pct_change,
             c.calls - p.calls AS calls_delta
      FROM c JOIN p USING (instance, queryid, dbname, username)
      WHERE c.calls > p.calls AND abs(c.mean_exec_time - p.mean_exec_time) > 20)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY instance
               ORDER BY abs(pct_change) DESC NULLS LAST, queryid) AS INT) AS rank FROM j)
WHERE rank <= 15
"""


def statement_waits(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top statements by total time, left-joined to the waits their sessions
    were sampled in."""
    rows = latest_snapshot(spark, base).where(F.col("calls") > 5)
    top = _ranked(rows, [F.col("total_exec_time").desc()], n)
    samples = read_table(spark, base, "activity_samples").where(
        (F.col("state") == "active") & F.col("queryid").isNotNull()
        & F.col("wait_event_type").isNotNull())
    per_wait = samples.groupBy("instance", "queryid",
                               F.concat_ws(":", "wait_event_type", "wait_event").alias("wait")) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_query = per_wait.groupBy("instance", "queryid").agg(
        F.sum("n").alias("wait_samples"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("wait"))).alias("_top"))
    return top.join(per_query, ["instance", "queryid"], "left").select(
        "instance", "rank", "queryid", "calls",
        round_half_up("total_exec_time", 2).alias("total_ms"),
        F.coalesce("wait_samples", F.lit(0)).cast("long").alias("wait_samples"),
        F.col("_top.wait").alias("top_wait"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("top_wait_samples"))


STATEMENT_WAITS_SQL = _LATEST_SQL + """,
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY total_exec_time DESC, queryid) AS rank
                     FROM s WHERE calls > 5) WHERE rank <= 10),
w AS (SELECT instance, queryid, concat_ws(':', wait_event_type, wait_event) AS wait, count(*) AS n
      FROM activity_samples WHERE state = 'active' AND queryid IS NOT NULL AND wait_event_type IS NOT NULL
      GROUP BY ALL),
q AS (SELECT instance, queryid, sum(n) AS wait_samples, arg_min(wait, (-n, wait)) AS top_wait,
             max(n) AS top_wait_samples FROM w GROUP BY ALL)
SELECT t.instance, CAST(t.rank AS INT) AS rank, t.queryid, t.calls, round(t.total_exec_time, 2) AS total_ms,
       CAST(coalesce(q.wait_samples, 0) AS BIGINT) AS wait_samples, q.top_wait,
       CAST(coalesce(q.top_wait_samples, 0) AS BIGINT) AS top_wait_samples
FROM t LEFT JOIN q USING (instance, queryid)
"""


STATEMENT_DELTAS_SQL = """
WITH p AS (SELECT *, lag(captured_at) OVER w AS previous_at, lag(calls) OVER w AS p_calls,
                  lag(total_exec_time) OVER w AS p_time, lag(rows) OVER w AS p_rows,
                  lag(shared_blks_hit) OVER w AS p_hit, lag(shared_blks_read) OVER w AS p_read,
                  lag(temp_blks_written) OVER w AS p_temp, lag(wal_bytes) OVER w AS p_wal
           FROM (SELECT DISTINCT * FROM statement_stats)
           WINDOW w AS (PARTITION BY instance, queryid, dbname, username ORDER BY captured_at)),
f AS (SELECT *, previous_at IS NULL OR calls < p_calls AS fresh FROM p)
SELECT instance, queryid, dbname, username, captured_at, previous_at,
       coalesce(calls < p_calls, false) AS reset,
       CASE WHEN fresh THEN calls ELSE calls - p_calls END AS calls_delta,
       CASE WHEN fresh THEN total_exec_time ELSE total_exec_time - p_time END AS total_exec_time_delta,
       CASE WHEN fresh THEN rows ELSE rows - p_rows END AS rows_delta,
       CASE WHEN fresh THEN shared_blks_hit ELSE shared_blks_hit - p_hit END AS shared_blks_hit_delta,
       CASE WHEN fresh THEN shared_blks_read ELSE shared_blks_read - p_read END AS shared_blks_read_delta,
       CASE WHEN fresh THEN temp_blks_written ELSE temp_blks_written - p_temp END AS temp_blks_written_delta,
       CASE WHEN fresh THEN wal_bytes ELSE wal_bytes - p_wal END AS wal_bytes_delta
FROM f
"""
