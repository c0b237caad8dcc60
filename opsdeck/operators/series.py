"""Time-series operators: values at evaluation instants, previous sample,
and runs of consecutive instants.

Series can be very long (one server scraped every 15 s for years, or one hot
series holding a large share of all samples), so nothing here puts a whole
series into one window partition: the next sample comes from windows over
(series, block of time), the previous one from windows over (series, day) with a
carry from the day before, and runs are found from their start and end instants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def series_id(cols: Sequence[str]) -> Column:
    """One exact text key for a series whose label columns may be null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def first_instant(us: Column, step_s: int) -> Column:
    """Number of the first grid instant (a multiple of ``step_s`` since the epoch) at or after ``us``."""
    return F.ceil(us / F.lit(step_s * MICROS)).cast("long")


def instants(first: Column, last: Column, step_s: int) -> Column:
    """One row per grid instant from number ``first`` to ``last``, both included; none if first > last."""
    return F.explode(F.when(first <= last, F.transform(
        F.sequence(first, last), lambda k: F.timestamp_micros(k * F.lit(step_s * MICROS)))))


def with_next(samples: DataFrame, keys: Sequence[str], within_s: int) -> DataFrame:
    """Keys, ts, value and ``next``: the next sample of the series by time and value, if there is one
    at most ``within_s`` seconds later (later ones can appear too).

    Windows cover a series and a block of time, so no series has to fit into one task.  Samples
    just after a block's start are copied into the block before, as candidates for ``next``.
    """
    block = 12 * within_s * MICROS
    us = F.unix_micros("ts")
    home = F.floor(us / F.lit(block))
    early = F.floor((us - F.lit(within_s * MICROS)) / F.lit(block))
    order = Window.partitionBy(*keys, "_block").orderBy("ts", "value")
    return samples.select(*keys, "ts", "value", F.explode(F.array_distinct(F.array(home, early))).alias("_block")) \
        .select(*keys, "ts", "value", F.lead(F.struct("ts", "value")).over(order).alias("next"),
                (F.col("_block") == home).alias("_home")) \
        .where("_home").drop("_home")


def values_at_instants(samples: DataFrame, keys: Sequence[str], step_s: int, lookback_s: int,
                       include_lower: bool, where: Column | None = None) -> DataFrame:
    """Per series key and instant t: the latest sample with ts <= t within the lookback (equal ts:
    larger value).  Returns keys, t, ts, value.

    A sample serves the instants up to the next sample of its series, so each instant comes
    from one row.  ``where`` keeps only values that meet it; they still hide earlier values.
    """
    rows = with_next(samples, keys, lookback_s)
    if where is not None:
        rows = rows.where(where)
    us = F.unix_micros("ts")
    limit = us + F.lit(lookback_s * MICROS)
    # Without the lower bound t < ts + lookback, else t <= ts + lookback.
    last = first_instant(limit + 1 if include_lower else limit, step_s) - 1
    last = F.least(last, first_instant(F.unix_micros("next.ts"), step_s) - 1)
    return rows.select(*keys, instants(first_instant(us, step_s), last, step_s).alias("t"), "ts", "value")


def increases_at_instants(samples: DataFrame, keys: Sequence[str], step_s: int, range_s: int) -> DataFrame:
    """Keys, t, ``increase`` and ``rate`` (per second) of counters over the ``range_s`` seconds up to each
    instant t.  A drop is a reset: the new value counts whole.  Instants with fewer than two
    samples have no row; a rate over no time is null.

    The pairs of neighbouring samples inside a range cover all its samples, so one pass over pairs
    gives the sum as well as the first and last time.
    """
    rows = with_next(samples, keys, range_s).where("next is not null")
    value, following = F.col("value"), F.col("next.value")
    last = first_instant(F.unix_micros("ts") + F.lit(range_s * MICROS), step_s) - 1
    pairs = rows.select(*keys, instants(first_instant(F.unix_micros("next.ts"), step_s), last, step_s).alias("t"),
                        "ts", F.col("next.ts").alias("until"),
                        F.when(following >= value, following - value).otherwise(following).alias("added"))
    seconds = (F.unix_micros(F.max("until")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)
    return pairs.groupBy(*keys, "t").agg(F.sum("added").alias("increase"), seconds.alias("_s")) \
        .select(*keys, "t", "increase", F.try_divide(F.col("increase"), F.col("_s")).alias("rate"))


def previous_in_order(df: DataFrame, key: str, order_cols: Sequence[str],
                      carry_cols: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``prev_<c>`` for every order and carry column: the values of the
    previous row of the same ``key`` in ``order_cols`` order.

    Windows are partitioned by (key, chunk) - for instance a day - so a hot
    key is spread over many tasks.  The first row of a chunk takes the last
    row of the nearest earlier chunk of its key, from a table with one row
    per (key, chunk).
    """
    cols = list(order_cols) + [c for c in carry_cols if c not in order_cols]
    framed = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    lagged = framed.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                           (F.row_number().over(w) == 1).alias("_first"))
    last = framed.groupBy(key, "_chunk").agg(F.max(F.struct(*cols)).alias("_last"))
    carry = last.select(key, "_chunk", F.lag("_last").over(
        Window.partitionBy(key).orderBy("_chunk")).alias("_carry"))
    joined = lagged.join(carry, [key, "_chunk"], "left")
    out = joined.select(
        *[c for c in framed.columns if c != "_chunk"],
        *[F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}"))
          .alias(f"prev_{c}") for c in cols])
    return out


def running_max_in_order(df: DataFrame, key: str, order_cols: Sequence[str], value: Column,
                         chunk: Column, out_col: str) -> DataFrame:
    """``out_col`` = the largest ``value`` over the rows of the same ``key``
    up to and including this one in ``order_cols`` order (nulls ignored).

    Windows cover (key, chunk) only; each chunk also takes the largest value
    of the earlier chunks of its key from a table with one row per chunk, so
    a key with a large share of the rows is spread over many tasks.  The
    chunk must not decrease along the order (a day of the order time)."""
    framed = df.withColumn("_chunk", chunk).withColumn("_v", value)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = framed.withColumn("_local", F.max("_v").over(w))
    carry = framed.groupBy(key, "_chunk").agg(F.max("_v").alias("_cmax")) \
        .withColumn("_carry", F.max("_cmax").over(
            Window.partitionBy(key).orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1))) \
        .select(key, "_chunk", "_carry")
    return local.join(carry, [key, "_chunk"], "left") \
        .withColumn(out_col, F.greatest("_local", "_carry")) \
        .drop("_chunk", "_v", "_local", "_carry")


def runs(holding: DataFrame, keys: Sequence[str], step_s: int) -> DataFrame:
    """Maximal runs of consecutive grid instants in ``holding`` (keys, t; repeats do no harm).

    Every instant also marks the one after it.  Where only one of the two marks stands, a run
    starts or has just ended; all other instants cancel out in an aggregation that combines
    before the shuffle.  Windows only see those edges, two per run.  Returns keys, first, last.
    """
    step = F.expr(f"INTERVAL {step_s} SECONDS")
    marks = F.array(F.struct(F.col("t"), F.lit(True).alias("holds")),
                    F.struct((F.col("t") + step).alias("t"), F.lit(False).alias("holds")))
    edges = holding.select(*keys, F.inline(marks)).groupBy(*keys, "t").agg(
        F.bool_and("holds").alias("starts"), F.bool_or("holds").alias("holds")) \
        .where(F.col("starts") == F.col("holds"))
    following = F.lead("t").over(Window.partitionBy(*keys).orderBy("t"))
    return edges.select(*keys, "starts", F.col("t").alias("first"), (following - step).alias("last")) \
        .where("starts").drop("starts")
