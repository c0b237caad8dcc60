"""Ranking operators: top-n per group, latest row per key, and global row
numbers that do not funnel a hot group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdeck.session import shared_dir


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a partial WindowGroupLimit before the
    shuffle, so each task forwards at most ``n`` rows per group; a group that
    holds a third of the input still moves only ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)) \
        .where(F.col(rank_col) <= n) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Global top-k (TakeOrderedAndProject: per-partition heaps, no full
    sort), numbered 1..k over the k surviving rows."""
    limited = df.orderBy(*order).limit(k)
    return top_n_per_group(limited.withColumn("_g", F.lit(0)), ["_g"], order, k,
                           rank_col).drop("_g")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per key: the values of the row with the largest ``order_cols``.

    Written as ``max(struct(order..., values...))`` so it runs as a partial
    (map-side) aggregate: a hot key is combined in every task before the
    shuffle instead of being sorted in one.
    """
    fields = list(order_cols) + [c for c in value_cols if c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(prefix + c) for c in fields])


def _ranged(df: DataFrame, parts: int, order: Sequence[Column]) -> DataFrame:
    """Range-partitioned rows with their partition number, stored once.

    Range boundaries come from a sample and can differ between two plans over the same
    rows, so numbering and counting must both read this stored copy.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(parts, *order) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: Sequence[Column], col_name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` across the whole table.

    A window without a partition would pull every row into one task.  Instead
    the rows are range-partitioned on the order, numbered inside each range,
    and shifted by the row counts of the earlier ranges (a table with one row
    per range).
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, parts, order)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part") \
        .withColumn(col_name, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_part", "_local", "_offset")


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       col_name: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """Row number inside each group, where a group may be huge.

    Rows are range-partitioned on (keys, order), so a hot group spreads over
    many tasks; each task numbers its rows per group, and a small table of
    per-(range, group) counts supplies the offset of every range.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = _ranged(df, parts, [*key_cols, *order])
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order)))
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    off = offsets.select(F.col("_part").alias("_opart"),
                         *[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    cond = [local["_part"] == off["_opart"]] + \
        [local[k].eqNullSafe(off[f"_o_{k}"]) for k in keys]
    return local.join(off, cond) \
        .withColumn(col_name, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_part", "_local", "_offset", "_opart", *[f"_o_{k}" for k in keys])
