"""Tables stored by day, whose versions are lists of day folders.

A new version lists the folders it keeps again and writes only those that change, so its cost follows the change and
not the table.  No folder is written over or removed, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from opsdeck.sources.sinks import read_if_exists

# One row for each day folder, and one without a folder for the version itself, whose rows are those purged.
LISTED = "day date, folder string, rows long, version long"


def _listed(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, list[Row]]:
    """A version (the newest, unless named; 0 if there is none) and its day folders."""
    every = read_if_exists(spark, f"{root}/versions", LISTED)
    if every is None:
        return 0, []
    if version is None:
        version = every.agg(F.max("version")).first()[0]
    return version, every.where((F.col("version") == version) & F.col("folder").isNotNull()).collect()


def _write_days(rows: DataFrame, root: str, time_col: str, tasks_per_day: int) -> list[tuple]:
    """Write ``rows`` into day folders of their own; returns the day, folder and number of rows of each."""
    folder = f"{root}/data/{uuid.uuid4().hex}"
    rows.withColumn("_day", F.to_date(time_col)) \
        .repartition("_day", F.pmod(F.xxhash64(*rows.columns), F.lit(tasks_per_day))) \
        .write.partitionBy("_day").parquet(folder)
    written = read_if_exists(rows.sparkSession, folder, "_day date")
    return [(r[0], f"{folder}/_day={r[0] or '__HIVE_DEFAULT_PARTITION__'}", r[1])
            for r in written.groupBy("_day").agg(F.count(F.lit(1))).collect()]


def _list_version(spark: SparkSession, root: str, version: int, days: list[tuple], purged: int) -> None:
    spark.createDataFrame([(*d, version) for d in [*days, (None, None, purged)]], LISTED).coalesce(1) \
        .write.mode("append").parquet(f"{root}/versions")


def add_rows(rows: DataFrame, root: str, time_col: str, tasks_per_day: int = 8) -> None:
    """Write the next version of the table at ``root``: what it holds, and ``rows``."""
    version, days = _listed(rows.sparkSession, root)
    added = _write_days(rows, root, time_col, tasks_per_day)
    _list_version(rows.sparkSession, root, version + 1, [tuple(d)[:3] for d in days] + added, 0)


def read_version(spark: SparkSession, root: str, schema, version: int | None = None) -> DataFrame:
    """Rows of a version, the newest unless named."""
    folders = [d.folder for d in _listed(spark, root, version)[1]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def purge_before(spark: SparkSession, root: str, schema, time_col: str, cutoff: dt.datetime,
                 tasks_per_day: int = 8) -> int:
    """Write the next version without the rows before ``cutoff`` and those without a time.  Only the day that the
    cutoff cuts is read and written again.  Returns the number of rows purged, which the version records too."""
    version, days = _listed(spark, root)
    instant = F.lit(cutoff).cast("timestamp")
    first, whole = spark.range(1).select(F.to_date(instant), F.date_trunc("day", instant) == instant).first()
    kept = [tuple(d)[:3] for d in days if d.day and (d.day > first or (whole and d.day == first))]
    cut = [d.folder for d in days if d.day == first and not whole]
    if cut:
        rows = spark.read.schema(schema).parquet(*cut).where(F.col(time_col) >= instant)
        kept += _write_days(rows, root, time_col, tasks_per_day)
    purged = sum(d.rows for d in days) - sum(d[2] for d in kept)
    _list_version(spark, root, version + 1, kept, purged)
    return purged
