"""Migration helpers: converting source-database column types to the target
model, and comparing a source with its copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdeck.session import new_output_dir
from opsdeck.sources.tables import read_distinct

# Source column types understood by convert_types, and what they become.
#   tinyint(1)        -> boolean, true only for 1
#   date              -> date, zero dates become null
#   datetime          -> instant, read as wall time in the source zone
#   timestamp         -> instant, read as wall time in the source zone
#   varchar(n)/char(n)/text -> string, length limit dropped
#   decimal(p,s)      -> decimal(p,s)
#   int/bigint        -> int/bigint
ZERO_DATE = r"^0000-00-00"


def _convert(col: Column, source_type: str, zone: str) -> Column:
    t = source_type.strip().lower()
    if t.startswith("tinyint(1)"):
        return F.when(col.isNull(), None).otherwise(col.cast("string") == F.lit("1"))
    if t == "date":
        return F.when(col.rlike(ZERO_DATE), None).otherwise(F.try_to_timestamp(
            col, F.lit("yyyy-MM-dd"))).cast("date")
    if t.startswith("datetime") or t.startswith("timestamp"):
        wall = F.when(col.rlike(ZERO_DATE), None).otherwise(
            F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")))
        return F.to_utc_timestamp(wall, zone)
    if t.startswith("varchar") or t.startswith("char") or t == "text":
        return col.cast("string")
    if t.startswith("decimal"):
        return col.try_cast(t)
    if t in ("int", "integer", "smallint", "mediumint"):
        return col.try_cast("int")
    if t == "bigint":
        return col.try_cast("bigint")
    if t.startswith("tinyint"):
        return col.try_cast("smallint")
    raise ValueError(f"unsupported source type {source_type!r}")


def reconcile(source: DataFrame, target: DataFrame, *, sums=(), times=(),
              recent_col: str | None = None) -> DataFrame:
    """Compare a table with its copy: row counts, sums rounded to 2 decimals,
    minimum and maximum of time columns, column types, and (when
    ``recent_col`` is given) the source rows newer than the copy's newest
    row.  One row per check: check, source, target (as text) and match."""
    def profile(df):
        aggs = [F.count(F.lit(1)).cast("string").alias("rows")]
        aggs += [F.round(F.sum(c), 2).cast("string").alias(f"sum_{c}") for c in sums]
        aggs += [F.min(c).cast("string").alias(f"min_{c}") for c in times]
        aggs += [F.max(c).cast("string").alias(f"max_{c}") for c in times]
        return df.agg(*aggs)

    names = ["rows"] + [f"sum_{c}" for c in sums] + [f"min_{c}" for c in times] + \
        [f"max_{c}" for c in times]

    def stacked(df, side):
        return profile(df).select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check"), F.col(n).alias(side)) for n in names]))
            .alias("kv")).select("kv.check", f"kv.{side}")

    spark = source.sparkSession
    types = spark.createDataFrame(
        [(f"type_{f.name}", f.dataType.simpleString()) for f in source.schema.fields],
        "check string, source string").join(spark.createDataFrame(
            [(f"type_{f.name}", f.dataType.simpleString()) for f in target.schema.fields],
            "check string, target string"), "check", "full_outer")
    checks = stacked(source, "source").join(stacked(target, "target"), "check").unionByName(types)
    if recent_col:
        newest = target.select(F.max(recent_col)).scalar()
        pending = source.where(F.col(recent_col) > newest).agg(
            F.count(F.lit(1)).cast("string").alias("source")) \
            .select(F.lit("rows_not_copied").alias("check"), "source",
                    F.lit("0").alias("target"))
        checks = checks.unionByName(pending)
    return checks.withColumn("match", F.col("source").eqNullSafe(F.col("target")))


def convert_types(df: DataFrame, source_types: dict[str, str],
                  zone: str = "Europe/Madrid") -> DataFrame:
    """Cast every column of a source-database export by its declared source
    type; columns without a declared type pass through."""
    return df.select(*[
        _convert(F.col(c), source_types[c], zone).alias(c) if c in source_types else F.col(c)
        for c in df.columns])


def copy_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Customers and orders against a copy taken on 1 December 2025: rows, money totals, newest row
    and rows not yet copied.  Columns whose type differs between the two sides are written beside it."""
    out = new_output_dir(spark, "copy_reconciliation")
    report = None
    for name, key, total in (("shop_customers", "customer_id", F.lit(None)), ("shop_orders", "order_id", F.col("total"))):
        source = read_distinct(spark, base, name)
        source.where(F.col("created_at") < F.lit("2025-12-01T00:00:00Z").cast("timestamp")) \
            .write.parquet(f"{out}/{name}")
        target = spark.read.parquet(f"{out}/{name}")
        types = reconcile(source.limit(0), target.limit(0)).where("check LIKE 'type_%' AND NOT match")
        types.write.parquet(f"{out}/type_differences/{name}")
        missing = source.join(target.select(key), key, "left_anti").agg(F.count("*").alias("not_copied"))
        part = _totals(source, total, "source").join(_totals(target, total, "target")).join(missing).select(
            F.lit(name).alias("table_name"), "source_rows", "target_rows", "source_total", "target_total",
            "source_last", "target_last", "not_copied",
            ((F.col("source_rows") == F.col("target_rows"))
             & F.col("source_total").eqNullSafe(F.col("target_total"))).alias("matches"))
        report = part if report is None else report.unionByName(part)
    return report


def _totals(df: DataFrame, total, side: str) -> DataFrame:
    """One row: count, exact sum (0 without values; null if the table has no total) and newest row."""
    money = F.lit(None) if "total" not in df.columns else F.coalesce(F.sum(total), F.lit(0))
    return df.agg(F.count("*").alias(f"{side}_rows"), money.cast("decimal(38,2)").alias(f"{side}_total"),
                  F.max("created_at").alias(f"{side}_last"))


COPY_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), cut AS (SELECT TIMESTAMPTZ '2025-12-01 00:00:00+00' AS t)
SELECT 'shop_customers' AS table_name, count(*) AS source_rows, count(*) FILTER (created_at < t) AS target_rows,
       CAST(NULL AS DECIMAL(38,2)) AS source_total, CAST(NULL AS DECIMAL(38,2)) AS target_total,
       max(created_at) AS source_last, max(created_at) FILTER (created_at < t) AS target_last,
       count(*) FILTER (created_at IS NULL OR created_at >= t) AS not_copied,
       count(*) = count(*) FILTER (created_at < t) AS matches FROM shop_customers, cut
UNION ALL
SELECT 'shop_orders', count(*), count(*) FILTER (created_at < t), coalesce(sum(total), 0),
       coalesce(sum(total) FILTER (created_at < t), 0), max(created_at), max(created_at) FILTER (created_at < t),
       count(*) FILTER (created_at IS NULL OR created_at >= t),
       count(*) = count(*) FILTER (created_at < t)
         AND coalesce(sum(total), 0) = coalesce(sum(total) FILTER (created_at < t), 0) FROM o, cut
"""
