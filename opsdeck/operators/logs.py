"""Log selection and metric conversion as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_logs(logs: DataFrame, labels: dict | None = None, contains=(), regex=(),
                excludes=(), template: str | None = None, line_col: str = "message") -> DataFrame:
    """Label selectors, then chained line filters, then an optional output
    template.

    ``labels`` maps a column to an exact value, or to ``("=~", pattern)`` for
    a regular expression matched against the whole value.  ``contains`` and
    ``regex`` keep lines holding every substring or matching every pattern;
    ``excludes`` drops lines holding any of its substrings.  ``template``
    rewrites the line from columns written as ``{column}``.
    """
    out = logs
    for col, want in (labels or {}).items():
        if isinstance(want, tuple) and want[0] == "=~":
            out = out.where(F.col(col).rlike(f"^(?:{want[1]})$"))
        else:
            out = out.where(F.col(col) == F.lit(want))
    for text in contains:
        out = out.where(F.col(line_col).contains(text))
    for pattern in regex:
        out = out.where(F.col(line_col).rlike(pattern))
    for text in excludes:
        out = out.where(~F.col(line_col).contains(text))
    if template:
        names = re.findall(r"\{(\w+)\}", template)
        fmt = re.sub(r"\{\w+\}", "%s", template.replace("%", "%%"))
        out = out.withColumn("line", F.format_string(fmt, *[F.col(n) for n in names]))
    return out


def to_metrics(df: DataFrame, labels: list[str], values: dict[str, str],
               prefix: str = "") -> DataFrame:
    """Samples from a query result: one row per input row and value column,
    with the metric name, its kind (gauge or counter), the label map and the
    value as double."""
    label_map = F.map_from_arrays(
        F.array(*[F.lit(c) for c in labels]),
        F.array(*[F.col(c).cast("string") for c in labels]))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(prefix + c).alias("metric"), F.lit(kind).alias("kind"),
                 F.col(c).cast("double").alias("value"))
        for c, kind in values.items()]))
    return df.select(label_map.alias("labels"), stacked.alias("s")) \
        .select("s.metric", "s.kind", "labels", "s.value")
