"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for outer white space (Spark's trim removes only blanks).
_OUTER_WS = r"^\s+|\s+$"


def strip(c) -> Column:
    """Remove outer white space of any kind."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def clean_lower(c) -> Column:
    """Trim and lower-case a label such as a status or an environment."""
    return F.lower(strip(c))


def clean_upper(c) -> Column:
    """Trim and upper-case a label such as a log level."""
    return F.upper(strip(c))


def round_half_up(c, digits: int) -> Column:
    """Spark's ``round`` rounds half away from zero, as the reports require."""
    return F.round(_col(c), digits)


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive substring test that treats a null text as no match."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))


def not_monitor_statement(query_col="query") -> Column:
    """Excludes the monitor's own statement; a null text is kept."""
    return ~contains_ci(query_col, "pg_stat_statements")


def pct(part, whole, digits: int) -> Column:
    """100 * part / whole rounded half up; null when whole is 0 or null."""
    return F.round(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), digits)


def decimal_pct(part, whole, digits: int, precision: int) -> Column:
    """Exact decimal percentage, rounded half up, as DECIMAL(precision, digits)."""
    num = _col(part).cast("decimal(38,0)") * F.lit(100)
    return F.round(F.try_divide(num, _col(whole).cast("decimal(38,0)")), digits) \
        .cast(f"decimal({precision},{digits})")


def trunc_seconds(c) -> Column:
    return F.date_trunc("second", _col(c))


def seconds_between(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def minute_ceil(c) -> Column:
    """Smallest whole UTC minute at or after the instant."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(
        F.ceil(micros / F.lit(60_000_000)).cast("long") * F.lit(60_000_000))


def floor_to(c, seconds: int) -> Column:
    """Round an instant down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def wait_label(type_col="wait_event_type", event_col="wait_event") -> Column:
    """``type:event``, or CPU when the session waits on nothing."""
    return F.when(_col(type_col).isNull(), F.lit("CPU")) \
        .otherwise(F.concat_ws(":", _col(type_col), _col(event_col)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
