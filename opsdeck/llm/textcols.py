"""Column expressions shared by the text operators: words, ASCII lower case,
and the positions of regular-expression matches.  All run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.session import shared_dir

# Runs of these characters separate words.
BLANKS = r"[\x20\x09-\x0D]+"
# Separators where only ASCII letters, digits and all non-ASCII characters form words.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPAN = "struct<start:long,kind:int,end:long>"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, for results
    that several later steps read or that cost much to compute again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does that for pure ASCII texts and is
    much faster there; other texts go through ``translate``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)) \
        .otherwise(F.translate(text, upper, upper.lower()))


def words(text: Column, separators: str) -> Column:
    """The words of ``text`` between separators; none for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``.
    A null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def match_spans(text: Column, pattern: str, kind: int, accept=None,
                gate: str | None = None) -> Column:
    """Start and end (code points, end exclusive) of every leftmost
    non-overlapping match, as an array of ``SPAN`` structs.

    Spark has no function that gives match positions, so the text is split at
    the matches and the lengths of gaps and matches are summed.  ``accept``
    maps a matched string to a boolean; matches it refuses are dropped after
    matching.  Texts without a match of ``gate`` (by default the pattern itself) have no
    spans and cost one search.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     no_spans().alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = part["hit"].isNotNull()
        if accept is not None:
            keep = keep & accept(part["hit"])
        return F.struct(end.alias("at"),
                        F.when(keep, F.array_append(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    return F.when(text.rlike(gate or pattern),
                  F.aggregate(found, start, step, lambda acc: acc["spans"])).otherwise(no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def sample_rate(df: DataFrame, rows: int) -> float:
    """The share of rows to keep so that about ``rows`` remain."""
    return min(1.0, rows / max(df.count(), 1))


def hash_sample(df: DataFrame, column: str, rate: float | Column) -> DataFrame:
    """The rows whose hashed column falls in the lowest ``rate`` of all hashes."""
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(column)), F.lit(steps)) < F.lit(rate) * steps)


def spans_text(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
