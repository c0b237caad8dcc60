"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so a run is one scan
without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import textcols

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "with", "for", "was", "this", "are",
    "der", "die", "das", "und", "ist", "den", "von", "mit", "nicht", "ein", "eine", "zu",
    "de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "que", "qui", "dans", "est",
    "el", "los", "las", "y", "del", "por", "con", "para", "se", "no", "al", "es",
]

# measure, least value, greatest value (None: no bound).  A document is kept if
# all its measures lie within the bounds.
THRESHOLDS = [
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
    ("exclaimed_word_share", None, 0.5),
]


def measure(docs: DataFrame, text_col: str = "text", hash_bits: int = 64) -> DataFrame:
    """Add a struct column ``measures`` to ``docs``.

    A null or empty text has no words: its counts are 0 and its ratios null.
    Windows of three words are compared by at most ``hash_bits`` bits of a hash, and equal ones by their words.  Columns of ``docs``
    stay as they are, whatever their names, except one named ``measures``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = docs.select(F.struct("*").alias("row"), text.alias("text"),
                       textcols.words(text, textcols.BLANKS).alias("words"))
    # A window's key holds its hash in the upper bits and its position in the lower ones,
    # so sorting plain numbers brings equal windows together.
    windows = F.slice(F.arrays_zip(
        F.col("words"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
        F.slice("words", 3, F.greatest(F.size("words"), F.lit(1)))),
        1, F.greatest(F.size("words") - 2, F.lit(0)))
    step = step.withColumn("mask", F.expr(f"-shiftleft(1L, greatest(length(bin(size(words))), {64 - hash_bits}))"))
    step = step.withColumn("keys", F.sort_array(F.transform(windows, lambda w, i: F.xxhash64(w)
                           .bitwiseAND(F.col("mask")).bitwiseOR(i.cast("long")))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.col("mask")) == 0, F.lit(False))

    def position(key: Column) -> Column:
        return key.bitwiseAND(F.bitwise_not("mask"))

    def window(key: Column) -> Column:
        return F.slice("words", position(key).cast("int") + 1, 3)

    repeated = F.filter("keys", lambda k, i: same(F.get("keys", i + 1), k)
                        | same(F.get("keys", i - 1), k))
    # Different windows with one hash are rare.  Texts that have them sort their windows by the words themselves.
    clash = F.size(F.filter("keys", lambda k, i: same(F.get("keys", i + 1), k)
                            & (window(k) != window(F.get("keys", i + 1))))) > 0
    by_words = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.cast("long").alias("i"))))
    step = step.withColumn("clash", clash).withColumn("sorted", F.when(F.col("clash"), by_words))
    exact = F.filter("sorted", lambda s, i: F.coalesce(F.get("sorted", i + 1)["w"] == s["w"], F.lit(False))
                     | F.coalesce(F.get("sorted", i - 1)["w"] == s["w"], F.lit(False)))
    step = step.withColumn("at", F.sort_array(F.when(F.col("clash"), F.transform(exact, lambda s: s["i"]))
                                              .otherwise(F.transform(repeated, position))))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, b: a + b)
    step = step.withColumn("lines", F.filter(F.split("text", "\n"),
                                             lambda s: s.rlike(r"[^\x20\x09-\x0D]")))
    n_words = F.size("words").cast("long")
    counts = step.select("row", "words", F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))
        .cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.endswith("!!"))).cast("long").alias("n_exclaimed"),
    ).alias("n"))

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(f"n.{part}"), F.col(f"n.{whole}"))

    return counts.select("row.*", F.struct(
        "n.*",
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_exclaimed", "n_words").alias("exclaimed_word_share"),
    ).alias("measures"))


def within(thresholds: Sequence[tuple[str, float | None, float | None]],
           measures: str = "measures") -> Column:
    """Compile a table of thresholds into one boolean; a null measure fails no rule."""
    verdict = F.lit(True)
    for name, least, greatest in thresholds:
        value = F.col(f"{measures}.{name}")
        if least is not None:
            verdict = verdict & F.coalesce(value >= least, F.lit(True))
        if greatest is not None:
            verdict = verdict & F.coalesce(value <= greatest, F.lit(True))
    return verdict


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document.  Documents of under 50 words, or with
    over half their words in repeated three-word windows, fail whatever the rules say."""
    docs = measure(textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n = F.col("measures")
    failed = (n["n_words"] < 50) | (n["n_repeat_words"] * 100 > n["n_words"] * 50)
    return docs.select(
        "doc_id", *[n[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words")],
        failed.alias("base_failed"), (~failed & within(THRESHOLDS)).alias("kept"))
