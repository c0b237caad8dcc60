"""Secret scans: credentials found by format, and random strings found by their letters.

Two first-order Markov models of characters are trained, one on random strings and one on
the ordinary words of the corpus and on paths and identifiers made of them.  A long token counts as a secret
if the random model explains it better, by the mean log-likelihood ratio of its pairs of
characters.  How much better is set for each length on ordinary tokens kept out of the training, so that
one in a thousand of them passes.  Training counts pairs with an aggregation; scoring is one column expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import textcols

KINDS = ["assign", "access", "hex", "random"]

# A credential's name, an assignment sign and the value (group 1).
ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Bounds of the training sample: documents read for ordinary words, and random strings made.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 5_000, 5_000
# Shortest tokens of the length classes with a threshold of their own, the lowest threshold of all, and the share of
# held-out ordinary tokens that a threshold lets pass.
LENGTHS = [12, 20, 32]
LEAST_THRESHOLD, FALSE_SHARE = 0.5, 0.001


class Model(NamedTuple):
    """Log-likelihood ratio (random over ordinary) of each pair of characters, and the mean ratio from which a token of
    each length class counts as random."""
    ratios: list[float]
    thresholds: list[float]


def format_spans(text: Column) -> Column:
    """Spans of named credentials, access keys and long hexadecimal strings."""
    return F.concat(
        textcols.match_spans(text, ASSIGN, 0, lambda hit: F.length(
            F.regexp_extract(hit, ASSIGN, 1)) >= 12),
        textcols.match_spans(text, ACCESS, 1),
        textcols.match_spans(text, HEX, 2))


def random_strings(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled examples of secrets: digests of numbers, as base 64 text with and without
    signs, and in upper-case hexadecimal."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    return spark.range(rows).select(
        F.when(F.col("id") % 3 == 0, coded)
        .when(F.col("id") % 3 == 1, F.regexp_replace(coded, "[+/=]", ""))
        .otherwise(F.upper(digest)).alias("token"))


def pair_counts(tokens: DataFrame) -> dict[tuple[str, str], int]:
    """How often each pair of neighbouring characters occurs: at most one row per pair."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1),
                        lambda i: F.substring(F.col("token"), i, F.lit(2)))
    rows = tokens.where(F.length("token") > 1).select(F.explode(pairs).alias("pair")) \
        .groupBy("pair").count().collect()
    return {(r.pair[0], r.pair[1]): r["count"] for r in rows}


def transition_logs(counts: dict[tuple[str, str], int]) -> list[float]:
    """Log probability of each character after each other one, with one added to all counts."""
    table = []
    for a in ALPHABET:
        total = sum(counts.get((a, b), 0) for b in ALPHABET) + len(ALPHABET)
        table += [math.log((counts.get((a, b), 0) + 1) / total) for b in ALPHABET]
    return table


def ordinary_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """Labelled examples of other tokens: the words of the texts, without the credentials that formats find there, and
    every four words joined as a path, a name in camel case, a name with underscores or a constant."""
    plain = F.regexp_replace(F.regexp_replace(text_col, ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    tokens = F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{2,}"), F.lit(0))

    def joined(start: Column) -> Column:
        part = F.slice("words", start, F.lit(4))
        kind = F.pmod(F.floor(start / 4), F.lit(4))
        return F.when(kind == 0, F.concat(F.lit("/"), F.lower(F.array_join(part, "/")))) \
            .when(kind == 1, F.array_join(F.transform(part, F.initcap), "")) \
            .when(kind == 2, F.lower(F.array_join(part, "_"))).otherwise(F.upper(F.array_join(part, "_")))

    words = docs.select(tokens.alias("tokens"), F.regexp_extract_all(plain, F.lit("[A-Za-z]{2,}[0-9]?"), F.lit(0)).alias("words"))
    made = F.when(F.size("words") >= 4, F.transform(F.sequence(F.lit(1), F.size("words") - 3, F.lit(4)), joined)) \
        .otherwise(F.expr("cast(array() as array<string>)"))
    return words.select(F.explode(F.concat("tokens", made)).alias("token"))


def train(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS,
          strings: int = SAMPLE_STRINGS) -> Model:
    """Both models, from a sample of about ``documents`` texts and ``strings`` random strings.

    A fifth of the ordinary tokens sets the thresholds and trains nothing.  Without any text all ordinary
    pairs are equally likely."""
    sample = textcols.hash_sample(docs.select(F.col(text_col).alias("text")), "text",
                                  textcols.sample_rate(docs, documents))
    ordinary = textcols.written(ordinary_tokens(sample, "text").distinct())
    held_out = F.pmod(F.xxhash64("token"), F.lit(5)) == 0
    secret = transition_logs(pair_counts(random_strings(docs.sparkSession, strings)))
    ratios = [a - b for a, b in zip(secret, transition_logs(pair_counts(ordinary.where(~held_out))))]
    passed = ordinary.where(held_out & (F.length("token") >= LENGTHS[0])).groupBy(length_class(F.length("token")).alias("c")) \
        .agg(F.percentile_approx(randomness(F.col("token"), ratios), 1 - FALSE_SHARE, 100_000).alias("score")).collect()
    found = {r.c: r.score for r in passed}
    return Model(ratios, [max(LEAST_THRESHOLD, found.get(c, 0.0)) for c in range(len(LENGTHS))])


def length_class(length: Column) -> Column:
    return sum((length >= least).cast("int") for least in LENGTHS[1:])


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the pairs of a token's characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def place(i: Column) -> Column:
        return F.call_function("instr", F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1

    total = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda acc, i: acc
                        + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))
    return total / (F.length(token) - 1)


def is_random(token: Column, model: Model) -> Column:
    """Whether a token of at least ``LENGTHS[0]`` characters is a random string.  One of the shortest class needs a digit
    and a letter, as nearly all random strings have."""
    length = F.length(token)
    likely = (length >= LENGTHS[1]) | (token.rlike("[0-9]") & token.rlike("[A-Za-z]"))
    limit = F.get(F.array(*map(F.lit, model.thresholds)), length_class(length))
    return likely & (randomness(token, model.ratios) > limit)


def find_secrets(docs: DataFrame, text_col: str = "text", model: Model | None = None) -> DataFrame:
    """Add a column ``spans``: start, kind (position in ``KINDS``) and end of every secret, in
    code points.  Null and empty texts have none.  Random strings that overlap
    a credential found by its format are not reported again."""
    model = model or train(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"),
                       format_spans(text).alias("base"))
    random = textcols.match_spans(F.col("text"), TOKEN, 3, lambda hit: is_random(hit, model))
    rows = rows.select("row", "base", random.alias("more"))
    return rows.select("row.*", F.concat("base", textcols.apart_from(F.col("more"), F.col("base")))
                       .alias("spans"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of those found by format."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < 3)
    return find_secrets(docs).select(
        "doc_id", *[textcols.count_kind(spans, k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(textcols.spans_text(base, KINDS), 256).alias("base_sha256"),
        textcols.spans_text(spans, KINDS).alias("spans"))
