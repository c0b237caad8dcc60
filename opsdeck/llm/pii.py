"""Personal data: exact formats, and further candidates chosen by boosted trees.

Two generous generators propose spans that may overlap: anything address-like and
anything number-like.  Features of their format and of the words before them go
to gradient-boosted trees, trained on candidates of the corpus itself: those that
an exact format confirms are the positive examples, and confirmed phone numbers once more as
they are written within a country.  Candidates that no exact format can judge, such as
spelled-out addresses, are no examples.  Thresholds per kind are set on candidates held out
from training.  The trees become one column expression, so finding
and redacting spans is a single scan.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import textcols

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers keep matching linear in long runs; the start condition then
# stands for "at the beginning of a run, or where the last match ended".
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
CARD_LENGTH = r"[0-9](?:[\x20-]?[0-9]){11}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Addresses that spell out the signs, and digits of any number with any usual separators.
ADDRESS_LIKE = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?"
                r"[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++")
SPELLED_OUT = r"[(\[](?:at|dot)[)\]]"
NUMBER_LIKE = r"(?<![A-Za-z0-9.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9])*+(?![A-Za-z0-9])"
CONTEXT = r"(?i)\b(?:phone|tel|call|fax|mobile|mail|contact|card|visa|account|address|host)\b"
CONTEXT_LENGTH = 24
# What marks a number without a plus sign as a possible phone number: a word before it, or groups
# of three, three and four digits.
PHONE_WORD = r"(?i)\b(?:phone|tel|call|fax|mobile)\b"
PHONE_GROUPS = r"^(?:[0-9][\x20.-]?)?\(?[0-9]{3}(?:\)\x20?|[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"

FEATURES = ["length", "digits", "groups", "longest_group", "at", "dots", "plus", "brackets",
            "hyphens", "spaces", "checksum", "context", "phone_word", "phone_groups"]
# Fewest examples of a class to train on, and the precision a threshold must reach on held-out candidates.
LEAST_EXAMPLES, PRECISION = 50, 0.98
CANDIDATE = "array<struct<start:long,kind:int,end:long,x:array<double>>>"


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def valid_ip(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda part: F.regexp_replace(part, "^0+", "")
                    .rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def format_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and phone numbers."""
    return F.concat(
        textcols.match_spans(text, EMAIL, 0),
        textcols.match_spans(text, IP, 1, valid_ip),
        textcols.match_spans(text, CARD, 2, lambda hit: F.length(digits_of(hit)).between(12, 19)
                             & F.call_function("luhn_check", digits_of(hit)), gate=CARD_LENGTH),
        textcols.match_spans(text, PHONE, 3,
                             lambda hit: F.length(digits_of(hit)).between(9, 15)))


def features(text: Column, span: Column) -> Column:
    """Numbers that describe a candidate and the words just before it."""
    hit = F.substring(text, span["start"].cast("int") + 1,
                      (span["end"] - span["start"]).cast("int"))
    lead = F.least(span["start"], F.lit(CONTEXT_LENGTH)).cast("int")
    before = F.substring(text, span["start"].cast("int") + 1 - lead, lead)
    signs = F.regexp_replace(F.regexp_replace(hit, r"(?i)\x20?[(\[]at[)\]]\x20?", "@"),
                             r"(?i)\x20?[(\[]dot[)\]]\x20?", ".")

    def count(pattern: str) -> Column:
        return F.length(signs) - F.length(F.regexp_replace(signs, pattern, ""))

    groups = F.array_remove(F.split(signs, "[^0-9]+"), "")
    digits = digits_of(hit)
    checksum = F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    values = [F.length(signs), F.length(digits), F.size(groups),
              F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), count("@"),
              count(r"\."), count(r"\+"), count("[()]"), count("-"), count(" "),
              checksum.cast("int"), before.rlike(CONTEXT).cast("int"),
              before.rlike(PHONE_WORD).cast("int"), hit.rlike(PHONE_GROUPS).cast("int")]
    return F.array(*[v.cast("double") for v in values])


def candidates(text: Column) -> Column:
    """Proposed spans with their kind and features."""
    def described(spans: Column) -> Column:
        def one(s: Column) -> Column:
            x = features(text, s)
            number = F.when(F.get(x, F.lit(5)) == 3, 1).when(F.get(x, F.lit(1)) >= 12, 2).otherwise(3)
            return F.struct(s["start"], F.when(s["kind"] == 0, 0).otherwise(number).alias("kind"),
                            s["end"], x.alias("x"))
        return F.transform(spans, one)

    return described(F.concat(textcols.match_spans(text, ADDRESS_LIKE, 0),
                              textcols.match_spans(text, NUMBER_LIKE, 3))).cast(CANDIDATE)


def tree_column(tree: str, x: Column) -> Column:
    """One regression tree, as Spark prints it, as nested CASE expressions."""
    lines = [line.strip() for line in tree.splitlines() if "feature" in line or "Predict" in line]

    def node() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        lines.pop(0)  # the matching Else
        return F.when(F.get(x, F.lit(int(feature))) <= float(bound), low).otherwise(node())

    return node()


def margin(model: GBTClassificationModel, x: Column) -> Column:
    """The weighted sum of a model's trees; above 0 a positive is likelier."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        total = total + tree_column(tree.toDebugString, x) * float(weight)
    return total


class Detector:
    """Trained trees and one threshold per kind.  Kinds without a threshold add nothing."""

    def __init__(self, model: GBTClassificationModel | None, thresholds: dict[int, float]):
        self.model, self.thresholds = model, thresholds

    def accepted(self, found: Column) -> Column:
        if self.model is None or not self.thresholds:
            return textcols.no_spans()

        def passes(c: Column) -> Column:
            bound = F.lit(None).cast("double")
            for kind, least in self.thresholds.items():
                bound = F.when(c["kind"] == kind, F.lit(least)).otherwise(bound)
            return F.coalesce(margin(self.model, c["x"]) >= bound, F.lit(False))

        return F.transform(F.filter(found, passes),
                           lambda c: F.struct(c["start"], c["kind"], c["end"]))


def without_country(text: Column) -> Column:
    """The text with blanks in place of plus signs and of country codes set apart; all else keeps
    its position."""
    for digits in (1, 2, 3):
        text = F.regexp_replace(text, rf"\+[0-9]{{{digits}}}[\x20.-]", " " * (digits + 2))
    return F.translate(text, "+", " ")


def unjudged(text: Column, c: Column) -> Column:
    """Whether a candidate that no exact format confirms may be personal data all the same."""
    hit = F.substring(text, c["start"].cast("int") + 1, (c["end"] - c["start"]).cast("int"))
    value = dict(zip(FEATURES, (F.get(c["x"], F.lit(i)) for i in range(len(FEATURES)))))
    phone = value["digits"].between(7, 15) & (value["phone_word"] + value["phone_groups"] > 0)
    return F.when(c["kind"] == 0, hit.rlike(SPELLED_OUT)).otherwise(phone)


def examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All training examples of the corpus, equal ones as one row: kind, label, x (features), held_out and
    ``n``, their number.

    A candidate is positive if it overlaps a span that an exact format confirms, and negative if
    not, unless it is one that those formats cannot judge.  Each text is also
    read with all digits shifted: that breaks most checksums and many address parts, so the trees see
    numbers that only look like personal data, even in a corpus that has none.  Confirmed phone
    numbers are positive examples without their plus sign and country code, too.  Every fourth
    candidate is held out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shifted = F.translate(text, "0123456789", "3456789012")
    def reading(read: Column, judged: Column) -> Column:
        return F.struct(read.alias("text"), judged.alias("judged"))

    readings = F.array(reading(text, text), reading(shifted, shifted),
                       F.when(text.rlike(PHONE), reading(without_country(text), text)))
    rewritten = F.col("text") != F.col("judged")
    rows = docs.where(text.rlike(f"{ADDRESS_LIKE}|{NUMBER_LIKE}")) \
        .select(F.explode(F.array_compact(readings)).alias("r")).select("r.*") \
        .select("text", rewritten.alias("rewritten"), format_spans(F.col("judged")).alias("base")) \
        .select("text", "rewritten", "base", F.explode(candidates(F.col("text"))).alias("c"),
                F.xxhash64("text").alias("h"))
    phone = (F.col("c.kind") == 3) & F.col("rewritten")
    known = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (F.col("c.start") < b["end"])
                     & (~F.col("rewritten") | (b["kind"] == 3)))
    label = F.when(known & (phone | ~F.col("rewritten")), 1.0) \
        .when(~F.col("rewritten") & ~unjudged(F.col("text"), F.col("c")), 0.0)
    held_out = F.pmod(F.xxhash64("h", "c.start"), F.lit(4)) == 0
    return rows.select(F.col("c.kind").alias("kind"), label.alias("label"), F.col("c.x").alias("x"),
                       held_out.alias("held_out")).where("label IS NOT NULL") \
        .groupBy("kind", "label", "x", "held_out").agg(F.count("*").alias("n"))


def train(docs: DataFrame, text_col: str = "text") -> Detector:
    """Fit the trees on all examples of the corpus that are not held out, and set the thresholds on all that are.

    Equal examples are one row with their number as weight.  A kind's threshold is the least margin from
    which on held-out examples of the kind reach ``PRECISION``.  With too few examples of either class
    there is no model.
    """
    names = [F.get("x", F.lit(i)).alias(name) for i, name in enumerate(FEATURES)]
    rows = textcols.written(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples(docs, text_col).select("*", *names)).select("kind", "label", "x", "features", "held_out", "n"))
    training = rows.where("NOT held_out")
    seen = {r.label: r.n for r in training.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(seen.get(0.0, 0), seen.get(1.0, 0)) < LEAST_EXAMPLES:
        return Detector(None, {})
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=7, weightCol="n").fit(training)
    scored = rows.where("held_out").select(
        "kind", "label", "n", (F.floor(margin(model, F.col("x")) * 1000) / 1000).alias("margin")) \
        .groupBy("kind", "margin").agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).orderBy(F.desc("margin"))
    totals, thresholds = {}, {}
    for kind, least, right, n in scored.collect():
        totals[kind] = [a + b for a, b in zip(totals.get(kind, [0, 0]), (right, n))]
        if least > 0 and totals[kind][0] >= PRECISION * totals[kind][1]:
            thresholds[kind] = least
    return Detector(model, thresholds)


def find_personal_data(docs: DataFrame, text_col: str = "text",
                       detector: Detector | None = None) -> DataFrame:
    """Add columns ``spans`` (start, kind as position in ``KINDS``, end; code points) and
    ``confirmed`` (how many of them, from the front, an exact format found).  Null and empty
    texts have none.  Spans the trees add never overlap confirmed ones."""
    detector = detector or train(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"),
                       format_spans(text).alias("base"))
    more = detector.accepted(candidates(F.col("text")))
    rows = rows.select("row", "base", textcols.apart_from(more, F.col("base")).alias("more"))
    return rows.select("row.*", F.concat("base", "more").alias("spans"),
                       F.size("base").alias("confirmed"))


def redact(docs: DataFrame, text_col: str = "text", detector: Detector | None = None) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets, as in ``[EMAIL]``.  Of
    overlapping spans the first names the kind.  All columns stay; null texts stay null."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")),
                               detector=detector)
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.expr("cast(array() as array<string>)").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (acc["at"] + 1).cast("int"),
                          (s["start"] - acc["at"]).cast("int"))
        name = F.get(names, s["kind"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(gap, name)))
                        .otherwise(acc["parts"]).alias("parts"))

    clean = F.aggregate(F.array_sort("spans"), start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(F.col("text"), (acc["at"] + 1).cast("int"),
                                                    F.length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select("row", text.alias("clean")).select(
        *[F.col("clean").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the spans found by exact formats."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base = F.slice("spans", F.lit(1), F.col("confirmed"))
    return find_personal_data(docs).select(
        "doc_id", *[textcols.count_kind(base, k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(textcols.spans_text(base, KINDS), 256).alias("base_sha256"),
        textcols.spans_text(F.col("spans"), KINDS).alias("spans"))
