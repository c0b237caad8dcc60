import re

from pyspark.sql import functions as F

from opsdeck.llm import pii
from tests.llm.spans import digest

# Addresses and numbers below are made up for the tests.
TEXTS = ["a@b.co_x@y.org,p@q r@s..t", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "é 😀 +1 (415) 555-2671.",
         "4111 1111 1111 1111 and 4111-1111-1111-1112", "+12345678 +1 2 3-4 (5) 6.7.8.9)0", "9" * 3000,
         "a." * 4000 + "@x.y", "x@" + "a." * 4000 + "b", "79927398713 0000000000000000", "@a.b a@b"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    text, spans = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    for kind, pattern, valid in rules:
        spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return spans


def check(spark, folder):
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = plain(r.text)
        kinds = [s[1] for s in spans]
        want.append((r.doc_id, *map(kinds.count, pii.KINDS), digest(spans, pii.KINDS)))
    got = pii.personal_data_scan(spark, folder).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r[:6])) for r in got)


def test_formats_match_a_plain_search(spark, sf_mid, odd_documents, tables):
    check(spark, sf_mid)
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string")
    check(spark, tables(documents=odd_documents.unionByName(made, allowMissingColumns=True)))


def test_trees_add_spelled_out_addresses(spark):
    words = F.element_at(F.array(*map(F.lit, ["red", "green", "blue"])), (F.col("id") % 3 + 1).cast("int"))
    number = F.substring(F.conv(F.sha2(F.col("id").cast("string"), 256).substr(1, 12), 16, 10), 1, 11)
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit("mail "), words, F.col("id"), F.lit("@site.example.org"))) \
        .otherwise(F.concat(F.lit("order "), number))
    docs = spark.range(1200).select(text.alias("text"))
    detector = pii.train(docs)
    assert 0 in detector.thresholds
    new = spark.createDataFrame([("mail ann (at) site (dot) example (dot) org now", 1),
                                 ("order 123456789", 2), (None, 3)], "text string, spans int")
    clean = pii.redact(new, detector=detector)
    assert [tuple(r) for r in clean.orderBy("spans").collect()] == [
        ("mail [EMAIL] now", 1), ("order 123456789", 2), (None, 3)]


def test_trees_learn_from_all_candidates(spark):
    # Made up: 80 addresses among 40,000 texts are enough to learn from only if none is left out.
    docs = spark.range(40_000).select(F.expr("""CASE WHEN id % 500 = 0 THEN concat('mail ann', id, '@site.example.org')
        ELSE concat('order ', 1000000000 + id * 7919) END""").alias("text"))
    assert 0 in pii.train(docs).thresholds


def test_unjudged_spellings_do_not_hide_each_other(spark):
    # Made up: a tenth of the addresses are spelled out, and some phone numbers lack the plus sign.
    text = F.expr("""CASE WHEN id % 40 = 0 THEN concat('mail ann', id, ' (at) site (dot) example.org. Then')
        WHEN id % 4 = 0 THEN concat('mail ann', id, '@site.example.org. Then')
        WHEN id % 40 = 1 THEN concat('call (415) 555-', 1000 + id, ' now')
        WHEN id % 4 = 1 THEN concat('call +1 (415) 555-', 1000 + id, ' now')
        WHEN id % 4 = 2 THEN concat('on 2024-01-', 10 + id % 19, ' ', 10 + id % 13, ':30')
        ELSE concat('order ', 1000000000 + id * 7919) END""")
    docs = spark.range(4000).select("id", text.alias("text"))
    clean = pii.redact(docs).groupBy((F.col("id") % 4).alias("kind")).agg(F.collect_set("text").alias("texts"))
    texts = {r.kind: r.texts for r in clean.collect()}
    assert texts[0] == ["mail [EMAIL]. Then"] and texts[1] == ["call [PHONE] now"]
    assert not any("[" in t for t in texts[2] + texts[3])


def test_redaction_keeps_rows_and_columns(spark, odd_documents):
    made = odd_documents.limit(1).withColumn("text", F.lit("é +1 (415) 555-2671, a@b.co é"))
    clean = pii.redact(odd_documents.unionByName(made))
    assert clean.columns == odd_documents.columns
    assert clean.count() == odd_documents.count() + 1
    assert clean.where("text = 'é [PHONE], [EMAIL] é'").count() == 1
    assert pii.redact(odd_documents.limit(0)).count() == 0
