import hashlib
import re

from pyspark.sql import functions as F

from opsdeck.llm import decontaminate


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, windows):
    words, hit, items = words_of(text), set(), set()
    for window, ids in windows.items():
        for i in range(len(words) - len(window) + 1):
            if tuple(words[i:i + len(window)]) == window:
                hit |= set(range(i, i + len(window)))
                items |= ids
    ids = sorted(str(i) for i in items if i is not None)
    return (len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hit))


def check(spark, folder):
    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words_of(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(r.item_id)
    texts = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = sorted((-1 if r.doc_id is None else r.doc_id, *plain(r.text, windows)) for r in texts)
    got = sorted((-1 if r[0] is None else r[0], *r[1:])
                 for r in decontaminate.benchmark_overlap(spark, folder).collect())
    assert got == want
    return got


def test_overlap_matches_a_plain_search(spark, sf_small):
    assert any(r[-1] for r in check(spark, sf_small))


def test_short_items_repeats_and_odd_rows(spark, odd_documents, tables):
    passage = "Alpha beta, gamma delta! É epsilon zeta eta theta iota kappa lambda mu"
    texts = [f"before {passage} after", f"{passage} {passage}", passage.lower(), "alpha beta gamma",
             "É", "é", "one SHORT item here", passage[:-3]]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, passage), (2, passage), (3, "short item"), (4, ""), (5, None), (6, "É"), (None, "one"),
         (10, "smile")], "item_id long, text string")
    folder = tables(documents=odd_documents.unionByName(made, allowMissingColumns=True),
                    benchmark=items)
    rows = {r[0]: r for r in check(spark, folder)}
    assert rows[100][2] == 13 and rows[101][2] == 26 and rows[103][2] == 0


def test_drop_keeps_clean_rows_and_columns(spark, odd_documents):
    items = spark.createDataFrame([(1, "no id at all")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(odd_documents, items)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 1
    assert kept.where(F.col("doc_id").isNull()).count() == 0
    assert decontaminate.drop_contaminated(odd_documents, items.limit(0)).count() \
        == odd_documents.count()
    assert decontaminate.drop_contaminated(odd_documents.limit(0), items).count() == 0


def test_large_benchmarks_take_several_passes(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))

    def hits(**limit):
        return sorted(map(str, decontaminate.find_hits(docs, items, **limit).collect()))

    assert hits(table_hashes=300) == hits() != []
