import re
from collections import Counter

from opsdeck.llm import quality
from tests.llm.conftest import ODD_TEXTS


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark, sf_small, odd_documents, tables):
    for folder in (sf_small, tables(documents=odd_documents)):
        texts = spark.read.parquet(f"{folder}/documents.parquet").collect()
        want = sorted(((r.doc_id if r.doc_id is not None else -1), *plain(r.text)) for r in texts)
        got = [tuple(r) for r in quality.document_quality(spark, folder).collect()]
        assert sorted((-1 if r[0] is None else r[0], *r[1:6]) for r in got) == want
        for _, n, _, _, _, repeated, failed, kept in got:
            assert failed == (n < 50 or 100 * repeated > 50 * n)
            assert not (failed and kept)


def test_windows_that_share_a_hash_are_told_apart(spark):
    # Texts made up for the test; two bits of hash make nearly all windows meet.
    texts = ["a b c d a b c e f g h", "a b c d e f g h i j k l", "x x x x", "a b", "", "u v w " * 3 + "k l m n o p q"]
    df = quality.measure(spark.createDataFrame([(t,) for t in texts], "text string"), hash_bits=2)
    found = {r.text: r.n for r in df.select("text", df.measures.n_repeat_words.alias("n")).collect()}
    assert found == {t: plain(t)[4] for t in texts} and max(found.values()) == 9


def test_rules_keep_prose_and_refuse_junk(spark):
    prose = "the cat sat on a mat and looked out of the window for a bird " * 2
    texts = [prose, " ".join(w + "###" for w in prose.split()), "buy now!! " * 40]
    df = quality.measure(spark.createDataFrame([(t,) for t in texts], "text string"))
    kept = df.select("text", quality.within(quality.THRESHOLDS).alias("ok")).collect()
    assert [r.ok for r in kept] == [True, False, False]


def test_columns_and_empty_table(spark, odd_documents):
    out = quality.measure(odd_documents)
    assert out.columns == [*odd_documents.columns, "measures"]
    assert out.count() == odd_documents.count() > len(ODD_TEXTS)
    assert quality.measure(odd_documents.limit(0)).count() == 0
