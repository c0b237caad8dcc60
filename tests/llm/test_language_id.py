import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsdeck.llm import language_id
from opsdeck.llm.token_counts import START, VOCABULARY, vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def plain(word, trie, numbers, table):
    """Probability of a word by recursion over its first piece."""
    word = START + word
    reach = [np.ones(table.shape[1])] + [np.zeros(table.shape[1]) for _ in word]
    for i in range(len(word)):
        for j in range(i + 1, min(len(word), i + trie.depth) + 1):
            node = trie.node_of.get(word[i:j])
            node = None if node is not None and numbers[node] < 0 else node
            if node is not None:
                reach[j] = reach[j] + reach[i] * table[numbers[node]]
            elif j == i + 1:
                reach[j] = reach[j] + reach[i] * table[-1]
    return np.log(reach[-1])


def test_forward_sums_all_segmentations(path):
    trie, numbers = language_id.piece_trie(path)
    rng = np.random.default_rng(1)
    table = rng.random((numbers.max() + 2, 3))
    table /= table.sum(axis=0)
    # node_of knows only whole pieces, so prefixes of pieces are no nodes there.
    words = ["the", "über", "a", "", "nochmalsetwaslanges", "日本", "x" * 40, "niño"]
    got = language_id.forward(pa.array(words), path, table)
    for word, logs in zip(words, got):
        assert np.allclose(logs, plain(word, trie, numbers, table) if word else 0)
    assert np.isfinite(language_id.forward(pa.array(["ab" * 20_000]), path, table)).all()


def test_all_letter_pieces_take_part(path):
    trie, numbers = language_id.piece_trie(path)
    letters = {p.lower() for p in vocabulary(path) if p.strip(START).isalpha()}
    assert trie.depth == max(map(len, letters)) > 8 and numbers.max() + 1 == len(letters)


def test_document_scores_match_a_plain_sum(spark, path, tables):
    # Texts made up for the test; the rare language has one labelled document.
    rows = [(i, f"the house number {i} and the garden", "en") for i in range(40)]
    rows += [(100 + i, f"das Haus {i} und der Garten", "de") for i in range(40)]
    rows.append((201, "kissa istuu talossa", "fi"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, table = language_id.train(docs, "text", "lang", path, documents=30)
    assert langs == ["de", "en", "fi"]
    trie, numbers = language_id.piece_trie(path)
    texts = ["the garden", "kissa, talossa!", "und"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", language_id.predict(F.col("text"), langs, table, path).alias("best")).collect()
    for r in got:
        logs = sum(plain(w, trie, numbers, table) for w in r.text.replace(",", "").replace("!", "").split())
        share = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
        assert r.best.lang == langs[int(logs.argmax())] and r.best.score == pytest.approx(share.max())


def test_held_out_accuracy(spark, sf_mid):
    got = language_id.document_languages(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_rows_and_empty_table(spark, odd_documents, tables):
    folder = tables(documents=odd_documents)
    rows = language_id.document_languages(spark, folder).collect()
    assert len(rows) == odd_documents.count()
    assert {r.lang_pred for r in rows} == {"en", "und"}
    none = odd_documents.where("doc_id = 0").drop("lang").withColumn("lang", F.lit(None).cast("string"))
    langs, table = language_id.train(none, "text", "lang", os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert langs == []
    assert [r.b.lang for r in none.select(language_id.predict(
        F.lit("word"), langs, table, "").alias("b")).collect()] == ["und"]
