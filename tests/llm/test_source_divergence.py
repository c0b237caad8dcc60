import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsdeck.llm import source_divergence as sd
from tests.compare import assert_same


def test_perfect_hash_fills_every_slot_and_refuses_strangers():
    words = pa.array([f"term{i}é" for i in range(5000)])
    pilots, order = sd.perfect_hash(words)
    assert sorted(order) == list(range(5000))
    rows = pa.table({"shard": pa.array([0], pa.int32()), "shards": pa.array([1], pa.int32()),
                     "terms": [words.take(pa.array(order)).to_pylist()], "pilots": [pilots]})
    slots = sd.Slots(rows)
    asked = pa.concat_arrays([words, pa.array(["stranger", "", "term"])])
    found = slots.find(asked, *sd.hashes(asked))
    assert list(found[-3:]) == [-1, -1, -1]
    assert slots.terms.take(pa.array(found[:-3])).equals(words)


def test_probabilities_are_exact_for_large_counts():
    counts = np.array([0, 1, 999, 10 ** 13, 4 * 10 ** 15 - 1])
    total = 4 * 10 ** 15 + 7
    assert sd.probabilities(counts, np.int64(total)).tolist() == [
        1 + 10 ** 9 * (int(c) + 1) // total for c in counts]


@pytest.fixture()
def made_up(spark, odd_documents):
    rnd = random.Random(4)
    terms = ["alpha", "Beta", "GAMMA", "é", "Éa", "ß", "z"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(rnd.choices(terms, k=rnd.randint(0, 60))) + "?!\x00,1a2", rnd.choice(["en", "de", "", None]),
             rnd.choice(["a", "b", "c", None])) for i in range(300)]
    rows.append((300, "lonely words", "xx", "a"))
    rows += [(301, None, "yy", "a"), (302, "once", "yy", "b")]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return made.unionByName(odd_documents.select("doc_id", "text", "lang", F.col("source")))


def test_audit_matches_sql(spark, made_up, tables):
    folder = tables(documents=made_up.coalesce(1))
    assert_same(sd.document_source_divergence(spark, folder), f"{folder}/", sd.SOURCE_DIVERGENCE_SQL)


def test_passes_and_small_buffers_change_nothing(spark, made_up):
    rows = sd.known(made_up, "lang", "source", "text")
    shards = sd.build_shards(sd.frequent_terms(rows), 8).checkpoint()
    assert shards.count() > 8

    def counted(**limits):
        return sorted(map(tuple, sd.count_terms(rows, shards, **limits).collect()))

    assert counted(pass_terms=20, held_slots=10) == counted()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert sd.audit(empty).collect() == []
