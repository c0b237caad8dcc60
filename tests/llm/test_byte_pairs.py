import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from opsdeck.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


@pytest.fixture(scope="module")
def plain():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_words(rnd, longest):
    """Runs, repeated syllables and random letters, made up for the test."""
    alphabets = ["ab", "acgt", "thein", "aàéñ漢字", "=-_", "0123456789", "x"]
    return ["".join(rnd.choices(rnd.choice(alphabets), k=rnd.randint(1, longest))) for _ in range(150)]


@pytest.mark.parametrize("longest", [12, 500])
def test_both_queries_merge_as_the_plain_encoder(plain, longest):
    words = [w for w in made_up_words(random.Random(longest), longest)]
    data = pa.array([w.encode() for w in words], pa.binary())
    sizes = pa.compute.binary_length(data).to_numpy().astype(int)
    merger = byte_pairs.merger(PATH)
    for query in (byte_pairs.WORD_MERGES, byte_pairs.LONG_WORD_MERGES):
        ids, counts = merger.merge(query, data, sizes)
        got, at = [], 0
        for n in counts:
            got.append(ids[at:at + n].tolist())
            at += n
        # The plain encoder takes a word that is a token as it is.
        want = [plain._core_bpe.encode_single_piece(w.encode()) for w in words]
        assert [g for g, w in zip(got, want) if len(w) > 1] == [w for w in want if len(w) > 1]


def test_documents_match_the_plain_encoder(spark, odd_documents, tables, plain):
    rnd = random.Random(5)
    more = [" ".join(made_up_words(rnd, 20)) + "\n\n  \t'll 'S <|endoftext|>  x" for _ in range(5)]
    more.append("".join(map(chr, range(600))) + "\U0001f600")
    docs = odd_documents.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)],
                                                           "doc_id long, text string"), allowMissingColumns=True)
    rows = byte_pairs.document_byte_pairs(spark, tables(documents=docs)).collect()

    def expected(doc_id, text):
        ids = plain.encode_ordinary(text or "")
        joined = ",".join(map(str, ids)).encode()
        return (str(doc_id), len(ids), hashlib.sha256(joined).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    want = sorted(expected(r.doc_id, r.text) for r in docs.collect())
    assert sorted((str(r.doc_id), *r[1:]) for r in rows) == want


def test_each_text_is_encoded_once(spark, odd_documents, tables):
    rows = byte_pairs.document_byte_pairs(spark, tables(documents=odd_documents))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # Spark numbers the results of the Python functions that it calls for a row.
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_round_trip_gives_what_encode_and_decode_give(spark, odd_documents):
    both = odd_documents.select(byte_pairs.round_trip(F.col("text"), PATH).alias("both")).select("both.*").collect()
    ids = odd_documents.select(byte_pairs.encode(F.col("text"), PATH).alias("ids"))
    apart = ids.select("ids", byte_pairs.decode(F.col("ids"), PATH).alias("bytes")).collect()
    assert both == apart
    assert [bytes(r["bytes"]).decode() for r in both] == [r.text or "" for r in odd_documents.collect()]


def test_empty_table_and_unknown_ids(spark, tables):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.document_byte_pairs(spark, tables(documents=empty)).collect() == []
    ids = spark.createDataFrame([([64, None, 10 ** 6, 65],), (None,), ([],)], "ids array<int>")
    known = byte_pairs.merger(PATH).decode
    pair = known(pa.array([64, 65]).to_numpy().astype("int32"), pa.array([0, 0]).to_numpy().astype("int32"), 1)[0]
    assert [bytes(r[0]) for r in ids.select(byte_pairs.decode(F.col("ids"), PATH)).collect()] == [pair, b"", b""]
