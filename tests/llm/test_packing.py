import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opsdeck.llm import packing

LENGTH = packing.SEQUENCE_LENGTH


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def check(spark, path, folder):
    encoder = Tokenizer.from_file(path)
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = [*encoder.encode(r.text or "", add_special_tokens=False).ids, 0]
        for n, at in enumerate(range(0, len(ids), LENGTH)):
            part = np.array(ids[at:at + LENGTH], "<u4")
            want.append((r.doc_id, n, at, len(part), zlib.crc32(part.tobytes())))
    rows = packing.packed_sequences(spark, folder).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r[:5])) for r in rows)
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
        assert at <= LENGTH
    return len(bins), -(-sum(r[3] for r in rows) // LENGTH)


def test_pieces_and_places(spark, path, sf_small, odd_documents, tables):
    used, least = check(spark, path, sf_small)
    assert used <= least + 1
    # Texts made up to hold special tokens, joined letters and unusual white space.
    texts = ["a<|endoftext|>b <|endoftext|> c", "<|startoftext|>", "don't we'll I'm", "é ́x",
             "a b c\x0bd\x1ce", "İstanbul ẞ ǅ", "日本語 テキスト", "word " * 5000]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    check(spark, path, tables(documents=odd_documents.unionByName(made, allowMissingColumns=True)))


def test_plain_words_have_the_tokenizer_s_ids(spark, path, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").selectExpr(
        "explode(split(text, '[ \\n]+')) w").distinct()
    words = pa.array([r.w for r in rows.collect()])
    ids, begin, size = packing.encode_words(words, path)
    full = Tokenizer.from_file(path).encode_batch(words.to_pylist(), add_special_tokens=False)
    for want, at, n in zip(full, begin, size):
        assert want.ids == ids[at:at + n].tolist()


def test_local_search_improves_on_best_fit():
    # Best fit pairs 6 with 4 and leaves the rest apart; two sequences of 10 hold all.
    sizes = np.array([5, 4, 3, 3, 3, 2])
    first = packing.best_fit(sizes, 10)
    better = packing.empty_bins(sizes, first, 10)
    assert sorted(i for b in better for i in b) == list(range(6))
    assert all(sizes[b].sum() <= 10 for b in better) and len(better) == 2
    rng = np.random.default_rng(2)
    for _ in range(30):
        sizes = rng.integers(1, 60, 200)
        first = packing.best_fit(sizes, 100)
        better = packing.empty_bins(sizes, first, 100)
        assert sorted(i for b in better for i in b) == list(range(200))
        assert all(0 < sizes[b].sum() <= 100 for b in better) and len(better) <= len(first)


def test_empty_table(spark, path, odd_documents):
    assert packing.pack_documents(odd_documents.limit(0), path).count() == 0


def test_equal_rows_are_spread_over_groups(spark):
    parts = spark.range(3000).selectExpr("cast(1 as long) doc_id", "cast(100 as long) length").checkpoint()
    rows = packing.pack(parts, 2048, group_pieces=300).collect()
    assert len(rows) == 3000 and len({r.sequence_id >> 32 for r in rows}) == 10
