import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsdeck.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def plain(text, pieces):
    """Take the longest piece off the front until nothing is left."""
    total = 0
    for word in re.findall(r"[^\x20\x09-\x0D]+", text or ""):
        word = token_counts.START + word
        while word:
            for end in range(min(len(word), 20), 0, -1):
                if word[:end] in pieces:
                    break
            total += 1 if word[:end] in pieces else len(word[0].encode())
            word = word[end:]
    return total


def test_counts_match_plain_longest_match(spark, path, sf_small, odd_documents, tables):
    pieces = set(token_counts.vocabulary(path))
    assert max(map(len, pieces)) <= 20
    for folder in (sf_small, tables(documents=odd_documents)):
        texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = {(r.doc_id, r.n_tokens)
               for r in token_counts.document_token_counts(spark, folder).collect()}
        assert got == {(i, plain(t, pieces)) for i, t in texts}


def test_links_over_several_pieces():
    pieces = ["▁", "▁a", "▁abcdx", "b", "bc", "c", "cdy", "d", "x"]
    words = ["abcdx", "abcdy", "abcd", "abcdz", "", "é", "bcdcdy", "y"]
    known = set(pieces)
    assert token_counts.Matcher(pieces).count(pa.array(words)).tolist() == [
        plain(w, known) for w in words]


def test_empty_table(spark, path, odd_documents):
    none = odd_documents.limit(0).select(token_counts.token_count(F.col("text"), path))
    assert none.count() == 0
