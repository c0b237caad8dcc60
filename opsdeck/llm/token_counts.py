"""Word-piece counts by greedy longest match, in time linear in the text.

The pieces of a public vocabulary form a trie.  Every node has a failure link, to the node
where matching goes on once the longest pieces of its string are taken off, and the number
of pieces taken off.  Counting follows edges and links and never builds a piece.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdeck.llm import textcols, wordtable

VOCABULARY = "piece_bpe_32k.model"
# Marks the start of a word in the vocabulary's pieces.
START = "▁"


@lru_cache(maxsize=4)
def vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class Matcher:
    """The automaton.  A letter that is no piece by itself costs one piece per UTF-8 byte."""

    def __init__(self, pieces: list[str]):
        alphabet = {letter for piece in pieces for letter in piece}
        self.trie = trie = wordtable.Trie([*pieces, *sorted(alphabet)])
        taken = {trie.node_of[p]: 1 for p in pieces}
        for letter in alphabet:
            taken.setdefault(trie.node_of[letter], len(letter.encode()))
        size = len(trie.parent)
        self.link, self.popped = np.zeros(size, np.int64), np.zeros(size, np.int64)
        depth = np.zeros(size, np.int64)
        for node in range(1, size):
            depth[node] = depth[trie.parent[node]] + 1
        for node in map(int, np.argsort(depth, kind="stable")[1:]):
            if node in taken:
                self.popped[node] = taken[node]
                continue
            parent, letter = trie.parent[node], trie.letter[node]
            after, count = int(self.link[parent]), int(self.popped[parent])
            while (after << 21 | letter) not in trie.edges:
                after, count = int(self.link[after]), count + int(self.popped[after])
            self.link[node], self.popped[node] = trie.edges[after << 21 | letter], count

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces of each word; 0 for an empty one.  All words advance letter by letter."""
        points, starts = wordtable.letters(words)
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = starts[:-1][order], sizes[order]
        nodes, counts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        nodes[:] = self.trie.node_of.get(START, 0)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            active = np.arange(np.searchsorted(-sizes, -at, "left"))
            letter = points[begin[active] + at]
            while len(active):
                after = self.trie.step(nodes[active], letter)
                stuck = after < 0
                nodes[active[~stuck]] = after[~stuck]
                active, letter = active[stuck], letter[stuck]
                lost = nodes[active] == 0
                counts[active[lost]] += 1 + (letter[lost] > 0x7F) + (letter[lost] > 0x7FF) \
                    + (letter[lost] > 0xFFFF)
                active, letter = active[~lost], letter[~lost]
                self.pop(nodes, counts, active)
        left = np.flatnonzero(nodes)
        while len(left):
            self.pop(nodes, counts, left)
            left = left[nodes[left] > 0]
        result = np.empty_like(counts)
        result[order] = np.where(sizes > 0, counts, 0)
        return result

    def pop(self, nodes: np.ndarray, counts: np.ndarray, at: np.ndarray) -> None:
        counts[at] += self.popped[nodes[at]]
        nodes[at] = self.link[nodes[at]]


@lru_cache(maxsize=2)
def matcher(path: str) -> Matcher:
    return Matcher(vocabulary(path))


def token_count(text: Column, path: str) -> Column:
    """Word pieces of each text, for words between ASCII white space.  Null counts as empty: 0."""
    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        totals = [np.zeros(0, np.int64)]
        for part in wordtable.slices(texts):
            words = wordtable.words_of(part)
            sums = np.concatenate([[0], np.cumsum(matcher(path).count(words.distinct)[words.codes])])
            totals.append(sums[words.starts[1:]] - sums[words.starts[:-1]])
        return pa.array(np.concatenate(totals))
    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of every document, and pieces per word (null without words)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = textcols.read_table(spark, tables_dir, "documents")
    words = F.size(textcols.words(F.col("text"), textcols.BLANKS)).cast("long")
    return docs.select("doc_id", words.alias("n_words"), token_count(F.col("text"), path)
                       .alias("n_tokens")) \
        .withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
