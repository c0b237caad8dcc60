"""Language identification by unigrams summed over all segmentations.

Each language gives every piece of a public vocabulary a probability.  A word can be cut
into pieces in many ways; a forward pass adds the probabilities of all of them, so no
single segmentation has to be right.  A text's score per language is the sum over its
words.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdeck.llm import textcols, wordtable
from opsdeck.llm.token_counts import START, VOCABULARY, vocabulary

# Labelled documents to learn from, about.
SAMPLE_DOCUMENTS = 8_000
# Letters after which probabilities are scaled; so many cannot vanish.
SCALED_EVERY = 8
UNKNOWN = "und"


@lru_cache(maxsize=2)
def piece_trie(path: str) -> tuple[wordtable.Trie, np.ndarray]:
    """Lower-case letter pieces of the vocabulary as a trie, and each node's piece number or -1."""
    pieces = sorted({p.lower() for p in vocabulary(path) if p.strip(START).isalpha()})
    trie = wordtable.Trie(pieces)
    numbers = np.full(len(trie.parent), -1, np.int64)
    for i, piece in enumerate(pieces):
        numbers[trie.node_of[piece]] = i
    return trie, numbers


def word_parts(texts: pa.Array) -> wordtable.Words:
    """Lower-case runs of letters."""
    return wordtable.words_of(pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL]+", " ")))


def forward(words: pa.Array, path: str, table: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations.

    ``table`` holds piece probabilities (pieces x languages); its last row is for a letter
    that is no piece.  All words advance together; scaling keeps long words from vanishing.
    """
    trie, numbers = piece_trie(path)
    points, starts = wordtable.letters(words)
    result = np.zeros((len(words), table.shape[1]))
    sizes = np.diff(starts)
    # Groups of like length, so that memory follows the letters and not the longest word.
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    low = 0
    while low < len(order):
        limit = max(4, 2 * int(sizes[order[low]]))
        high = min(int(np.searchsorted(sizes[order], limit, "right")), low + max(1, (1 << 20) // limit))
        group = order[low:high]
        low = high
        width = int(sizes[group[-1]]) + 1
        letter = np.zeros((width + trie.depth, len(group)), np.int64)
        letter[0] = ord(START)
        for i in range(1, width):
            inside = i <= sizes[group]
            letter[i, inside] = points[starts[group[inside]] + i - 1]
        # reach[i % window] is the probability of the first i letters, divided by exp(scale).
        window = trie.depth + 1
        reach = np.zeros((window, len(group), table.shape[1]))
        reach[0] = 1
        scale = np.zeros((len(group), table.shape[1]))
        for i in range(width):
            here = reach[i % window].copy()
            reach[i % window] = 0
            active = np.arange(np.searchsorted(sizes[group], i, "left"), len(group))
            nodes = np.zeros(len(active), np.int64)
            for step in range(trie.depth):
                nodes = trie.step(nodes, letter[i + step, active])
                if step == 0:
                    lone = (nodes < 0) | (numbers[nodes] < 0)
                    reach[(i + 1) % window, active[lone]] += here[active[lone]] * table[-1]
                alive = nodes >= 0
                active, nodes = active[alive], nodes[alive]
                piece = numbers[nodes]
                hit = piece >= 0
                reach[(i + step + 1) % window, active[hit]] += here[active[hit]] * table[piece[hit]]
            ended = np.flatnonzero(sizes[group] == i)
            result[group[ended]] = np.log(reach[(i + 1) % window, ended]) + scale[ended]
            if i % SCALED_EVERY == SCALED_EVERY - 1:
                peak = reach.max(axis=0)
                peak[peak == 0] = 1
                reach /= peak
                scale += np.log(peak)
    return result


def train(docs: DataFrame, text_col: str, lang_col: str, path: str,
          documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from a sample of about ``documents`` texts.  Every
    language may fill an equal share of the sample, so a rare one is learned too.

    Tasks count the pieces of the vocabulary's own segmentation per language; the driver gets at
    most one row per piece and language.  Half a count is added to every piece.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    rates = docs.sparkSession.createDataFrame(
        [(lang, min(1.0, documents / len(sizes) / n)) for lang, n in sizes.items()], "lang string, rate double")
    sample = textcols.hash_sample(labelled.join(F.broadcast(rates), "lang"), "text", F.col("rate"))

    def count(batches):
        trie, numbers = piece_trie(path)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                for part in wordtable.slices(texts):
                    words = word_parts(part)
                    times = np.bincount(words.codes, minlength=len(words.distinct))
                    counts = np.zeros(int(numbers.max()) + 2)
                    for word, n in zip(words.distinct.to_pylist(), times):
                        for piece in longest_pieces(START + word if word else "", trie, numbers):
                            counts[piece] += n
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(used), pa.string()), pa.array(used),
                         pa.array(counts[used].astype(np.int64))], names=["lang", "piece", "n"])

    rows = sample.mapInArrow(count, "lang string, piece long, n long") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    langs = sorted({r.lang for r in rows})
    table = np.full((int(piece_trie(path)[1].max()) + 2, len(langs)), 0.5)
    for r in rows:
        table[r.piece, langs.index(r.lang)] += r.n
    return langs, table / table.sum(axis=0)


def longest_pieces(word: str, trie: wordtable.Trie, numbers: np.ndarray) -> list[int]:
    """Piece numbers of one word, longest first; -1 for a letter that is no piece."""
    found, at = [], 0
    while at < len(word):
        node, best, size = 0, -1, 1
        for end in range(at, min(len(word), at + trie.depth)):
            node = trie.edges.get(node << 21 | ord(word[end]), -1)
            if node < 0:
                break
            if numbers[node] >= 0:
                best, size = int(numbers[node]), end - at + 1
        found.append(best)
        at += size
    return found


def predict(text: Column, langs: list[str], table: np.ndarray, path: str) -> Column:
    """Struct of ``lang`` and ``score`` (its share of the probability, 0 to 1).  A text that is
    null or has no letter is ``und`` with score 0, as is any text if no language was learned."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*langs, UNKNOWN], object)

    @F.arrow_udf(schema)
    def best(texts: pa.Array) -> pa.Array:
        chosen, scores = [], []
        for part in wordtable.slices(texts):
            words = word_parts(part)
            totals = np.zeros((len(part), max(len(langs), 1)))
            if langs:
                logs = forward(words.distinct, path, table)
                owner = np.repeat(np.arange(len(part)), np.diff(words.starts))
                for k in range(len(langs)):
                    totals[:, k] = np.bincount(owner, logs[words.codes, k], minlength=len(part))
            known = totals.min(axis=1) < 0
            top = totals.argmax(axis=1)
            share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            chosen.append(np.where(known, top, len(langs)))
            scores.append(np.where(known, share, 0.0))
        picked = np.concatenate([np.zeros(0, np.int64), *chosen])
        return pa.StructArray.from_arrays(
            [pa.array(names[picked], pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
            names=["lang", "score"])
    return best(text)


def document_languages(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = textcols.fold(F.col("doc_id"), 4) == 2
    langs, table = train(docs.where(~held_out), "text", "lang", path)
    return docs.select("doc_id", held_out.alias("held_out"),
                       predict(F.col("text"), langs, table, path).alias("best")) \
        .select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"),
                F.col("best.score").alias("score"))
