"""Toxicity: insults, also misspelled ones, weighed by the words around them.

A lexicon of insults is held as a trie: whole words, and stems that stand for all words
starting with them.  Weights say how much likelier a term is in toxic texts; stems and weights
are learned from labels, and so are the whole words behind the stems.  A Levenshtein automaton over the trie reads each distinct word once and
tells which term it spells with at most one error.  A window of words around each hit
separates quoted or reported insults from abuse.  The weights of both feed a logistic
regression trained on labelled documents.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdeck.llm import textcols, wordtable

# Common insults; stems of more are learned from the labels.
LEXICON = ["bastard", "clown", "cretin", "disgusting", "dumbass", "fool", "freak", "garbage",
           "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "retard", "scum",
           "stupid", "trash", "vermin", "worthless"]
# Words that report or quote what somebody else said.
REPORTING = {"said", "says", "say", "wrote", "writes", "called", "calls", "quote", "quoted",
             "quotes", "word", "words", "term", "reported", "replied", "shouted"}
QUOTES = re.compile("[\"'“”„«»‘’`]")
WINDOW = 5
# Terms shorter than this must be spelled right.
SHORTEST_MISSPELLED = 5
# Weight of a term of the lexicon that the labels say nothing about, and the greatest weight.
PLAIN_WEIGHT, GREATEST_WEIGHT = 3.0, 5.0
# Bound of the training sample, in labelled documents; what makes a stem an insult there: its
# share of toxic documents, how much likelier it is in them, and how many toxic ones are needed.
SAMPLE_DOCUMENTS, LEAST_SHARE, LEAST_LIFT, LEAST_TOXIC = 6_000, 0.025, 5, 20
STEM_LENGTHS = range(4, 13)

FEATURES = ["abuse", "misspelled", "quoted", "length", "misspelled_learned"]
MISSPELLED, MISSPELLED_LEARNED = FEATURES.index("misspelled"), FEATURES.index("misspelled_learned")


class TermAutomaton:
    """Finds the words within one insertion, deletion or substitution of a term.

    A state is the set of trie nodes reachable with the errors made so far.  States are
    built when first needed and then kept; most words end in the empty state after a few letters.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float],
                 learned: dict[str, float] | None = None):
        learned = learned or {}
        self.trie = wordtable.Trie(sorted({*terms, *stems, *learned}))
        self.children = {}
        for key, node in self.trie.edges.items():
            self.children.setdefault(key >> 21, {})[key & 0x1FFFFF] = node
        self.ends = {self.trie.node_of[t]: (w, len(t) >= SHORTEST_MISSPELLED, kind)
                     for kind, words in ((MISSPELLED_LEARNED, learned), (MISSPELLED, terms))
                     for t, w in words.items()}
        self.whole = {self.trie.node_of[t]: w for t, w in stems.items()}
        self.start = self.skip({(0, 0)})
        self.moves: dict[tuple[frozenset, int], frozenset] = {}

    def skip(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of the term."""
        more = {(child, 1) for node, errors in state if errors == 0
                for child in self.children.get(node, {}).values()}
        return frozenset(state | more)

    def move(self, state: frozenset, letter: int) -> frozenset:
        after = self.moves.get((state, letter))
        if after is None:
            reached = set()
            for node, errors in state:
                below = self.children.get(node, {})
                if letter in below:
                    reached.add((below[letter], errors))
                if errors == 0:
                    reached.add((node, 1))
                    reached |= {(child, 1) for child in below.values()}
            after = self.moves[state, letter] = self.skip(reached)
        return after

    def find(self, word: str) -> tuple[float, int]:
        """Weight of the term that a word spells, and 0 if it is spelled right, else the position in
        ``FEATURES`` for its misspelling; weight 0 for none.  A stem must be spelled right."""
        state, stem = self.start, 0.0
        for letter in map(ord, word):
            state = self.move(state, letter)
            if not state:
                return stem, 0
            for node, errors in state:
                if errors == 0 and node in self.whole:
                    stem = self.whole[node]
        found = [(errors, -self.ends[node][0], errors * self.ends[node][2]) for node, errors in state
                 if node in self.ends and (errors == 0 or self.ends[node][1])]
        if stem and min(found, default=(1, 0))[0]:
            return stem, 0
        _, weight, kind = min(found, default=(0, 0.0, 0))
        return -weight, kind


@lru_cache(maxsize=4)
def automaton(terms: tuple, stems: tuple, learned: tuple) -> TermAutomaton:
    return TermAutomaton(dict(terms), dict(stems), dict(learned))


def bare(word: str) -> str:
    """A word in lower case without the signs around it."""
    return word.strip("\"'“”„«»‘’`.,;:!?()[]{}*#$%&|<>-_~/\\").lower()


def is_quoted(words: list[str], at: int) -> bool:
    """Whether quotation marks enclose the word, or a reporting word precedes it."""
    before = words[max(0, at - WINDOW):at]
    opened = sum(len(QUOTES.findall(w)) for w in before if not w[:-1].isalpha() or QUOTES.search(w))
    own = words[at].partition(bare(words[at]))
    opens = QUOTES.search(own[0]) is not None or opened % 2 == 1
    closes = QUOTES.search(own[2]) is not None or any(
        QUOTES.search(w) for w in words[at + 1:at + 1 + WINDOW])
    return (opens and closes) or any(bare(w) in REPORTING for w in before)


def insult_weights(text: Column, terms: dict[str, float], stems: dict[str, float],
                   learned: dict[str, float] | None = None) -> Column:
    """Struct of ``FEATURES``: summed weights of insults spelled right, of misspelled ones, and of
    quoted ones of either spelling, the number of words, and the summed weights of misspelled
    ``learned`` words.  All 0 for null and empty texts."""
    schema = T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES])
    key = tuple(tuple(sorted(words.items())) for words in (terms, stems, learned or {}))

    @F.arrow_udf(schema)
    def weigh(texts: pa.Array) -> pa.Array:
        totals = [np.zeros((0, len(FEATURES)))]
        find = automaton(*key).find
        for part in wordtable.slices(texts):
            words = wordtable.words_of(part)
            found = [find(bare(w)) for w in words.distinct.to_pylist()]
            weights, kinds = np.array(found or [(0, 0)]).T
            rows = np.zeros((len(part), len(FEATURES)))
            rows[:, 3] = np.diff(words.starts)
            hits = np.flatnonzero(weights[words.codes])
            owners = np.searchsorted(words.starts, hits, "right") - 1
            for at, row in zip(hits, owners):
                low, high = max(words.starts[row], at - WINDOW), min(words.starts[row + 1], at + WINDOW + 1)
                around = words.distinct.take(pa.array(words.codes[low:high])).to_pylist()
                kind = 2 if is_quoted(around, at - low) else int(kinds[words.codes[at]])
                rows[row, kind] += weights[words.codes[at]]
            totals.append(rows)
        rows = np.concatenate(totals)
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(FEATURES))],
                                          names=FEATURES)
    return weigh(text)


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Weights of word beginnings that are much likelier in toxic texts (columns text, toxic).

    Near copies would make all their words look telling, so texts that share the
    smallest hash of their three-word windows count once.  Of stems that begin with each other,
    the most telling one stays.
    """
    words = F.array_distinct(textcols.words(F.lower("text"), r"[^\p{L}]+"))
    windows = F.arrays_zip("w", F.slice("w", 2, F.size("w") + 1), F.slice("w", 3, F.size("w") + 1))
    texts = labelled.select("toxic", words.alias("w")).where(F.size("w") > 0) \
        .withColumn("signature", F.array_min(F.transform(windows, lambda x: F.xxhash64(x)))) \
        .groupBy("toxic", "signature").agg(F.first("w").alias("w"))
    stems = F.array_distinct(F.flatten(F.transform("w", lambda w: F.transform(
        F.array(*map(F.lit, STEM_LENGTHS)), lambda n: F.when(n <= F.length(w), w.substr(F.lit(1), n))))))
    rows = textcols.written(texts.select("toxic", F.explode(F.array_compact(stems)).alias("stem")))
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if toxic < LEAST_TOXIC:
        return {}
    common = rows.where("toxic = 1").groupBy("stem").agg(F.count("*").alias("hits")) \
        .where(F.col("hits") >= LEAST_SHARE * toxic)
    others = rows.where("toxic = 0").join(F.broadcast(common), "stem", "left_semi") \
        .groupBy("stem").agg(F.count("*").alias("others"))
    lift = (F.col("hits") / toxic) / ((F.coalesce("others", F.lit(0)) + 1) / (clean + 1))
    found = common.join(others, "stem", "left").select("stem", "hits", lift.alias("lift")) \
        .where(F.col("lift") >= LEAST_LIFT).collect()
    chosen: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (-r.hits * math.log(r.lift), -len(r.stem), r.stem)):
        if not any(r.stem.startswith(c) or c.startswith(r.stem) for c in chosen):
            chosen[r.stem] = min(math.log(r.lift), GREATEST_WEIGHT)
    return chosen


def learn_words(labelled: DataFrame, terms: dict[str, float],
                stems: dict[str, float]) -> dict[str, float]:
    """Weights of the words of toxic texts that begin with a stem, so that they are known when
    misspelled, and weight 0 for words of clean texts that are one error away from them."""
    if not stems:
        return {}
    words = F.array_distinct(textcols.words(F.lower("text"), r"[^\p{L}]+"))
    counts = textcols.written(labelled.select("toxic", F.explode(words).alias("word")).groupBy("word")
                              .agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("others")))
    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    lift = (F.col("hits") / toxic) / ((F.col("others") + 1) / (clean + 1))
    begins = counts.where((lift >= LEAST_LIFT) & F.col("word").rlike(f"^(?:{'|'.join(stems)})"))
    learned = {r.word: max(w for s, w in stems.items() if r.word.startswith(s)) for r in begins.collect()}
    near = insult_weights(F.col("word"), terms, stems, learned)["misspelled_learned"] > 0
    innocent = counts.where((F.col("others") > 0) & (lift < 1)).where(near).select("word").collect()
    return learned | {r.word: 0.0 for r in innocent}


class Scorer:
    """Weighted stems, learned words and regression weights; ``score`` maps a text column to 0..1."""

    def __init__(self, stems: dict[str, float], learned: dict[str, float], weights: list[float],
                 base: float):
        self.terms = dict.fromkeys(LEXICON, PLAIN_WEIGHT)
        self.stems, self.learned, self.weights, self.base = stems, learned, weights, base

    def features(self, text: Column) -> Column:
        return insult_weights(text, self.terms, self.stems, self.learned)

    def score(self, found: Column) -> Column:
        total = F.lit(self.base)
        for name, weight in zip(FEATURES, self.weights):
            total = total + F.log1p(found[name]) * weight
        return 1 / (1 + F.exp(-total))


def train(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Scorer:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), using about
    ``documents`` labelled ones.  Without toxic or without clean examples, fixed weights hold:
    one insult is then enough.  Where no labelled text has a misspelled learned word, such words
    weigh as much as those spelled right."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = textcols.hash_sample(labels, "doc_id", textcols.sample_rate(labels, documents))
    labelled = textcols.written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                                .select("text", "toxic"))
    stems = learn_stems(labelled)
    learned = learn_words(labelled, dict.fromkeys(LEXICON, PLAIN_WEIGHT), stems)
    plain = Scorer(stems, learned, [2.5, 2.5, 0.5, 0.0, 2.5], -2.0)
    rows = textcols.written(labelled.select(F.col("toxic").cast("double").alias("label"),
                                            plain.features(F.col("text")).alias("n"))
                            .select("label", *[F.log1p(F.col("n")[f]).alias(f) for f in FEATURES]))
    if {r.label for r in rows.select("label").distinct().collect()} != {0.0, 1.0}:
        return plain
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(vectors)
    weights = [float(w) for w in model.coefficients]
    if rows.where("misspelled_learned > 0").isEmpty():
        weights[MISSPELLED_LEARNED] = weights[0]
    return Scorer(stems, learned, weights, float(model.intercept))


def add_score(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """Add a column ``toxicity`` (0 to 1).  Texts without insults get the model's least score."""
    counted = docs.select(F.struct("*").alias("row"),
                          scorer.features(F.col(text_col)).alias("n"))
    return counted.select("row.*", scorer.score(F.col("n")).alias("toxicity"))


def drop_toxic(docs: DataFrame, scorer: Scorer, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score under ``least``, with all their columns."""
    scored = add_score(docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text")), scorer)
    return scored.where(F.col("toxicity") < least).select("document.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = textcols.read_table(spark, tables_dir, "labels")
    held_out = textcols.fold(F.col("doc_id"), 5) == 0
    scorer = train(docs, labels.where(~held_out))
    return add_score(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
