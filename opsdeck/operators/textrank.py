"""Full-text relevance as joins and aggregates.

Text is lower-cased and split on every character that is not a letter; stop
words and empty tokens are dropped.  A document matches a query when it holds
every query term, and scores the mean over the query's terms of
``tf / (tf + 1)``.  Only tokens that are query terms survive the explode
(a broadcast semi-join against the query terms), so the shuffle carries the
matches, not the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words ignored in queries and documents.
STOP_WORDS = ("a", "an", "and", "for", "from", "in", "of", "on", "the", "to", "with", "by")
# Largest set of distinct (query, term) rows shipped to every task.
MAX_BROADCAST_TERMS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case tokens of letters only, without stop words."""
    parts = F.split(F.lower(text), r"[^\p{L}]+")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(parts, lambda t: (F.length(t) > 0) & ~F.array_contains(stop, t))


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """(query_id, term, n_terms): the distinct tokens of each query."""
    terms = queries.select(F.col(query_id).alias("query_id"),
                           F.array_distinct(tokens(F.col(text))).alias("_terms"))
    return terms.select("query_id", F.explode("_terms").alias("term"),
                        F.size("_terms").alias("n_terms"))


def text_scores(docs: DataFrame, doc_id: str, text: Column, terms: DataFrame) -> DataFrame:
    """(query_id, doc_id, score) for documents holding every query term."""
    words = docs.select(F.col(doc_id).alias("doc_id"), F.explode(tokens(text)).alias("term"))
    term_set = terms.select("term").distinct()
    if term_set.count() <= MAX_BROADCAST_TERMS:
        term_set = F.broadcast(term_set)
    tf = words.join(term_set, "term", "left_semi").groupBy("doc_id", "term") \
        .agg(F.count(F.lit(1)).alias("tf"))
    joined = tf.join(terms, "term")
    per_doc = joined.groupBy("query_id", "doc_id").agg(
        F.count(F.lit(1)).alias("_matched"), F.first("n_terms").alias("_n"),
        F.sum(F.col("tf") / (F.col("tf") + 1)).alias("_sum"))
    return per_doc.where(F.col("_matched") == F.col("_n")) \
        .select("query_id", F.col("doc_id").alias(doc_id),
                (F.col("_sum") / F.col("_n")).alias("score"))
