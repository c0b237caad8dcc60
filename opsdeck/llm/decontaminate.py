"""Benchmark decontamination: find the word windows of benchmark items in a corpus.

The 64-bit hashes of all items' windows form a hash table that every task holds; a large
benchmark is dealt into tables of bounded size, each looked up in a pass of its own.  Every word
window of every document is looked up by hash.  Only those found are kept, and verified
word by word, so no other window is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import textcols

WINDOW = 10
# Hashes that one broadcast holds, about.
TABLE_HASHES = 4_000_000


def item_words(text: Column) -> Column:
    return textcols.words(textcols.ascii_lower(text), textcols.NON_WORD)


def windows_of(words: Column, length: int) -> Column:
    """All runs of ``length`` consecutive words, as an array of structs."""
    count = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(length)])


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """One row per item and distinct window: item_id, words.  An item of fewer words is
    one window; an item without words has none."""
    words = items.select(F.col(id_col).alias("item_id"), item_words(F.col(text_col)).alias("w")) \
        .where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return words.select("item_id", F.explode(F.array_distinct(
        F.transform(starts, lambda i: F.array_join(F.slice("w", i, window), " ")))).alias("words"))


def find_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              item_id_col: str = "item_id", item_text_col: str = "text",
              window: int = WINDOW, table_hashes: int = TABLE_HASHES) -> DataFrame:
    """One row per document with hits: doc_id, text_hash, n_hit (words inside an occurring
    window), items (sorted distinct ids as strings of the items met; an item without an
    id still counts as a hit but is not listed).

    A document is known by its id and the hash of its text, so repeated ids with unlike
    texts stay apart and exact copies share one row.
    """
    by_item = item_windows(items, item_id_col, item_text_col, window)
    by_item = by_item.select("item_id", "words", F.size(F.split("words", " ")).alias("length"))
    distinct = by_item.select("words", "length").distinct()
    # At most ``window`` lengths exist; usually it is one.
    counts = {r.length: r["count"] for r in distinct.groupBy("length").count().collect()}
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                      item_words(F.col(text_col)).alias("w"))
    hits = None
    for length in sorted(counts):
        # The lookup key takes four words spread over the window; the rest is verified.
        anchors = sorted({0, length // 3, 2 * length // 3, length - 1})
        keyed = distinct.where(F.col("length") == length) \
            .withColumn("parts", F.split("words", " ")) \
            .select(F.xxhash64(*[F.get("parts", F.lit(i)) for i in anchors]).alias("hash"), "words")
        probes = own.select("doc_id", "text_hash", F.posexplode(
            windows_of(F.col("w"), length)).alias("at", "x")) \
            .withColumn("hash", F.xxhash64(*[F.col(f"x.w{i}") for i in anchors]))
        passes = -(-counts[length] // table_hashes)
        for number in range(passes):
            table = keyed.select("hash").distinct().where(F.pmod("hash", F.lit(passes)) == number)
            found = textcols.written(probes.join(F.broadcast(table), "hash").select(
                "doc_id", "text_hash", "at", "hash",
                F.concat_ws(" ", *[F.col(f"x.w{i}") for i in range(length)]).alias("words")))
            found = found.join(keyed, ["hash", "words"]).select(
                "doc_id", "text_hash", F.col("at").cast("long"),
                F.lit(length).cast("long").alias("length"), "words")
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return own.where(F.lit(False)).select(
            "doc_id", "text_hash", F.lit(0).cast("long").alias("n_hit"),
            F.expr("cast(array() as array<string>)").alias("items"))
    return summarise(hits, by_item.select("item_id", "words"))


def summarise(hits: DataFrame, by_item: DataFrame) -> DataFrame:
    """Merge the hits of each document: covered words and items met."""
    key = ["doc_id", "text_hash"]
    runs = hits.groupBy(*key).agg(F.array_sort(F.collect_set(
        F.struct("at", "length"))).alias("runs"))
    # Runs come by start, so each adds the words past the furthest end before it.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(acc: Column, run: Column) -> Column:
        end = F.greatest(acc["end"], run["at"] + run["length"])
        return F.struct((acc["n"] + end - F.greatest(F.least(run["at"], end), acc["end"]))
                        .alias("n"), end.alias("end"))

    covered = runs.select(*key, F.aggregate("runs", start, add, lambda a: a["n"]).alias("n_hit"))
    met = hits.select(*key, "words").distinct().join(by_item, "words").groupBy(*key).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    same = covered["doc_id"].eqNullSafe(met["doc_id"]) & (covered["text_hash"] == met["text_hash"])
    return covered.join(met, same, "left").select(
        *[covered[k] for k in key], "n_hit",
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Documents with null or empty texts stay.  An empty benchmark removes nothing.
    """
    hits = find_hits(docs, items, id_col, text_col).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"),
                       F.xxhash64(text_col).alias("own_hash"))
    return rows.join(hits, F.col("own_id").eqNullSafe(F.col("hit_id"))
                     & (F.col("own_hash") == F.col("hit_hash")), "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_hits(docs, textcols.read_table(spark, tables_dir, "benchmark"))
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                      F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
    same = own["doc_id"].eqNullSafe(hits["doc_id"]) & (own["text_hash"] == hits["text_hash"])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return own.join(hits, same, "left").select(
        own["doc_id"], "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
