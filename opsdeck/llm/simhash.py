"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are indexed by shared masked bit patterns.  The upper nodes of the
index are the patterns of most of the 64 bits: two fingerprints within the distance agree
on at least one of them, so each node can be searched by itself, on any executor.  Below a
node, fingerprints stand in Gray-code order, which puts similar ones side by side; lower
nodes hold the bits all their fingerprints share, and pairs of nodes whose shared bits
already differ too much are pruned as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdeck.llm import textcols
from opsdeck.operators.components import connected_components

SHINGLE, DISTANCE = 3, 2
FAN = 16
BLOCK = 1 << 15


def shingle_hashes(text: Column, shingle: int) -> Column:
    """XXH64 (seed 42) of every run of ``shingle`` words, joined by one space.  A text of fewer
    words is one run; a text without words has none."""
    words = textcols.words(textcols.ascii_lower(text), textcols.BLANKS)

    def hashes(w: Column) -> Column:
        count = F.greatest(F.size(w) - (shingle - 1), F.least(F.size(w), F.lit(1)))
        runs = F.arrays_zip(*[F.slice(w, i + 1, count).alias(f"w{i}") for i in range(shingle)])
        return F.transform(runs, lambda r: F.xxhash64(
            F.concat_ws(" ", *[r[f"w{i}"] for i in range(shingle)])))

    return F.get(F.transform(F.array(words), hashes), F.lit(0))


@F.arrow_udf(T.LongType())
def majority_bits(hashes: pa.Array) -> pa.Array:
    """The bits set in over half the hashes of each list; 0 for an empty list."""
    starts = hashes.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(starts)
    values = hashes.values.to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
    counts = np.zeros((len(sizes), 64), np.int64)
    filled = np.flatnonzero(sizes)
    first, last = starts[:-1][filled], starts[1:][filled]
    for low in range(int(starts[0]), int(starts[-1]), BLOCK):
        high = min(low + BLOCK, int(starts[-1]))
        i, j = np.searchsorted(last, low, "right"), np.searchsorted(first, high, "left")
        bits = np.unpackbits(values[low:high], axis=1)
        counts[filled[i:j]] += np.add.reduceat(bits, np.maximum(first[i:j] - low, 0), axis=0,
                                               dtype=np.int64)
    majority = np.packbits(2 * counts > sizes[:, None], axis=1)
    return pa.array(majority.reshape(-1).view(np.int64))


def index_masks(distance: int) -> list[int]:
    """Masks that each leave out ``distance`` of the segments the 64 bits are cut into."""
    edges = np.linspace(0, 64, distance + 5).round().astype(int)
    segments = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(segments, len(segments) - distance)]


def gray_rank(code: Column) -> Column:
    """Position of a code word in the reflected Gray code."""
    return F.aggregate(F.array(*[F.lit(n) for n in (1, 2, 4, 8, 16, 32)]), code,
                       lambda c, n: c.bitwiseXOR(F.call_function("shiftrightunsigned", c, n)))


def near_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs (i < j) of codes at most ``distance`` bits apart.

    ``codes`` are unsigned and in Gray order.  Every node of the tree over them has
    the bits that all its codes set, and those that any sets.
    """
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts),
                       np.bitwise_or.reduceat(levels[-1][1], starts)))
    child = np.arange(FAN)
    work = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        if level == 0:
            yield a, b
            continue
        every, some = levels[level - 1]
        a = np.broadcast_to((a * FAN)[:, None, None] + child[:, None], (len(a), FAN, FAN)).ravel()
        b = np.broadcast_to((b * FAN)[:, None, None] + child, (len(b), FAN, FAN)).ravel()
        near = (b < len(every)) & ((a < b) if level == 1 else (a <= b))
        a, b = a[near], b[near]
        differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = np.bitwise_count(differ) <= distance
        a, b = a[near], b[near]
        work += [(level - 1, a[i:i + 4096], b[i:i + 4096]) for i in range(0, len(a), 4096)]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of all pairs one label, in place.  Labels are positions of roots."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels[:] = labels[labels]


def search_nodes(distance: int):
    """Link fingerprints below each upper node.  Rows come sorted by node and Gray rank."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            held = np.concatenate([held, rows])
            new = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            if len(new):
                yield link(held[:new[-1]], new, distance)
                held = held[new[-1]:]
        if len(held):
            yield link(held, np.flatnonzero(
                (held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1, distance)
    return search


def link(rows: np.ndarray, new: np.ndarray, distance: int) -> pa.RecordBatch:
    """Edges from each fingerprint to the first one it is linked with in these nodes."""
    codes = rows[:, 2].view(np.uint64) if rows.flags.f_contiguous else \
        np.ascontiguousarray(rows[:, 2]).view(np.uint64)
    bounds = np.unique(np.concatenate([[0], new, [len(rows)]]))
    node = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    labels = np.arange(len(codes))
    small = np.diff(bounds) <= FAN
    # Nodes of a few fingerprints are compared all at once, by the distance between their rows.
    for lag in range(1, FAN):
        a = np.flatnonzero((node[lag:] == node[:-lag]) & small[node[lag:]])
        a = a[np.bitwise_count(codes[a] ^ codes[a + lag]) <= distance]
        merge(labels, a, a + lag)
    for i in np.flatnonzero(~small):
        for a, b in near_pairs(codes[bounds[i]:bounds[i + 1]], distance):
            merge(labels, a + bounds[i], b + bounds[i])
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    signed = codes.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])],
                                      names=["a", "b"])


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``prints`` (distinct ``fingerprint``: long) to the linked ones: node, root.

    A node of the index fixes all but two of six segments, so even if every possible
    fingerprint existed it would hold at most four million of them.
    """
    masks = F.array(*[signed(m) for m in index_masks(distance)])
    rows = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern"), "fingerprint",
        gray_rank(F.col("fingerprint").bitwiseAND(F.bitwise_not("mask"))).alias("rank")) \
        .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank") \
        .select("mask", "pattern", "fingerprint")
    return connected_components(rows.mapInArrow(search_nodes(distance), "a long, b long"))


def signed(mask: int) -> Column:
    mask &= (1 << 64) - 1
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long), component_id (the smallest
    id among all documents reached through links of at most ``distance`` bits).

    Texts without words, null ones too, have fingerprint 0 and are linked like any other.
    A component whose ids are all null has a null component_id.
    """
    prints = textcols.written(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        majority_bits(shingle_hashes(F.col(text_col), shingle)).alias("fingerprint")))
    distinct = textcols.written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = near_fingerprints(distinct.select("fingerprint"), distance)
    joined = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    members = joined.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(members, "fingerprint") \
        .select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the
    smallest id.  Repeated rows and repeated ids count as documents of their own."""
    key = [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id_key"),
           F.xxhash64(text_col).alias("hash_key")]
    chosen = group_documents(docs, id_col, text_col, shingle, distance).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("c")) \
        .select(F.coalesce(F.col("c.doc_id").cast("string"), F.lit("")).alias("id_key"),
                F.col("c.text_hash").alias("hash_key"))
    rows = docs.select(*key, F.struct("*").alias("row"))
    return rows.join(chosen, ["id_key", "hash_key"]).groupBy("id_key", "hash_key") \
        .agg(F.first("row").alias("row")).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_documents(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
