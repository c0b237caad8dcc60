"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as
high as the positive does.

Vectors are rounded to whole numbers, so scores are exact and do not depend on the order of sums.
They come from matrix products in a residue number system: the vectors modulo several small
primes are multiplied as 32-bit floats, small enough that no sum is rounded, and the Chinese
remainder theorem turns the residues into the signed score.

Anchors are sent to the tasks in blocks of bounded size.  Each block is scored against all rows
twice: to find the positives, and to find the negatives in the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdeck.llm import textcols
from opsdeck.operators.ranking import top_n_per_group

# Components are multiplied by this before they are rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this share of the positive's score, in percent, and at most as much.
LEAST_SHARE = 80
# Numbers in a block of anchors, and scores that a task computes at once.
BLOCK_VALUES, HELD_SCORES = 8_000_000, 2_000_000
# Whole numbers up to here are exact in 32-bit floats; products are summed over this many components.
EXACT, SUMMED = 1 << 24, 1024
# Scores stay below this, so that a hundred times a score fits 64 bits.
LARGEST_SCORE = 1 << 56


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """id, label and whole-number vector of the rows that take part: those with an id, a label and a
    vector without null, infinite or undefined components."""
    # Only finite numbers differ from themselves by 0.
    finite = F.forall("vector", lambda x: F.coalesce(x - x == 0, F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite) \
        .select("id", "label", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector"))


# ---------------------------------------------------------------- residues

def primes_for(width: int, bound: int) -> list[int]:
    """Odd primes, the largest whose products can be summed exactly, until they can tell apart all
    scores from -``bound`` to ``bound``."""
    number = 2 * int((EXACT / min(max(width, 1), SUMMED)) ** 0.5) + 1
    chosen, product = [], 1
    while product <= 2 * bound:
        if all(number % d for d in range(3, int(number ** 0.5) + 1, 2)):
            chosen.append(number)
            product *= number
        number -= 2
    return chosen


class Residues:
    """Vectors (rows of a matrix) modulo each prime, centred on 0."""

    def __init__(self, primes: list[int], parts: list[np.ndarray]):
        self.primes, self.parts = primes, parts

    @classmethod
    def of(cls, vectors: np.ndarray, primes: list[int]) -> Residues:
        return cls(primes, [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes])

    def __len__(self) -> int:
        return len(self.parts[0])

    def rows(self, some: slice) -> Residues:
        return Residues(self.primes, [p[some] for p in self.parts])

    def scores(self, others: Residues) -> np.ndarray:
        """Exact inner products with each of the others."""
        total, product = np.zeros((len(self), len(others)), np.int64), 1
        for p, a, b in zip(self.primes, self.parts, others.parts):
            residue = sum((a[:, k:k + SUMMED] @ b[:, k:k + SUMMED].T).astype(np.int64)
                          for k in range(0, max(a.shape[1], 1), SUMMED))
            # The multiple of all primes so far that makes the total right for this one too.  Its
            # factor is centred on 0, and so is the total.
            factor = (residue - total) % p * pow(product, -1, p)
            total += ((factor + p // 2) % p - p // 2) * product
            product *= p
        return total


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """A matrix of the vectors; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return matrix


# ---------------------------------------------------------------- selection

NOTHING = np.iinfo(np.int64).min


class Best:
    """The highest scores offered to each of some lists, ties by smaller id."""

    def __init__(self, lists: int, size: int):
        self.scores, self.ids = np.full((lists, size), NOTHING), np.zeros((lists, size), np.int64)

    def offer(self, lists: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer the allowed ones of ``scores`` (lists x rows); the rows' ``ids`` ascend."""
        size = self.scores.shape[1]
        offered = np.where(allowed, scores, NOTHING)
        least = self.scores[lists, -1:]
        if len(ids) > size:
            # A list takes no more than its size from these rows.
            least = np.maximum(least, np.partition(offered, len(ids) - size, axis=1)[:, len(ids) - size, None])
        owner, row = np.nonzero(allowed & (offered >= least))
        order = np.lexsort((row, -offered[owner, row], owner))
        owner, row = owner[order], row[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        owner, row, place = (a[place < size] for a in (owner, row, place))
        new, new_ids = np.full((len(scores), size), NOTHING), np.zeros((len(scores), size), np.int64)
        new[owner, place], new_ids[owner, place] = offered[owner, row], ids[row]
        both, both_ids = np.hstack([self.scores[lists], new]), np.hstack([self.ids[lists], new_ids])
        # ~x falls as x rises, for the smallest number too.
        order = np.lexsort((both_ids, ~both), axis=1)[:, :size]
        self.scores[lists], self.ids[lists] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)


class Anchors:
    """A block of anchors: ids, labels (numbered) and vectors."""

    def __init__(self, rows: pa.Table, primes: list[int], width: int):
        rows = rows.combine_chunks().sort_by("id")
        self.ids, self.width = rows["id"].to_numpy(), width
        self.labels = pc.unique(rows["label"])
        self.label = pc.index_in(rows["label"], self.labels).to_numpy()
        self.vectors = Residues.of(padded(rows["vector"].combine_chunks(), width), primes)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Some anchors, their scores with some rows, whether the labels are alike, and the rows' ids,
        which ascend."""
        for batch in batches:
            batch = batch.sort_by("id")
            ids = batch["id"].to_numpy()
            label = pc.fill_null(pc.index_in(batch["label"], self.labels), -1).to_numpy()
            rows = Residues.of(padded(batch["vector"], self.width), self.vectors.primes)
            for low in range(0, len(ids), 4096):
                part = slice(low, low + 4096)
                for first in range(0, len(self.ids), HELD_SCORES // 4096):
                    some = slice(first, first + HELD_SCORES // 4096)
                    yield (some, self.vectors.rows(some).scores(rows.rows(part)),
                           self.label[some, None] == label[None, part], ids[part])


def positives_of(batches: Iterator[pa.RecordBatch], anchors: Anchors, count: int) -> Iterator[pa.RecordBatch]:
    best = Best(len(anchors.ids), count)
    for some, scores, alike, ids in anchors.scored(batches):
        best.offer(some, scores, alike & (anchors.ids[some, None] != ids), ids)
    anchor, place = np.nonzero(best.scores > NOTHING)
    yield pa.RecordBatch.from_arrays(
        [pa.array(a) for a in (anchors.ids[anchor], best.ids[anchor, place], best.scores[anchor, place])],
        names=["anchor_id", "positive_id", "positive_score"])


def negatives_of(batches: Iterator[pa.RecordBatch], anchors: Anchors, positives: list[tuple[np.ndarray, np.ndarray]],
                 count: int, least_share: int) -> Iterator[pa.RecordBatch]:
    """``positives`` holds ids and scores by rank, one per anchor; score ``NOTHING`` where there is none."""
    best = [Best(len(anchors.ids), count) for _ in positives]
    for some, scores, alike, ids in anchors.scored(batches):
        for held, (_, limit) in zip(best, positives):
            top = limit[some, None]
            known = top > NOTHING
            inside = (100 * scores >= least_share * np.where(known, top, 0)) & (scores <= top)
            held.offer(some, scores, ~alike & known & inside, ids)
    for held, (positive, limit) in zip(best, positives):
        anchor, place = np.nonzero(held.scores > NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (anchors.ids[anchor], positive[anchor], held.ids[anchor, place], limit[anchor],
                                   held.scores[anchor, place])],
            names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def mine(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_share: int = LEAST_SHARE, block_values: int = BLOCK_VALUES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score: for every row of
    ``anchors`` and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of
    other labels whose score is ``least_share`` to 100 percent of the positive's.

    Scores are inner products, ties go to smaller ids.  Rows without an id or label, or with a missing or
    not finite component, take no part; a shorter vector counts as ending in zeros.  Repeated rows count
    each time, but an id is one anchor only, and a row with the anchor's own id is no positive.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, label_col, vector_col)
    asked = usable(anchors, id_col, label_col, vector_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, largest = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    bound = int(1.001 * (largest or 0)) + 1
    if bound >= LARGEST_SCORE:
        raise ValueError("vectors are too long for exact scores")
    width, count = width or 0, asked.count()
    primes = primes_for(width, bound)
    blocks = -(-count * max(width, 1) // block_values)
    schema = ("anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        block = Anchors(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow(), primes, width)
        sent = spark.sparkContext.broadcast(block)
        near = rows.mapInArrow(lambda batches, sent=sent: positives_of(batches, sent.value, positives),
                               "anchor_id long, positive_id long, positive_score long")
        near = top_n_per_group(near, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives).toArrow()
        by_rank = [(np.zeros(len(block.ids), np.int64), np.full(len(block.ids), NOTHING)) for _ in range(positives)]
        place = np.searchsorted(block.ids, near["anchor_id"].to_numpy())
        for k, (ids, scores) in enumerate(by_rank, 1):
            of_rank = near["rank"].to_numpy() == k
            ids[place[of_rank]] = near["positive_id"].to_numpy()[of_rank]
            scores[place[of_rank]] = near["positive_score"].to_numpy()[of_rank]
        limits = spark.sparkContext.broadcast(by_rank)
        found = found.unionByName(textcols.written(rows.mapInArrow(
            lambda batches, sent=sent, limits=limits: negatives_of(
                batches, sent.value, limits.value, negatives, least_share), schema)))
    return top_n_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")],
                           negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                             "positive_score", "negative_score")
