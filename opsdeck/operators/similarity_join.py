"""Exact similarity join of one table of vectors: all pairs at or above a cosine, without comparing all pairs.

Every vector lives in the cell of its nearest centre.  Two vectors of different cells lie on either side of the
plane between the two centres, so if they are at most a distance apart, so is each of them from that plane.  A vector
therefore visits only the cells whose plane it lies that near to.  Centres decide how much is compared, never what
is found.  Vectors without any clusters visit most cells, and the join then costs what comparing all pairs costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdeck.session import shared_dir

# Vectors that live in one cell, about.  A fuller cell is cut into blocks of this size.
CELL_VECTORS = 4_000
# Most centres, which every task holds (384 wide: 30 MB).
MAX_CENTRES = 10_000
# Vectors compared with a block in one matrix product.
STEP = 1_000

PAIRS = "id_a long, id_b long, similarity double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, np.float64) for v in vectors])


def _units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_cells(centres: np.ndarray, least: float):
    """Task that adds to each vector its cells: the own one first, then those of smaller number that it visits."""
    reach = np.sqrt(max(2 - 2 * least, 0.0)) + 1e-6
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0.0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            near = _units(_matrix(batch["vector"])) @ centres.T
            own = near.argmax(axis=1)
            # Twice the distance from a plane is the difference of squared distances over that of the centres.
            visits = near.max(axis=1)[:, None] - near <= reach * apart[own]
            batch["cells"] = [[home, *np.flatnonzero(row[:home])] for home, row in zip(own, visits)]
            yield batch
    return run


def _pairs(ids: np.ndarray, rows: np.ndarray, other_ids: np.ndarray, others: np.ndarray, least: float,
           best: int | None, itself: bool) -> Iterator[pd.DataFrame]:
    """Pairs between a block and other vectors, or within the block, a step at a time."""
    norms = np.linalg.norm(rows, axis=1)
    for start in range(0, len(other_ids), STEP):
        part = others[start:start + STEP]
        cosines = part @ rows.T / np.outer(np.linalg.norm(part, axis=1), norms)
        i, j = np.nonzero(cosines >= least)
        if itself:
            i, j = i[i + start < j], j[i + start < j]
        a, b = other_ids[start + i], ids[j]
        found = pd.DataFrame({"id_a": np.minimum(a, b), "id_b": np.maximum(a, b), "similarity": cosines[i, j]})
        found = found[found["id_a"] < found["id_b"]]
        if best is not None:
            found = found.sort_values(["similarity", "id_a", "id_b"], ascending=[False, True, True]).head(best)
        if len(found):
            yield found


def compare_blocks(least: float, best: int | None):
    """Task over rows sorted by block, those that live in it before its visitors.  It holds one block at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, living, ids, rows = None, [], None, None

        def settle() -> Iterator[pd.DataFrame]:
            """Compare the block with itself once all that live in it have come."""
            nonlocal living, ids, rows
            if living:
                block = pd.concat(living)
                living, ids, rows = [], block["id"].to_numpy(), _matrix(block["vector"])
                yield from _pairs(ids, rows, ids, rows, least, best, itself=True)

        for batch in batches:
            for (cell, block, visitor), part in batch.groupby(["cell", "block", "visitor"]):
                if (cell, block) != key:
                    yield from settle()
                    key, ids, rows = (cell, block), None, None
                if not visitor:
                    living.append(part)
                    continue
                yield from settle()
                if ids is not None:
                    yield from _pairs(ids, rows, part["id"].to_numpy(), _matrix(part["vector"]), least, best, itself=False)
        yield from settle()
    return run


def close_pairs(vectors: DataFrame, least: float, best: int | None = None,
                cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Pairs ``id_a < id_b`` of ``vectors`` (id: long, vector; none zero or null) whose cosine is ``least`` or more,
    each once.  With ``best``, tasks may leave out pairs that are not among the ``best`` greatest of all."""
    shared_dir(vectors.sparkSession)
    wanted = min(-(-vectors.count() // cell_vectors), MAX_CENTRES)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).toPandas()
    if chosen.empty:
        return vectors.sparkSession.createDataFrame([], PAIRS)
    centres = np.unique(_units(_matrix(chosen["vector"])), axis=0)
    vector_type = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("id", "vector").mapInPandas(
        find_cells(centres, least), f"id long, vector {vector_type}, cells array<int>").checkpoint()
    # One row for each cell.
    blocks = placed.groupBy(F.col("cells")[0].alias("cell")).agg(
        F.ceil(F.count(F.lit(1)) / cell_vectors).cast("int").alias("blocks"))
    stays = placed.select("id", "vector", F.posexplode("cells").alias("visit", "cell")) \
        .join(F.broadcast(blocks), "cell") \
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    last = F.when(F.col("visit") == 0, F.col("own")).otherwise(F.col("blocks") - 1)
    rows = stays.withColumn("block", F.explode(F.sequence(F.lit(0), last))).select(
        "cell", "block", ((F.col("visit") > 0) | (F.col("block") != F.col("own"))).alias("visitor"), "id", "vector")
    return rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "visitor") \
        .mapInPandas(compare_blocks(least, best), PAIRS)
