"""Groups of embeddings that point nearly the same way, within each label.

Spherical k-means divides all directions into cells, and vectors are compared within
cells only, block by block as matrix products.  A vector near the border of another
cell visits that one too, so no pair is missed.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.components import connected_components
from basketlab.runtime import saved_table

# Cells are fitted on about this many vectors, drawn at random.
SAMPLE = 20_000
# Cells are made for about this many vectors each, but fewer if a vector would
# otherwise go to more than MAX_PLACES cells on average.
VECTORS_PER_CELL = 5_000
MAX_CELLS = 1_024
MAX_PLACES = 4
# A cell is compared in blocks of this many vectors, and these in tiles.
BLOCK = 8_192
_TILE = 1_024
_ROUNDS = 10
_TINY = np.finfo(float).tiny


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision; shorter ones end in zeros."""
    lengths = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(vectors), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=_TINY)  # squares of extreme values would overflow
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), _TINY)


def spherical_kmeans(rows: np.ndarray, cells: int, rng: np.random.Generator) -> np.ndarray:
    """Unit centres of up to ``cells`` groups of unit vectors."""
    centres = rows[rng.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(_ROUNDS):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, _TINY), centres)
    return np.unique(centres, axis=0)


def places(rows: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which later cells it must visit.

    Cells meet halfway between their centres.  A vector within the angle of
    ``cosine`` of that border may have a partner on the other side.  Of two cells,
    only the first one's vectors visit the other.
    """
    width = min(rows.shape[1], centres.shape[1])  # what is missing counts as zeros
    score = rows[:, :width] @ centres[:, :width].T
    own = score.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    beyond = score[np.arange(len(rows)), own][:, None] - score
    near = beyond <= np.sqrt(1 - cosine**2) * apart[own] + 1e-6
    return own, near & (np.arange(len(centres)) > own[:, None])


def fit_cells(vectors: DataFrame, cosine: float) -> np.ndarray:
    """Centres of cells for all vectors, fitted on a sample of bounded size."""
    n = vectors.count()
    sample = vectors.sample(min(1.0, SAMPLE / max(n, 1)), seed=1).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return np.zeros((1, 1))
    rows, rng = unit_vectors(sample), np.random.default_rng(1)
    cells = min(-(-n // VECTORS_PER_CELL), MAX_CELLS)
    while True:
        centres = spherical_kmeans(rows, cells, rng)
        if cells == 1 or 1 + places(rows[:_TILE], centres, cosine)[1].sum(axis=1).mean() <= MAX_PLACES:
            return centres
        cells = cells // 2


def _in_cells(classes: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Each distinct vector in its own cell and those it visits: ``class_id, label, embedding, copies, cell, visits``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, _TILE) for batch in batches for k in range(0, len(batch), _TILE)):
            own, near = places(unit_vectors(part["embedding"]), centres, cosine)
            row, cell = np.nonzero(near)
            table = pa.Table.from_batches([part]).take(np.concatenate((np.arange(len(own)), row)))
            table = table.append_column("cell", pa.array(np.concatenate((own, cell)), pa.int64()))
            visits = pa.array(np.repeat([False, True], [len(own), len(row)]))
            yield from table.append_column("visits", visits).to_batches()

    columns = classes.select("class_id", "label", "embedding", "copies")
    kinds = dict(columns.dtypes)
    return columns.mapInArrow(assign, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()) + ", cell long, visits boolean")


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Split large cells so that every two members meet once: adds ``size`` and ``left, right, block``."""
    key = ["label", "size", "cell"]
    placed = placed.withColumn("size", F.size("embedding"))
    blocks = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))
    placed = placed.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("*", F.least("block", "met").alias("left"), F.greatest("block", "met").alias("right")).drop("blocks", "met")


def linked_vectors(table: pa.Table, cosine: float) -> pa.Table:
    """Links among the vectors of one pair of blocks: ``class_id, links, root`` of those that have any.

    ``links`` counts the partners with their copies, and ``root`` is one vector
    for all that are linked here, directly or through others.
    """
    table = table.combine_chunks()
    rows = unit_vectors(table["embedding"].combine_chunks())
    copies, visits, block = (np.asarray(table[name]) for name in ("copies", "visits", "block"))
    crossing = len(table) > 0 and table["left"][0] != table["right"][0]
    links = np.zeros(len(rows), dtype=np.int64)
    root = np.arange(len(rows))
    for i in range(0, len(rows), _TILE):
        for j in range(i, len(rows), _TILE):
            a, b = slice(i, i + _TILE), slice(j, j + _TILE)
            linked = (rows[a] @ rows[b].T >= cosine) & ~(visits[a, None] & visits[None, b])
            if crossing:
                linked &= block[a, None] != block[None, b]
            if i == j:
                linked = np.triu(linked, 1)
            left, right = np.nonzero(linked)
            left, right = left + i, right + j
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            while True:
                x, y = root[left], root[right]
                apart = x != y
                if not apart.any():
                    break
                left, right, x, y = left[apart], right[apart], x[apart], y[apart]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while (root[root] != root).any():
                    root = root[root]
    found = links > 0
    ids = np.asarray(table["class_id"])
    return pa.table({"class_id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if they have the same ``label`` and their cosine, in
    double precision, is at least ``cosine``.  ``n_links`` counts a vector's links,
    ``component_id`` is the smallest ``vec_id`` that it reaches through links, its
    own included, and the vector with that id is ``kept``.

    Vectors are linked with nothing if their label is null, or if they are null,
    empty, all zeros, or hold a null or a value that isn't finite.  So are vectors
    of different lengths, and rows without a ``vec_id``, which are all kept.  Rows
    that repeat a ``vec_id`` count each.  An empty table gives an empty result, and
    other columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = F.coalesce(known & whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.withColumn("usable", usable)
    key = ["label", "embedding"]
    classes = vectors.where("usable").groupBy(*key).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    classes = saved_table(classes, "distinct-vectors")
    placed = saved_table(_in_cells(classes, fit_cells(classes, cosine), cosine), "vectors-in-cells")
    found = _in_blocks(placed).groupBy("label", "size", "cell", "left", "right")
    found = found.applyInArrow(lambda table: linked_vectors(table, cosine), "class_id long, links long, root long")
    found = saved_table(found, "linked-vectors")

    components = connected_components(found.select("class_id", "root"))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "class_id", "left").join(components, F.col("class_id") == F.col("node"), "left")
    classes = saved_table(
        classes.select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id")),
        "vector-components",
    )
    linked = vectors.where("usable").join(classes.hint("merge"), key).select("vec_id", "n_links", "component_id")
    alone = vectors.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
