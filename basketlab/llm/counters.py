"""Large arrays of counts, added up over all tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE = 1 << 13


def total_counts(table: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(batch)``, an array of ``size`` counts, over all batches of a table.

    Tasks send their sums in slices, and each slice is added up as it streams in.
    The driver gets ``size`` numbers, whatever the table's size.
    """
    padded = -(-size // _SLICE) * _SLICE

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(padded, dtype=np.int64)
        for batch in batches:
            total[:size] += count(batch)
        yield slices(enumerate(np.minimum(total, 2**32 - 1).reshape(-1, _SLICE)), "<u4")  # mostly small, so they compress well

    def overall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                total[place] = total.get(place, 0) + np.frombuffer(zlib.decompress(part.as_buffer()), dtype="<u4").astype(np.int64)
        yield slices(total.items(), "<i8")

    def slices(parts, kind: str) -> pa.RecordBatch:
        found = [(place, zlib.compress(counts.astype(kind).tobytes(), 1)) for place, counts in parts if np.any(counts)]
        columns = [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["slice", "counts"])

    schema = "slice int, counts binary"
    total = np.zeros((padded // _SLICE, _SLICE), dtype=np.int64)
    for place, part in table.mapInArrow(per_task, schema).repartition("slice").mapInArrow(overall, schema).collect():
        total[place] = np.frombuffer(zlib.decompress(part), dtype="<i8")
    return total.reshape(-1)[:size]
