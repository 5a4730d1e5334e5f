"""Number arrays remembered by key, for columns in which few distinct keys make up most rows.

Arrays of different lengths are kept in one, ``values``; the k-th is
``values[edges[k]:edges[k + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

Arrays = tuple[np.ndarray, np.ndarray]


def edges_of(lengths: np.ndarray) -> np.ndarray:
    """Where arrays of these lengths begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths)))


def take(arrays: Arrays, index: np.ndarray) -> Arrays:
    """The arrays at the given places, one after another."""
    values, edges = arrays
    start = edges[index]
    length = edges[index + 1] - start
    first = edges_of(length)
    return values[np.arange(first[-1]) + np.repeat(start - first[:-1], length)], first


def binary_column(arrays: Arrays) -> pa.LargeBinaryArray:
    """A column with the bytes of each array."""
    values = np.ascontiguousarray(arrays[0])
    offsets = pa.py_buffer(np.asarray(arrays[1], dtype=np.int64) * values.itemsize)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(arrays[1]) - 1, [None, offsets, pa.py_buffer(values)])


def from_binary_column(column: pa.LargeBinaryArray, kind: type) -> Arrays:
    """The reverse of :func:`binary_column`."""
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = np.dtype(kind).itemsize
    values = np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]] if data else np.empty(0, np.uint8)
    return values.view(kind), (edges - edges[0]) // size


class Memo:
    """Arrays for each key, computed once for keys that come often.

    ``compute`` takes a column of new keys and returns some :data:`Arrays` with an
    array for each.  Only keys that a column holds more than once are remembered:
    most of the others never come again, and would fill the memory.  Once more
    than ``limit`` keys are known, all are forgotten.
    """

    def __init__(self, compute: Callable[[pa.LargeBinaryArray], Sequence[Arrays]], limit: int):
        self.compute, self.limit = compute, limit
        self.known: dict[bytes, int] = {}
        self.found: list[Arrays] = []

    def look_up(self, keys: pa.LargeBinaryArray) -> list[Arrays]:
        """What ``compute`` returns for all the keys, repeated ones included."""
        coded = keys.dictionary_encode()
        index = np.asarray(coded.indices)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)  # much faster than to_pylist
        if len(self.known) > self.limit:
            self.known, self.found = {}, []
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        often = np.bincount(index, minlength=len(distinct))[new] > 1
        new = np.concatenate((new[often], new[~often]))
        found = self.found
        if len(new) or not found:
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            computed = self.compute(coded.dictionary.take(pa.array(new)))
            old = found or [(values[:0], edges[:1]) for values, edges in computed]
            found = [(np.concatenate((v, w)), np.concatenate((e, e[-1] + f[1:]))) for (v, e), (w, f) in zip(old, computed, strict=True)]
            self.known.update((distinct[k], int(place[k])) for k in new[: np.count_nonzero(often)])
            ends = len(self.known) + 1
            self.found = [(values[: edges[ends - 1]].copy(), edges[:ends].copy()) for values, edges in found]
        return [take(arrays, place[index]) for arrays in found]
