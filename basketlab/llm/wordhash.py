"""Vectorised word and shingle hashing over whole Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Hashes are 64 bits and
the same in every process, so they can be joined across tasks.

All functions work on one flat byte buffer, so a column of many short texts
costs the same as a few long ones.  :func:`text_blocks` keeps each buffer near a
fixed size, which bounds memory whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A block of texts is closed once it holds this many bytes.  One longer text
# forms a block of its own.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` for consecutive rows of a string column.

    Null texts count as empty.  ``offsets`` has one entry more than the block
    has rows and starts at 0.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of every word, and the index of each text's first word.

    The last array has one entry per text plus a final total.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    solid = ~_SPACE[data]
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only block-sized tables stay in memory."""
    if n > 2 * BLOCK_BYTES:
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if len(_POWERS.get("up", ())) < n:
        _POWERS["up"] = _powers(_BASE, n)
        _POWERS["down"] = _powers(_BASE_INVERSE, n)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit over the output."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from one running polynomial over the buffer."""
    up, down = _cached_powers(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the index of each text's first one.

    A text with fewer words than ``width``, but at least one, has a single
    shingle made of all of them.  Repeats within a text are kept.
    """
    counts = np.diff(first_word)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(per_text)))
    position = np.arange(first[-1]) - np.repeat(first[:-1] - first_word[:-1], per_text)
    length = np.repeat(np.minimum(counts, width), per_text)
    hashed = np.zeros(len(position), dtype=np.uint64)
    for k in range(width):
        inside = length > k
        word = words[np.minimum(position + k, max(len(words) - 1, 0))] if len(words) else words
        hashed = np.where(inside, mix(hashed * _BASE + word + np.uint64(k + 1)), hashed)
    return hashed, first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text begins."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(first)))
