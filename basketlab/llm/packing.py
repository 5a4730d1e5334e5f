"""Documents tokenised and packed into training sequences with almost no padding.

Packing is online: each document goes into a partly filled window as it comes,
chosen so that the squared numbers of windows at each fill level add up to as
little as possible.  That keeps windows of many different fills at hand, so a
later document nearly always completes one.  Each task packs the documents it
reads; nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketlab.llm.memo import Arrays, Memo, binary_column, edges_of
from basketlab.llm.wordhash import text_blocks

# When this many windows are open at once, documents that fit in none are cut to
# complete one.  Bounds memory where no two documents fit together.
MAX_OPEN_WINDOWS = 4096

_BLOCK_BYTES = 2 << 20
_KNOWN_PIECES = 300_000
_ENCODE_AT_ONCE = 5_000


def _bytes(*ranges: range) -> np.ndarray:
    """A table of 256 that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    for values in ranges:
        table[values] = True
    return table


_LETTER = _bytes(range(0x41, 0x5B), range(0x61, 0x7B))
# ASCII marks but the apostrophe, which contractions hold.
_MARK = _bytes(range(0x21, 0x27), range(0x28, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))
# No white space begins with these; 0xC3 leads the accented Latin letters.
_VISIBLE = _bytes(range(0x21, 0x7F), range(0xC3, 0xC4))


class TextTokenizer:
    """Token ids of whole texts, from a byte-level BPE file of the tokenizers library.

    No token of such a vocabulary reaches across a word's end: the place before a
    space that a visible character follows, between a letter and a mark, or
    between a visible character and a line feed.  Texts are cut there, and each
    distinct piece of a block is encoded only once; the ids are those of the whole text.
    A special token's text, such as ``<|endoftext|>``, is a piece of its own and
    becomes that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Memo(self._encoded, _KNOWN_PIECES)

    def _encoded(self, pieces: pa.LargeBinaryArray) -> list[Arrays]:
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [np.empty(0, dtype=np.uint32)], [np.empty(0, dtype=np.int64)]
        for k in range(0, len(texts), _ENCODE_AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[k : k + _ENCODE_AT_ONCE], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return [(np.concatenate(ids), edges_of(np.concatenate(lengths)))]

    def _special_places(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start and end of each special token's text that lies within one text, from the left."""
        block = data.tobytes()
        if any(token in block for token in self.special):
            for found in re.finditer(b"|".join(map(re.escape, self.special)), block):
                if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end(), "left"):
                    yield found.span()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block in one array, and where each text's begin."""
        left, right = data[:-1], data[1:]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (_LETTER[left] & _MARK[right]) | (_VISIBLE[left] & (right == 0x0A))
        cut[: len(right)] |= (left == 0x20) & _VISIBLE[right]
        for start, end in self._special_places(data, offsets):
            cut[max(start - 1, 0) : end] = False  # spaces before it belong together, as at a text's end
            cut[[start, end]] = True
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        [(tokens, first)] = self.pieces.look_up(binary_column((data, cuts)))
        return tokens, first[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per Python worker, so that later tasks know the pieces of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return TextTokenizer(path)


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class SumOfSquaresPacker:
    """Packs documents into windows of ``size`` tokens; yields each window's pieces once it is closed.

    Documents longer than a window fill whole ones first.  With ``max_open`` windows
    open, none is opened any more: a document that fits in none of them completes a
    window of the commonest fill level, which lowers the sum of squares most, and its
    rest goes on to the next.  :meth:`close` fills up
    the windows that are still open from each other, and cuts the last one into
    sequences whose lengths are powers of two, which need no padding.
    """

    def __init__(self, size: int, max_open: int = MAX_OPEN_WINDOWS):
        self.size, self.max_open, self.open = size, max_open, 0
        self.count = np.zeros(size + 1, dtype=np.int64)  # open windows at each fill level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def best_level(self, length: int) -> int:
        """The fill level to put ``length`` tokens on; 0 opens a window.

        Moving a window from level h to h + length changes the sum of squares by
        2 * (count[h + length] - count[h]) + 2, and by one less where the window was
        empty or becomes full.  Ties go to the fullest window.
        """
        left = self.count[: self.size - length + 1]
        gain = 2 * (self.count[length:] - left)
        gain[[0, -1]] -= 1
        fits = np.flatnonzero(left)
        choices = np.concatenate(([0], fits))
        return int(choices[len(choices) - 1 - np.argmin(gain[choices][::-1])])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        length = len(piece.ids)
        if not length:
            return
        piece = piece._replace(ids=piece.ids.copy())  # lets go of the rest of a long document
        level = self.best_level(length)
        if not level and self.open >= self.max_open:
            level = int(np.argmax(self.count))
            if level + length > self.size:
                piece, rest = piece.cut(self.size - level)
                yield from self._put(piece, level)
                yield from self.add(rest)
                return
        yield from self._put(piece, level)

    def _put(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        """Add a piece to a window of the given fill level, or to a new one at level 0."""
        if level:
            window = self.windows[level].pop()
            self.count[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            yield window
            return
        self.windows[level].append(window)
        self.count[level] += 1
        self.open += 1

    def close(self) -> Iterator[list[Piece]]:
        left = deque(window for level in self.windows for window in level)
        self.__init__(self.size, self.max_open)
        while left:
            window = left.pop()
            gap = self.size - sum(len(piece.ids) for piece in window)
            while gap and left:
                piece = left[0].pop()
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    left[0].append(rest)
                window.append(piece)
                gap -= len(piece.ids)
                if not left[0]:
                    left.popleft()
            yield from [window] if not gap else self._powers_of_two(window)

    @staticmethod
    def _powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
        pieces = deque(window)
        total = sum(len(piece.ids) for piece in window)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = pieces.popleft()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.appendleft(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document is its text's token ids and then ``end_id``.  Its piece from
    ``start`` on lies at ``offset`` of sequence ``sequence_id``; ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit integers.  Each token lies in
    exactly one piece.  Every sequence is full or has a power of two as length.

    A null text counts as empty, so it packs as a lone ``end_id``.  Repeated rows
    are packed each, an empty table gives an empty result, and other columns are
    ignored.  ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it must exist on every
    executor, and defaults to what TOKENIZER_DIR names there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        packer = SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype=np.uint32)

        def rows(windows: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for window in windows:
                offset = 0
                for piece in window:
                    yield (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, sequence, offset, piece.ids.astype("<u4").tobytes())
                    offset += len(piece.ids)
                sequence += 1

        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, data, offsets in text_blocks(batch["text"], _BLOCK_BYTES):
                tokens, starts = tokenizer.encode(data, offsets)
                packed: list[tuple] = []
                for row in range(len(offsets) - 1):
                    ids = np.concatenate((tokens[starts[row] : starts[row + 1]], end))
                    packed += rows(packer.add(Piece(doc_ids[first + row], 0, ids, len(ids))))
                yield _batch(packed)
        yield _batch(list(rows(packer.close())))

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns[:6]), pa.array(columns[6], pa.binary())], names)
