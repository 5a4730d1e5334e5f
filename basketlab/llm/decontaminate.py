"""Documents that contain benchmark items, also with their passages in another order.

For each document and item that share a run of words, greedy string tiling covers
the item with pieces of the document: the longest common run first, then the
longest of what is left, and so on.  Tiles never overlap on either side, and their
order doesn't matter.  A document is contaminated by an item once its tiles cover
enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.own_ids import drop_by_id
from basketlab.llm.wordhash import shingle_hashes, text_blocks, word_hashes, word_spans

# Shortest tile, in words.
MIN_TILE = 5
# Share of an item's words that tiles must cover, in percent.
MIN_COVERAGE = 50

# Benchmark text sent to the executors at once.  A larger benchmark is searched in
# several rounds over the documents.
ROUND_BYTES = 64 << 20


class Benchmark:
    """Word hashes of some benchmark items, with an index of their word runs."""

    def __init__(self, items: pa.Table, width: int):
        self.width = width
        self.item_ids, self.words = items["item_id"].to_pylist(), []
        runs, owners = [], []
        for first_row, data, offsets in text_blocks(items["text"].combine_chunks()):
            starts, ends, first_word = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            self.words += [words[a:b] for a, b in zip(first_word[:-1], first_word[1:], strict=True)]
            hashes, first = full_runs(words, first_word, width)
            runs.append(hashes)
            owners.append(first_row + np.repeat(np.arange(len(first) - 1), np.diff(first)))
        runs, owners = np.concatenate([np.empty(0, np.uint64), *runs]), np.concatenate([np.empty(0, np.int64), *owners])
        order = np.argsort(runs, kind="stable")
        self.runs, self.owners = runs[order], owners[order]

    def seeds(self, words: np.ndarray, first_word: np.ndarray) -> np.ndarray:
        """Each text and item that have a run of words in common, as rows of two indices."""
        hashes, first = full_runs(words, first_word, self.width)
        low = np.searchsorted(self.runs, hashes)
        hit = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == hashes) if len(self.runs) else low[:0]
        low, high = low[hit], np.searchsorted(self.runs, hashes[hit], side="right")
        text = np.searchsorted(first, hit, side="right") - 1
        item = self.owners[np.concatenate([np.empty(0, np.int64), *map(np.arange, low, high)])]
        return np.unique(np.column_stack((np.repeat(text, high - low), item)), axis=0)


def full_runs(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of exactly ``width`` words, and the index of each text's first one."""
    hashes, first = shingle_hashes(words, first_word, width)
    short = np.diff(first_word) < width
    kept = np.repeat(~short, np.diff(first))
    return hashes[kept], np.concatenate(([0], np.cumsum(np.where(short, 0, np.diff(first)))))


def _free_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and rolling hash of each run of ``length`` words that no tile touches."""
    base = np.uint64(0x9E3779B97F4A7C15)
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    taken = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    # Hashes of all runs by doubling: a run of 2n words is two of n.
    result, done, block, size = np.zeros(count, np.uint64), 0, words, 1
    factor = base
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                result = result * factor + block[done : done + count]
                done += size
            if 2 * size > length:
                return starts, result[starts]
            block = block[:-size] * factor + block[size:]
            factor, size = factor * factor, 2 * size


def tile(item: np.ndarray, text: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(start in item, start in text, length)``, longest first.

    Looks for common runs of one length after the other, from the longest possible
    down, by comparing rolling hashes of the words that are still free.  Lengths
    with no common run are skipped by bisection, as a common run holds shorter ones.
    """
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)

    def matches(length: int) -> tuple[np.ndarray, np.ndarray]:
        at_item, hash_item = _free_runs(item, free_item, length)
        at_text, hash_text = _free_runs(text, free_text, length)
        _, first = np.unique(hash_text, return_index=True)
        hash_text, at_text = hash_text[first], at_text[first]
        if not len(hash_text):
            return at_item[:0], at_text
        place = np.minimum(np.searchsorted(hash_text, hash_item), len(hash_text) - 1)
        same = hash_text[place] == hash_item
        return at_item[same], at_text[place[same]]

    tiles = []
    longest = min(len(item), len(text))
    while longest >= min_tile:
        low, high = min_tile - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < min_tile:
            break
        for a, b in zip(*matches(longest), strict=True):
            if free_item[a : a + longest].all() and free_text[b : b + longest].all():
                free_item[a : a + longest] = free_text[b : b + longest] = False
                tiles.append((int(a), int(b), longest))
    return tiles


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: int = MIN_COVERAGE
) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id, item_id, covered_words, item_words, tiles``.

    Words are split at ASCII white space, and A-Z count as a-z.  Items with fewer
    than ``min_tile`` words are too short to tell from ordinary text and are never
    found.  Null texts count as empty and contain nothing.  Repeated documents or
    items give a row each, and empty tables an empty result.  Other columns are
    ignored.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = -(-size // ROUND_BYTES) or 1
    found = None
    for k in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k) if rounds > 1 else items
        hits = _search(docs, part.toArrow(), min_tile, min_coverage)
        found = hits if found is None else found.unionByName(hits)
    return found


def _search(docs: DataFrame, items: pa.Table, min_tile: int, min_coverage: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(Benchmark(items, min_tile))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Benchmark = sent.value
        for batch in batches:
            rows = []
            for first_row, data, offsets in text_blocks(batch["text"]):
                starts, ends, first_word = word_spans(data, offsets)
                words = word_hashes(data, starts, ends)
                for text, item in known.seeds(words, first_word):
                    wanted = known.words[item]
                    tiles = tile(wanted, words[first_word[text] : first_word[text + 1]], min_tile)
                    covered = sum(length for _, _, length in tiles)
                    if 100 * covered >= min_coverage * len(wanted):
                        doc_id = batch["doc_id"][first_row + int(text)].as_py()
                        rows.append((doc_id, known.item_ids[item], covered, len(wanted), len(tiles)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "covered_words", "item_words", "tiles"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, covered_words long, item_words long, tiles long"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return drop_by_id(docs, lambda rows: contaminated_documents(rows, benchmark))
