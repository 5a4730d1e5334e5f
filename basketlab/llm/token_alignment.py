"""Which tokens of two tokenizers cover the same characters, over whole documents.

Both tokenizers read the whole text.  Where a token of each ends, and the next one
of each is marked with a space, the text splits into windows, mostly of one word.
Most windows occur again and again, so each distinct one, told by its token ids, is
aligned once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlab.llm.memo import Arrays, Memo, binary_column, edges_of, from_binary_column, take
from basketlab.llm.wordhash import text_blocks
from basketlab.runtime import broadcast_limit, saved_table

_BLOCK_BYTES = 1 << 20
_KNOWN_WORDS = 300_000
_ENCODE_AT_ONCE = 5_000
_SPACE = 0x20

# A pair of ids is kept as one number, the A id times this plus the B id.
PAIR_BASE = 1 << 20

# Bytes that begin a character which is neither white space nor U+2581.
_BEGINS_WORD = np.zeros(256, dtype=bool)
_BEGINS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


class WordTokenizer:
    """Token ids of whole texts that begin with a space, encoded word by word.

    ``spelling`` holds each token's bytes.  No token of either kind of vocabulary
    reaches across a space that begins a word, so texts are cut there, and each
    distinct word is encoded only once.  A word that its tokens don't spell, such
    as one with a character that the tokenizer replaces, has no tokens.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelling: list[bytes]):
        self.encode_words = encode
        self.spelling = from_binary_column(pa.array(spelling, pa.large_binary()), np.uint8)
        self.lengths = np.diff(self.spelling[1])
        self.spaced = np.array([token[:1] == b" " for token in spelling])
        self.words = Memo(self._encoded, _KNOWN_WORDS)

    def _encoded(self, words: pa.LargeBinaryArray) -> list[Arrays]:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        found = [ids for k in range(0, len(texts), _ENCODE_AT_ONCE) for ids in self.encode_words(texts[k : k + _ENCODE_AT_ONCE])]
        edges = edges_of(np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, edges[-1])
        data, begins = from_binary_column(words, np.uint8)

        # Drop the tokens of words that they spell with another length, then of those with other bytes.
        right = np.diff(edges_of(self.lengths[ids])[edges]) == np.diff(begins)
        spelled, _ = take(self.spelling, ids[np.repeat(right, np.diff(edges))])
        same = np.repeat(right, np.diff(begins))
        same[same] = spelled == data[same]
        right &= np.diff(edges_of(same)[begins]) == np.diff(begins)
        return [(ids[np.repeat(right, np.diff(edges))], edges_of(np.diff(edges) * right))]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block in one array, and where each text's begin."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        # The byte before must not end a space or U+2581, which may belong to the word's first token.
        before, here, after = data[:-2], data[1:-1], data[2:]
        cut[1:-2] = (here == _SPACE) & _BEGINS_WORD[after] & (before != _SPACE) & (before != 0x81)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        [(ids, first)] = self.words.look_up(binary_column((data, cuts)))
        return ids, first[np.searchsorted(cuts, offsets)]


def byte_level_tokenizer(path: str) -> WordTokenizer:
    """From a byte-level BPE file of the tokenizers library; the strings of special tokens are plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in order.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    spelling = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        spelling[i] = b"" if token in special else bytes(byte_of[x] for x in token)
    return WordTokenizer(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)], spelling)


def piece_tokenizer(path: str) -> WordTokenizer:
    """From a sentencepiece model, which puts a space before each text by itself."""
    model = SentencePieceProcessor(model_file=path)
    spelling = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        byte = bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        spelling.append(b"" if model.is_control(i) or model.is_unknown(i) else byte)
    return WordTokenizer(lambda words: model.encode([word[1:] for word in words], num_threads=1), spelling)


class Aligner:
    """Aligns the tokens of two tokenizers, block by block of texts."""

    def __init__(self, a: WordTokenizer, b: WordTokenizer):
        self.a, self.b = a, b
        self.windows = Memo(self._aligned, _KNOWN_WORDS)
        numbers = [str(i).encode() for i in range(max(len(a.lengths), len(b.lengths)))]
        self.digits = from_binary_column(pa.array([x + b"," for x in numbers], pa.large_binary()), np.uint8)

    def _aligned(self, windows: pa.LargeBinaryArray) -> list[Arrays]:
        """The groups of each window as text, each with a semicolon after it, and its linked id pairs."""
        ids, edges = from_binary_column(windows, np.uint32)
        n_a = ids[edges[:-1]].astype(np.int64)
        place = np.arange(len(ids)) - np.repeat(edges[:-1], np.diff(edges))
        of_b = place > np.repeat(n_a, np.diff(edges))
        a, b = ids[(place > 0) & ~of_b].astype(np.int64), ids[of_b].astype(np.int64)
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])

        # Each A token overlaps the B tokens from the one that covers its first byte to the one that covers its last.
        first = np.searchsorted(end_b, end_a - self.a.lengths[a], side="right")
        partners = np.searchsorted(end_b, end_a) - first + 1
        links = edges_of(partners)
        pairs = np.repeat(a, partners) * PAIR_BASE + b[np.arange(links[-1]) + np.repeat(first - links[:-1], partners)]

        # A group ends where tokens of both do.  Its A tokens come first, then its B tokens.
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        group = np.concatenate((np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b))
        order = np.argsort(2 * group + (np.arange(len(group)) >= len(a)), kind="stable")
        text, ends = take(self.digits, np.concatenate((a, b))[order])
        last = np.concatenate((np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))))
        text[ends[1:] - 1] = last[order]
        tokens = edges_of(np.diff(edges) - 1)
        return [(text, ends[tokens]), (pairs, links[edges_of(n_a)])]

    def _split(self, a: np.ndarray, b: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Each window's number of A tokens, A tokens and B tokens as a key, and the windows' first A tokens."""
        start_a, start_b = (np.cumsum(t.lengths[x]) - t.lengths[x] for t, x in ((self.a, a), (self.b, b)))
        ends = np.zeros(int(self.a.lengths[a].sum()) + 1, dtype=bool)
        ends[start_b[self.b.spaced[b]]] = True
        begins_a = self.a.spaced[a] & ends[start_a]
        ends[:] = False
        ends[start_a[begins_a]] = True
        first_a = np.append(np.flatnonzero(begins_a), len(a))
        first_b = np.append(np.flatnonzero(ends[start_b]), len(b))
        window = np.arange(len(first_a))
        keys = np.empty(len(a) + len(b) + len(first_a) - 1, dtype=np.uint32)
        edges = window + first_a + first_b
        keys[edges[:-1]] = np.diff(first_a)
        keys[np.arange(len(a)) + np.repeat((window + first_b)[:-1] + 1, np.diff(first_a))] = a
        keys[np.arange(len(b)) + np.repeat(window[1:] + first_a[1:], np.diff(first_b))] = b
        return binary_column((keys, edges)), first_a

    def align(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """Columns ``n_a, n_b, n_groups, n_links, groups, pairs, counts`` for a block of texts."""
        n = len(offsets) - 1
        spaced = np.full(len(data) + n, _SPACE, dtype=np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(n) + 1, np.diff(offsets))] = data
        offsets = offsets + np.arange(n + 1)
        tokens, firsts = [], []
        for tokenizer in (self.a, self.b):
            ids, first = tokenizer.encode(spaced, offsets)
            tokens.append(ids)
            firsts.append(first)
        spelled = np.diff(offsets) > 1
        for tokenizer, ids, first in zip((self.a, self.b), tokens, firsts, strict=True):
            spelled &= np.diff(edges_of(tokenizer.lengths[ids])[first]) == np.diff(offsets)
        tokens = [ids[np.repeat(spelled, np.diff(first))] for ids, first in zip(tokens, firsts, strict=True)]
        firsts = [edges_of(np.diff(first) * spelled) for first in firsts]

        keys, first_a = self._split(*tokens)
        (groups, group_edges), (pairs, pair_edges) = self.windows.look_up(keys)
        window = np.searchsorted(first_a, firsts[0])  # each text's first
        group_edges, pair_edges = group_edges[window], pair_edges[window]
        n_groups = edges_of(groups == ord(";"))[group_edges]

        # The links of each text by id pair.
        size = len(self.a.lengths) * PAIR_BASE
        text = np.repeat(np.arange(n), np.diff(pair_edges))
        distinct, counts = np.unique(text * size + pairs, return_counts=True)
        edges = pa.array(np.searchsorted(distinct, np.arange(n + 1) * size), pa.int32())
        return [
            *(pa.array(np.diff(x)) for x in (*firsts, n_groups, pair_edges)),
            binary_column((groups, group_edges)).cast(pa.large_string()).cast(pa.string()),
            pa.ListArray.from_arrays(edges, pa.array(distinct % size)),
            pa.ListArray.from_arrays(edges, pa.array(counts)),
        ]


@lru_cache(maxsize=1)
def _aligner(folder: str) -> Aligner:
    """One per Python worker; its tables take a second to build."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return Aligner(
        byte_level_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), piece_tokenizer(os.path.join(folder, "piece_bpe_32k.model"))
    )


_COLUMNS = {
    "doc_id": "long",
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "long"),
    "groups": "string",
    "pairs": "array<long>",
    "counts": "array<long>",
}


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, counts``.

    Tokenizer A is ``byte_bpe_50k.json`` of ``tokenizer_dir`` and B is
    ``piece_bpe_32k.model``; the folder must exist on every executor, and defaults
    to what TOKENIZER_DIR names there.  Both read the text with a space before it.

    ``groups`` lists the smallest runs of tokens that cover the same bytes, each as
    ``a1,a2|b1``, joined by semicolons.  An A and a B token are linked where they
    have a byte in common.  ``pairs`` holds the linked ids, each as the A id times
    ``PAIR_BASE`` plus the B id, and ``counts`` how many links each pair has.

    A text that is null, empty or not spelled exactly by its tokens has none, and
    its ``groups`` end up empty.  Repeated rows are aligned each, an empty table
    gives an empty result, and other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"], _BLOCK_BYTES):
                doc_ids = batch["doc_id"].slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([doc_ids, *aligner.align(data, offsets)], list(_COLUMNS))

    schema = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    aligned = docs.select("doc_id", "text").mapInArrow(align, schema)
    return aligned.withColumn("groups", F.rtrim("groups", F.lit(";")))


def link_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``pair, links, best``.

    ``best`` marks the pairs that have the most links of all with the same B id.
    """
    links = aligned.select(F.inline(F.arrays_zip("pairs", "counts")))
    links = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("links"))
    links = saved_table(links.withColumn("b", F.pmod("pair", F.lit(PAIR_BASE))), "linked-pairs")
    most = links.groupBy("b").agg(F.max("links").alias("most"))
    return links.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds to each row of :func:`align_tokens` how usual its links are: ``n_best, count_sum``.

    ``n_best`` counts the links between a B token and its most usual partners, and
    ``count_sum`` adds up the corpus-wide counts of the links' id pairs.
    """
    aligned = saved_table(aligned.withColumn("row", F.monotonically_increasing_id()), "token-alignments")
    pairs = saved_table(link_pairs(aligned), "rated-pairs")
    few = pairs.count() <= broadcast_limit(aligned.sparkSession)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "counts"))).withColumnRenamed("pairs", "pair")
    rated = links.join(pairs.hint("broadcast" if few else "merge"), "pair").groupBy("row")
    rated = rated.agg(F.sum(F.when(F.col("best"), F.col("counts")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("counts")).alias("count_sum"))
    return aligned.join(rated, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
