"""Packing: ids as the tokenizer gives them, every token once, and no padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketlab.llm.packing import Piece, SumOfSquaresPacker, TextTokenizer, pack_documents
from basketlab.llm.wordhash import text_blocks


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts(vocabulary):
    rng = random.Random(1)
    parts = ["word", "don't", "it's", " ", "  ", "\n", "\t", " ", " ", "é", "ñandú", "日本", "123", "!?", "'", "😀", "é", "<|endoftext|>", "<|endof", "text|>", "\r\n", "\x00", "Ab"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    tokenizer = TextTokenizer(vocabulary)
    whole = Tokenizer.from_file(vocabulary)
    for first, data, offsets in text_blocks(pa.array(texts), 5000):
        ids, starts = tokenizer.encode(data, offsets)
        for row in range(len(offsets) - 1):
            text = texts[first + row]
            assert ids[starts[row] : starts[row + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_the_chosen_level_keeps_the_sum_of_squares_lowest():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(16)
    for _ in range(400):
        length = rng.randint(1, 15)
        sums = {}
        for level in [0, *np.flatnonzero(packer.count)]:
            if level + length <= 16:
                count = packer.count.copy()
                count[level] -= level > 0
                count[level + length] += level + length < 16
                sums[int(level)] = int((count**2).sum())
        assert sums[packer.best_level(length)] == min(sums.values())
        list(packer.add(Piece(1, 0, np.zeros(length, np.uint32), length)))


@pytest.mark.parametrize("lengths", [[600] * 300, [1], [1024, 2048, 5000], list(range(1, 900))])
def test_windows_are_full_or_powers_of_two_and_memory_stays_bounded(lengths):
    packer = SumOfSquaresPacker(1024, max_open=50)
    windows = []
    for doc, length in enumerate(lengths):
        windows += packer.add(Piece(doc, 0, np.arange(length, dtype=np.uint32), length))
        assert packer.open <= 50
    windows += packer.close()
    seen = defaultdict(list)
    for window in windows:
        total = sum(len(p.ids) for p in window)
        assert total <= 1024 and total & (total - 1) == 0
        for p in window:
            assert len(p.ids)
            seen[p.doc_id] += range(p.start, p.start + len(p.ids))
            assert p.ids.tolist() == list(range(p.start, p.start + len(p.ids)))
    assert [sorted(seen[d]) for d in range(len(lengths))] == [list(range(n)) for n in lengths]


def test_documents_are_cut_only_once_no_window_may_be_opened():
    packer = SumOfSquaresPacker(1024, max_open=50)
    windows = [w for doc in range(50) for w in packer.add(Piece(doc, 0, np.zeros(600, np.uint32), 600))]
    assert windows == [] and packer.open == 50
    (window,) = packer.add(Piece(50, 0, np.zeros(600, np.uint32), 600))
    assert [len(p.ids) for p in window] == [600, 424]
    assert packer.open == 49 and packer.count[600] == 48 and packer.count[776] == 1  # the rest fits in an open one


def test_all_documents_are_packed_once(spark, vocabulary):
    texts = [None, "", "a b c", "same", "same", "long text " * 20_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(2)
    rows = pack_documents(docs, os.path.dirname(vocabulary)).collect()
    whole = Tokenizer.from_file(vocabulary)
    tokens, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        tokens[r.doc_id] |= dict(zip(range(r.start, r.start + r.length), ids, strict=True))
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [tokens[doc_id][k] for k in range(len(tokens[doc_id]))] == expected
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {len(expected)}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
    assert pack_documents(docs.limit(0)).count() == 0
