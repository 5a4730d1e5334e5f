"""Token alignment against whole texts encoded at once and compared byte by byte."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlab.llm.token_alignment import PAIR_BASE, align_tokens, rate_links


@pytest.fixture(scope="module")
def spell():
    """Ids and bytes of both tokenizers' tokens of a text, without any word cache."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(x): x for x in shown}
    table |= {chr(256 + k): x for k, x in enumerate(sorted(set(range(256)) - set(shown)))}

    def tokens(text):
        found = a.encode(" " + text, add_special_tokens=False)
        of_a = [(i, bytes(table[x] for x in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        return of_a, of_b

    return tokens


def _spans(tokens):
    end = 0
    for i, data in tokens:
        end += len(data)
        yield i, end - len(data), end


def _expected(text, spell):
    """Groups and links by comparing all tokens of a text with each other."""
    a, b = spell(text) if text else ((), ())
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return 0, 0, "", Counter()
    a, b = list(_spans(a)), list(_spans(b))
    links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [
        "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
        for start, end in zip([0, *ends], ends, strict=False)
    ]
    return len(a), len(b), ";".join(groups), links


def test_alignments_match_a_comparison_of_all_tokens(spark, spell):
    rng = random.Random(4)
    parts = ["word", "Straße", "don't", " ", " ", "  ", "\n", "\t", "é", "ñandú", "日本", "１２", "123", "!?", "'s", "😀", "́", "<|endoftext|>", "<s>", "<0x41>", "\r\n", "\x00", "▁", " ", "　", "ﬁ", "Привет", "unbelievably"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)] + [None, "", " ", "same words", "same words"]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    rated = {r.doc_id: r for r in rate_links(align_tokens(docs)).collect()}
    expected = {i: _expected(text, spell) for i, text in enumerate(texts)}
    total = sum((links for *_, links in expected.values()), Counter())
    best = Counter()
    for (_, j), n in total.items():
        best[j] = max(best[j], n)
    assert len(rated) == len(texts)
    for i, (n_a, n_b, groups, links) in expected.items():
        r = rated[i]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), repr(texts[i])
        assert r.n_groups == len(groups.split(";")) * bool(groups)
        assert dict(zip(r.pairs, r.counts, strict=True)) == {a * PAIR_BASE + b: n for (a, b), n in links.items()}
        assert r.n_links == links.total()
        assert r.n_best == sum(n for (a, b), n in links.items() if total[a, b] == best[b])
        assert r.count_sum == sum(n * total[pair] for pair, n in links.items())


def test_shuffled_pairs_give_the_same_and_empty_tables_nothing(spark):
    docs = spark.createDataFrame([(1, "a few words"), (1, "a few words"), (None, "more words, few of them"), (3, "x" * 200_000)], "doc_id long, text string")
    rows = sorted(rate_links(align_tokens(docs)).collect(), key=str)
    limit = "basketlab.broadcast.maxRows"
    spark.conf.set(limit, "1")
    try:
        assert sorted(rate_links(align_tokens(docs)).collect(), key=str) == rows
    finally:
        spark.conf.unset(limit)
    assert len(rows) == 4 and rows[0].n_links
    assert rate_links(align_tokens(docs.limit(0))).count() == 0
