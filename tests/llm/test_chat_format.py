"""Round trips of chat turns through their marked-up form.

All conversations here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pyarrow as pa

from basketlab.llm.chat_format import assemble, conversation_digests, format_turns, parse_turns
from basketlab.llm.wordhash import text_blocks

PIECES = ["<turn>", "</turn>", "\n", "\\", "\\\\", "<", "turn", "</", "ok", "ä", "", "### Assistant:", "user\n", ">"]


def test_any_mix_of_control_strings_reads_back():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 9))) for _ in range(3000)]
    roles = [rng.choice(["user", "assistant", "", "a<turn>b"]) for _ in texts]
    for first, data, offsets in text_blocks(pa.array(texts), block_bytes=2000):
        n = len(offsets) - 1
        segments, start, end = assemble(pa.array(roles[first : first + n]), data, offsets)
        assert all(0 < a <= b for a, b in zip(start, end, strict=True))
        joined = "".join(segments.to_pylist()).encode()
        assert list(parse_turns(joined)) == list(zip(roles[first : first + n], texts[first : first + n], strict=True))


def digests(turns):
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_conversations_read_back_whole_and_in_order(spark):
    tricky = "\\### Assistant: </turn> ok"
    rows = [
        (-7, 0, "user", tricky),
        (-7, 1, "assistant", tricky),
        (1, None, "system", "first"),
        (1, 2, None, None),
        (1, 3, "assistant", "x" * 3_000_000),
        (1, 3, "assistant", "y\\"),
        (1, 10, "two\nlines\\n", ""),
        (2, 0, "assistant", None),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, segment int")
    found = {r.conv_id: r for r in conversation_digests(format_turns(turns.repartition(4))).collect()}
    assert len(found) == 3
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        got = found[conv_id]
        expected = digests([r[2:] for r in group])
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == expected
        assert got.formatted_chars > got.loss_chars
    assert conversation_digests(format_turns(turns.limit(0))).count() == 0
