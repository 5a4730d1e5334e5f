"""Arrays remembered by key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketlab.llm.memo import Memo, edges_of


def test_only_repeated_keys_are_remembered():
    asked = []

    def codes(keys):
        asked.append(keys.to_pylist())
        return [(np.frombuffer(b"".join(asked[-1]), np.uint8), edges_of(np.array([len(key) for key in asked[-1]], dtype=np.int64)))]

    memo = Memo(codes, limit=2)
    for keys in ([b"ab", b"c", b"ab", b""], [b"c", b"ab", b"d"], [], [b"e", b"f", b"e", b"f"], [b"ab", b"f"], [b"ab"]):
        [(values, edges)] = memo.look_up(pa.array(keys, pa.large_binary()))
        assert [bytes(values[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)] == keys
    # Three keys are over the limit, so all are forgotten before the next column.
    assert asked == [[b"ab", b"c", b""], [b"c", b"d"], [b"e", b"f"], [b"ab", b"f"], [b"ab"]]
