"""Chat turns as marked-up training text, with the spans that carry loss.

A turn becomes one segment::

    <turn>role
    text
    </turn>

and a conversation is its segments in order, with nothing between.  Where a text
itself holds ``<turn`` or ``</turn``, a backslash goes before it and any
backslashes already there are doubled, so the original can always be read back.

Segments are assembled column-wise: numpy works out every segment's length and
offset and where each source byte goes, then copies all bytes of a block into
one preallocated buffer that Arrow uses as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.wordhash import text_blocks

OPEN, CLOSE = b"<turn>", b"\n</turn>\n"
_CONTROL = (b"<turn", b"</turn")
_BACKSLASH = ord("\\")

_SEGMENT = re.compile(rb"<turn>([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)
_ESCAPED = re.compile(rb"(\\+)(?=</?turn)")


def _control_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where control strings begin, and how many backslashes stand before each."""
    at = np.flatnonzero(data == ord("<"))
    row = np.searchsorted(offsets, at, side="right") - 1
    found = np.zeros(len(at), dtype=bool)
    for control in _CONTROL:
        fits = at + len(control) <= offsets[row + 1]
        for k, byte in enumerate(control):
            fits[fits] = data[at[fits] + k] == byte
        found |= fits
    at, row = at[found], row[found]
    slashes = np.zeros(len(at), dtype=np.int64)
    more = at > offsets[row]
    while more.any():
        more[more] = data[at[more] - slashes[more] - 1] == _BACKSLASH
        slashes += more
        more &= at - slashes > offsets[row]
    return at, slashes


def _copy(out: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy each row of a string column to its own start in ``out``."""
    out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = data


def assemble(roles: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Segments of one block of texts, and the byte span of the text in each.

    ``roles`` holds no line feeds.
    """
    (_, role_data, role_offsets), *_ = text_blocks(roles, block_bytes=2**62)
    at, slashes = _control_strings(data, offsets)
    added = np.concatenate(([0], np.cumsum(slashes + 1)))
    added_before = added[np.searchsorted(at, offsets)]
    text_length = np.diff(offsets) + np.diff(added_before)
    head_length = len(OPEN) + np.diff(role_offsets) + 1
    ends = np.cumsum(head_length + text_length + len(CLOSE))
    starts = np.concatenate(([0], ends[:-1]))
    text_start, text_end = starts + head_length, ends - len(CLOSE)

    out = np.full(ends[-1], _BACKSLASH, dtype=np.uint8)  # what no copy fills is an escaping backslash
    for k, byte in enumerate(OPEN):
        out[starts + k] = byte
    _copy(out, starts + len(OPEN), role_data, role_offsets)
    out[text_start - 1] = ord("\n")
    # Between two control strings, source bytes move by the same distance.
    cuts = np.unique(np.concatenate((offsets, at)))
    row = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    moved = text_start[row] - offsets[row] + added[np.searchsorted(at, cuts[:-1], side="right")] - added_before[row]
    _copy(out, cuts[:-1] + moved, data, cuts)
    for k, byte in enumerate(CLOSE):
        out[text_end + k] = byte

    places = np.concatenate((starts, ends[-1:])).astype(np.int64)
    segments = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(out))
    return segments.cast(pa.string()), text_start - starts, text_end - starts


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, turn, segment, loss_start, loss_end``.

    The loss span holds the assistant's text, as byte positions in the segment's
    UTF-8 form; it is empty for other roles.  Null roles and texts count as
    empty.  A role's backslashes and line feeds are written as ``\\\\`` and
    ``\\n``.  Turns are formatted where they are read, so a conversation of any
    length needs no more memory than a short one.  Repeated rows stay, an empty
    table gives an empty result, and other columns are ignored.
    """

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                rows = batch.slice(first, len(offsets) - 1)
                segments, start, end = assemble(rows["role"], data, offsets)
                trained = np.asarray(rows["trained"])
                yield pa.RecordBatch.from_arrays(
                    [rows["conv_id"], rows["turn"], segments, pa.array(np.where(trained, start, 0)), pa.array(np.where(trained, end, 0))],
                    ["conv_id", "turn", "segment", "loss_start", "loss_end"],
                )

    role = F.coalesce(F.col("role"), F.lit(""))
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("trained")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), "text", trained).mapInArrow(
        assemble_batches, "conv_id long, turn long, segment string, loss_start long, loss_end long"
    )


def unescape(text: bytes) -> bytes:
    """The original of a text that was escaped on formatting."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2], text)


def parse_turns(formatted: bytes) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation or part of one."""
    for role, text in _SEGMENT.findall(formatted):
        role = re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], role)
        yield role.decode(), unescape(text).decode()


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back and fingerprint what they say.

    One row per conversation: ``conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars``.  The first digest covers role, line feed, text
    and line feed of each turn, the second all text under the loss spans.  Turns
    are taken in order of ``turn``, nulls first; equal ones by their segment.
    Segments stream through the digests, so no conversation is held in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
            + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        current: list | None = None
        done: list[list] = []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("conv_id", "segment", "loss_start", "loss_end")]
            for conv_id, segment, start, end in zip(*columns, strict=True):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = segment.encode()
                for role, text in parse_turns(raw):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                trained = unescape(raw[start:end])
                current[3] += len(trained.decode())
                current[4].update(trained)
                current[5] += len(segment)
            if done:
                yield to_batch(done, schema)
                done = []
        if current:
            yield to_batch([current], schema)

    def to_batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(v, t.type) for v, t in zip(values, schema, strict=True)], schema=schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
