"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut in two places, counted in characters, and its parts are written in
another order with a marker before each.  Finding the byte of a character takes an
index: straight lines through the places where characters begin, each of them off
by less than a bound, and the remaining error of every place.  A line predicts the
place of a cut and the stored error corrects it.  Plain ASCII takes one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.wordhash import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Errors of up to this many bytes fit in one byte each.
MAX_ERROR = 126


class RankIndex:
    """The value at any rank of an ascending array, from fitted lines and small corrections."""

    def __init__(self, values: np.ndarray, max_error: int = MAX_ERROR):
        self.error = np.empty(len(values), dtype=np.int8)
        firsts, slopes, starts = [], [], []
        first = 0
        while first < len(values):
            end, slope = self._longest_line(values, first, max_error)
            line = np.rint(slope * np.arange(end - first)).astype(np.int64)
            self.error[first:end] = values[first:end] - values[first] - line
            firsts.append(first)
            slopes.append(slope)
            starts.append(values[first])
            first = end
        self.firsts = np.array(firsts, dtype=np.int64)
        self.slopes = np.array(slopes, dtype=np.float64)
        self.starts = np.array(starts, dtype=np.int64)

    @staticmethod
    def _longest_line(values: np.ndarray, first: int, max_error: int) -> tuple[int, float]:
        """Where the line that begins at ``first`` has to end, and its slope.

        Each further value narrows the range of slopes that stay within the error.
        Values are tried in stretches that double, so long lines cost little.
        """
        low, high, begin, stretch = 0.0, np.inf, first + 1, 1024
        while begin < len(values):
            rise = values[begin : begin + stretch] - values[first]
            run = np.arange(begin - first, begin - first + len(rise))
            lows = np.maximum.accumulate(np.maximum((rise - max_error) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + max_error) / run, high))
            fits = int(np.count_nonzero(lows <= highs))  # once they cross, they stay crossed
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            begin += fits
            if fits < len(rise):
                break
            stretch *= 2
        return begin, (low + high) / 2 if np.isfinite(high) else 0.0

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, side="right") - 1
        predicted = self.starts[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)
        return predicted + self.error[ranks]


def _rearranged(batch: pa.RecordBatch, plain_percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    markers = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = markers
    draws = np.stack([np.asarray(batch[f"draw{k}"]) for k in range(1, 5)])
    for first, data, offsets in text_blocks(batch["text"]):
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        index = RankIndex(np.append(begins, len(data)))
        rank = np.searchsorted(begins, offsets)  # of each text's first character
        n = np.diff(rank)
        draw = draws[:, first : first + len(n)]
        cuts = np.sort(draw[:2] % (n + 1), axis=0)
        places = index[rank[:-1] + cuts]
        block = data.tobytes()
        forms, outputs = [], []
        for row, (start, cut1, cut2, end) in enumerate(zip(offsets[:-1], *places, offsets[1:], strict=True)):
            text = block[start:end]
            if not text or draw[2, row] % 100 >= 100 - plain_percent or any(marker in text for marker in markers):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = block[start:cut1], block[cut1:cut2], block[cut2:end]
            spm = draw[3, row] % 100 < spm_percent
            forms.append("spm" if spm else "psm")
            outputs.append(b"".join((s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle)))
        plain = np.array([form == "plain" for form in forms], dtype=bool)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].slice(first, len(n)),
                pa.array(n),
                pa.array(forms, pa.string()),
                pa.array(cuts[0], mask=plain),
                pa.array(cuts[1] - cuts[0], mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's characters (code points).  ``form`` is ``psm`` for
    prefix, suffix, middle; ``spm`` for suffix, prefix, middle, which
    ``spm_percent`` of the rearranged texts get; or ``plain`` for a text left as it
    is.  That holds for ``plain_percent`` of all, and for texts that are empty or
    hold a marker.  Their ``prefix_chars`` and ``middle_chars`` are null.

    Cuts and forms are drawn from a hash of ``seed`` and ``doc_id``, so they stay
    the same in every run, and repeated rows get the same.  A null text counts as
    empty and a null ``doc_id`` as one more id.  An empty table gives an empty
    result, and other columns are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k + 1}") for k in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rearranged(batch, plain_percent, spm_percent)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text", *draws).mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from what :func:`fill_in_middle` returned."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (parts[k] for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
