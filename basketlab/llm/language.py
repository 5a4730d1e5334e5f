"""Language of documents, from their text and what their origin says about it.

Bayes' rule combines three kinds of evidence:

* the text: how likely its letter sequences are in each language;
* the language that the page declares, as far as such declarations proved right;
* the languages seen on the same host, smoothed with those of its address suffix
  and these with those of the whole corpus, so that a host with few documents
  counts for little.

All three are learned from the documents themselves, in grouped counts over the
whole corpus.  Besides the languages asked for, one more outcome stands for all
others, so that a text in none of them isn't taken for the nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.counters import total_counts
from basketlab.llm.own_ids import drop_by_id
from basketlab.llm.url_filter import url_host
from basketlab.llm.wordhash import text_blocks
from basketlab.runtime import saved_table

# Neighbouring letter sequences overlap and repeat, so each counts for this much.
TEXT_WEIGHT = 0.1
# A host's or suffix's own documents weigh as much as the level above it at this many.
PRIOR_DOCUMENTS = 20
# Documents whose likeliest language is less likely than this are rejected.
MIN_PROBABILITY = 0.5
# Share of letter runs that may be anything in a text of any language.
STRAY_RUNS = 0.01
# Other languages have letter runs as frequent as this power of the known languages' shares.
FLATTENING = 0.25
# At least this share of documents is expected in other languages.
OTHER_DOCUMENTS = 0.01
# Stands for all languages but those asked for.
OTHER = "other"

_PLACES = 1 << 16
_BLOCK_BYTES = 1 << 19

# Letters in lower case and all bytes of other alphabets; anything else is a space.
_LETTERS = np.full(256, 0x20, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the place of the three letters that begin there; ``_PLACES`` for spaces only."""
    letters = np.concatenate((_LETTERS[data], np.full(2, 0x20, dtype=np.uint32)))
    run = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    for back, kept, spaces in ((2, 0xFFFF00, 0x20), (1, 0xFF0000, 0x2020)):  # a space follows each text
        last = offsets[1:] - back
        last = last[last >= offsets[:-1]]
        run[last] = (run[last] & np.uint32(kept)) | np.uint32(spaces)
    place = (run * np.uint32(2654435761)) >> np.uint32(16)
    place[run == 0x202020] = _PLACES
    return place


def _language_counts(docs: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """In how many texts that declare each language each letter run occurs.

    A run counts once a text, so that no long or repetitive text outweighs others.
    """

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((len(languages), _PLACES + 1), dtype=np.int64)
        declared = np.array([languages.index(x) if x in languages else -1 for x in batch["declared"].to_pylist()], dtype=np.int64)
        for first_row, data, offsets in text_blocks(batch["text"], _BLOCK_BYTES):
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            runs = np.sort((text << 17) | letter_runs(data, offsets))
            runs = runs[np.diff(runs, prepend=-1) > 0]
            language, place = declared[first_row + (runs >> 17)], runs & (1 << 17) - 1
            for k in range(len(languages)):
                total[k] += np.bincount(place[language == k], minlength=_PLACES + 1)
        return total[:, :_PLACES].reshape(-1)

    return total_counts(docs.select("text", "declared"), count, len(languages) * _PLACES).reshape(len(languages), -1)


def _run_shares(counts: np.ndarray) -> np.ndarray:
    """How frequent each letter run is in each language; the last row is for all other languages.

    A run never seen is equally rare in all languages, however many texts each has.
    So is one seen in a single text, which may declare the wrong language.
    Other languages are likelier to have it: their shares are those of the known
    languages, made more even, and up to half come from texts that declare another.
    """
    counts = np.maximum(counts - 1, 0)
    totals = counts.sum(axis=1, keepdims=True)
    share = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / _PLACES)
    known = (1 - STRAY_RUNS) * share[:-1] + STRAY_RUNS / _PLACES
    even = known.mean(axis=0) ** FLATTENING
    learned = totals[-1] / (totals[-1] + _PLACES) / 2
    return np.vstack((known, (1 - learned) * even / even.sum() + learned * share[-1]))


def _text_evidence(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Adds ``runs``, the number of letter runs, and ``likelihood``, a log likelihood per language."""
    share = _run_shares(counts)
    relative = np.log(share) - np.log(share).mean(axis=0)  # only differences matter
    table = docs.sparkSession.sparkContext.broadcast(np.hstack((relative, np.zeros((len(counts), 1)))).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"], _BLOCK_BYTES):
                place = letter_runs(data, offsets)
                scores = np.empty((len(offsets) - 1, len(table.value)))
                for k, row in enumerate(table.value):  # one language at a time, to save memory
                    sums = np.concatenate(([0.0], np.cumsum(row[place], dtype=np.float64)))
                    scores[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
                runs = np.concatenate(([0], np.cumsum(place < _PLACES)))
                n = len(offsets) - 1
                rows = batch.slice(first_row, n)
                likelihood = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * scores.shape[1], pa.int32()), pa.array(scores.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["declared"], rows["host"], pa.array(runs[offsets[1:]] - runs[offsets[:-1]]), likelihood],
                    ["doc_id", "declared", "host", "runs", "likelihood"],
                )

    return docs.mapInArrow(score, "doc_id long, declared string, host string, runs long, likelihood array<double>")


def _largest(values: Sequence[Column]) -> Column:
    """Index of the largest of some columns, the first of equal ones."""
    return F.array_position(F.array(*values), F.greatest(*values)) - 1


def _smoothed(counts: Sequence[Column], above: Sequence[Column]) -> Column:
    """Shares of some counts, mixed with the shares of the level above."""
    total = reduce(Column.__add__, counts) + PRIOR_DOCUMENTS
    return F.array(*((n + PRIOR_DOCUMENTS * share) / total for n, share in zip(counts, above, strict=True)))


def identify_languages(
    docs: DataFrame,
    languages: Sequence[str],
    declared: str = "lang",
    address: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """One row per document: ``doc_id, language, probability, kept``.

    ``declared`` names the column with the declared language, such as ``en`` or
    ``en-GB``, and ``address`` the one with a URL or host.  Where either is null, it
    is no evidence.  A document is kept if its likeliest language has
    ``min_probability``.  Texts that are likelier in a language not among
    ``languages``, null texts and those without letters have a null language and
    probability 0, and are not kept.  Ties go to the language
    listed first.  Repeated rows count and are judged each, an empty table gives
    an empty result, and other columns are ignored.
    """
    languages = [*languages, OTHER]
    each = range(len(languages))
    host = F.when(F.col(address).contains("://"), url_host(F.col(address))).otherwise(F.lower(F.col(address)))
    code = F.regexp_extract(F.lower(F.trim(F.col(declared))), "^[a-z]+", 0)
    said = F.when(code.isin(languages), code).when(code != "", OTHER)
    rows = docs.select("doc_id", "text", said.alias("declared"), host.alias("host"))
    seen = saved_table(_text_evidence(rows, _language_counts(rows, languages)), "text-languages")
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
    by_text = _largest([F.col("likelihood")[k] for k in each])
    seen = seen.withColumns({"guess": F.when(F.col("runs") > 0, by_text), "suffix": suffix})

    counted = [F.count_if(F.col("guess") == k).alias(f"n{k}") for k in each]
    n = [F.col(f"n{k}") for k in each]
    everywhere = seen.agg(*counted).first()
    expected = [*(n + 1 for n in everywhere[:-1]), max(everywhere[-1], OTHER_DOCUMENTS * sum(everywhere)) + 1]
    overall = [F.lit(n / sum(expected)) for n in expected]
    suffixes = seen.groupBy("suffix").agg(*counted).where("suffix is not null").select("suffix", _smoothed(n, overall).alias("above"))
    above = [F.coalesce(F.col("above")[k], overall[k]) for k in each]
    hosts = seen.groupBy("host", "suffix").agg(*counted).where("host is not null").join(suffixes, "suffix", "left")
    # Saved, so that Spark can split the documents of a very large host on joining.
    hosts = saved_table(hosts.select("host", _smoothed(n, above).alias("prior")), "host-languages")

    # How often each language is declared where the text speaks for another: one row per language.
    declarations = {r["declared"]: r[1:] for r in seen.where("declared is not null").groupBy("declared").agg(*counted).collect()}
    table = np.array([declarations.get(name, [0] * len(languages)) for name in languages], dtype=float) + 1
    right = np.log(table / table.sum(axis=0))
    declares = F.create_map(*(F.lit(x) for name, row in zip(languages, right.tolist(), strict=True) for x in (name, F.array(*map(F.lit, row)))))

    joined = seen.join(hosts.hint("merge"), "host", "left").withColumn("declares", declares[F.col("declared")])
    score = [
        TEXT_WEIGHT * F.col("likelihood")[k] + F.coalesce(F.col("declares")[k], F.lit(0.0)) + F.log(F.coalesce(F.col("prior")[k], overall[k]))
        for k in each
    ]
    joined = joined.withColumns({f"score{k}": score[k] for k in each})
    scores = [F.col(f"score{k}") for k in each]
    probability = 1 / reduce(Column.__add__, [F.exp(x - F.greatest(*scores)) for x in scores])
    best = _largest(scores).cast("int")
    known = (F.col("runs") > 0) & (best < len(languages) - 1)
    return joined.select(
        "doc_id",
        F.when(known, F.array(*map(F.lit, languages))[best]).alias("language"),
        F.when(known, probability).otherwise(0.0).alias("probability"),
        (known & (probability >= min_probability)).alias("kept"),
    )


def keep_identified(docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """The documents whose language is known, with all their columns."""
    return drop_by_id(docs, lambda rows: identify_languages(rows, languages).where("not kept"))
