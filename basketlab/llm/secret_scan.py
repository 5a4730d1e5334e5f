"""Credentials in texts, found by their form and by how badly they tokenise.

Well-known forms (assignments to words such as *password*, access key ids, long
hexadecimal strings) are found with patterns.  Other random strings show in their
characters per token: a vocabulary learned from ordinary text covers ordinary
words with a few long tokens, but random ones only with many short tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

# ASCII only, so that no other letter passes as a case variant of these.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The longest runs of 16 or more are the runs of any length that are long enough.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Words that every assignment holds one of; looking for them first is much faster.
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
_HARMLESS = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"  # MD5, SHA-1, SHA-256 and SHA-512 digests
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[^A-Za-z]*"  # numbers and dates
)
# Names and paths: parts of letters only or digits only.  Their words are judged, not what joins them.
_NAME = re.compile(r"[_/+=-]*([A-Za-z]+|[0-9]+)([_/+=-]+([A-Za-z]+|[0-9]+))*[_/+=-]*")
_NAME_WORD = re.compile(r"[A-Za-z]{4,}")
_MIN_NAME_LETTERS = 16
_ALPHABET = "abcdefghijklmnopqrstuvwxyz" * 2 + "0123456789+/"

# Ordinary words have more characters per token, mostly three or more; random strings have two or fewer.
MAX_CHARS_PER_TOKEN = 2.0

# The split pattern that belongs to the vocabulary file.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Span(NamedTuple):
    """A finding; ``end`` is the position after its last character."""

    start: int
    end: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A tiktoken encoding from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[Span]:
    """Findings of known form, per kind from the left and without overlap."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [Span(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Span(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def _judged_parts(candidate: str) -> list[str]:
    """What of a long string tells whether it is random; nothing for digests, identifiers and alphabets."""
    if _HARMLESS.fullmatch(candidate) or candidate.lower() in _ALPHABET:
        return []
    if not _NAME.fullmatch(candidate):
        return [candidate]
    words = _NAME_WORD.findall(candidate)
    return words if sum(map(len, words)) >= _MIN_NAME_LETTERS else []


def random_spans(text: str, vocabulary: tiktoken.Encoding, known: list[Span], max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """Long strings with few characters per token, apart from digests, identifiers and what is ``known``."""
    found = []
    for m in _CANDIDATE.finditer(text):
        if any(span.start < m.end() and m.start() < span.end for span in known):
            continue
        parts = _judged_parts(m[0])
        if parts and sum(map(len, parts)) <= max_ratio * sum(len(vocabulary.encode_ordinary(part)) for part in parts):
            found.append(Span(m.start(), m.end(), "random"))
    return found


def scan_secrets(docs: DataFrame, tokenizer_dir: str | None = None, max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, n_random, pattern_spans, spans``.

    The last two list the findings as ``kind:start:end``, joined by commas, in order of
    start and then of kind as in :data:`KINDS`; positions count characters.
    ``pattern_spans`` leaves out the random strings.  Null texts count as empty and
    have no findings.  Repeated rows are scanned each, an empty table gives an
    empty result, and other columns are ignored.  ``tokenizer_dir`` holds
    ``byte_bpe_50k.tiktoken``; it must exist on every executor, and defaults to what
    TOKENIZER_DIR names there.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, pattern_spans string, spans string")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for texts in parts:
            rows = []
            for text in texts:
                known = pattern_spans(text)
                spans = known + random_spans(text, vocabulary, known, max_ratio)
                counts = [sum(span.kind == kind for span in spans) for kind in KINDS]
                rows.append((*counts, _joined(known), _joined(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "pattern_spans", "spans"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("found", scan("text")).select("doc_id", "found.*")


def _joined(spans: list[Span]) -> str:
    return ",".join(map(str, sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))))
