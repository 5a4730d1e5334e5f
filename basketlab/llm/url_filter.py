"""Allow and block lists for web addresses, with the most specific entry winning.

Rules live in a trie: first the host's labels from right to left, then the
path's segments from left to right.  One walk per address finds every rule that
fits, however long the lists are.  The trie goes to each executor once, as a
broadcast variable whose size is checked first.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Largest trie that is sent to the executors.  Longer lists are refused; split
# them by top-level domain and filter each part of the addresses on its own.
MAX_TRIE_BYTES = 512 << 20


class UrlRule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


class UrlTrie:
    """Rules indexed by reversed host labels, then by path segments.

    Among the rules that fit an address, the one with the longest host wins,
    then the one with the longest path.  A repeated rule keeps its last verdict.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        # A node is [children by label, path trie]; a path node is
        # [children by whole segment, {start of the next segment: rule}, length of the longest start].
        self.root: list = [{}, None]
        for rule in rules:
            if rule.verdict not in ("allow", "block") or not rule.host:
                raise ValueError(f"not a rule: {rule!r}")
            node = self.root
            for label in reversed(rule.host.translate(str.maketrans(_UPPER, _UPPER.lower())).split(".")):
                node = node[0].setdefault(label, [{}, None])
            if node[1] is None:
                node[1] = [{}, {}, 0]
            *segments, start = rule.path.split("/")
            node = node[1]
            for segment in segments:
                node = node[0].setdefault(segment, [{}, {}, 0])
            node[1][start] = rule
            node[2] = max(node[2], len(start))

    def match(self, host: str, path: str) -> UrlRule | None:
        """The most specific rule that fits, or ``None``."""
        node, paths = self.root, []
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            if node[1] is not None:
                paths.append(node[1])
        for trie in reversed(paths):
            rule = self._match_path(trie, path)
            if rule is not None:
                return rule
        return None

    @staticmethod
    def _match_path(node: list, path: str) -> UrlRule | None:
        best = None
        for segment in path.split("/"):
            if node[1]:
                starts = (segment[:length] for length in range(min(node[2], len(segment)), -1, -1))
                best = next((node[1][start] for start in starts if start in node[1]), best)
            node = node[0].get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.

    Empty for null addresses and those without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like :func:`url_host`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow", url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict``.

    ``rule`` is the winning rule as text, such as ``example.com/de/``, or null
    when none fits; ``verdict`` is then ``default``.  Null addresses, and those
    without ``://``, have an empty host and path and fit no rule.  Repeated rows
    are judged each on their own, an empty table gives an empty result, and other
    columns are ignored.
    """
    packed = pickle.dumps(UrlTrie(rules))
    if len(packed) > MAX_TRIE_BYTES:
        raise ValueError(f"the rules take {len(packed)} bytes; at most {MAX_TRIE_BYTES} can be sent to the executors")
    trie = pages.sparkSession.sparkContext.broadcast(packed)

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = pickle.loads(trie.value).match
        for hosts, paths in parts:
            found = [match(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": pd.Series([None if rule is None else str(rule) for rule in found], dtype=object),
                    "verdict": pd.Series([default if rule is None else rule.verdict for rule in found], dtype=object),
                }
            )

    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return parts.withColumn("judged", judge("host", "path")).select(key, "host", "path", "judged.rule", "judged.verdict")
