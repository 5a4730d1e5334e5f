"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Each document's shingles are put in one global order, rarest
first, and only a prefix of them is compared at first: two similar documents must
share tokens there.  A document whose prefix looks expensive, because many others
hold its tokens, gets a longer one and must then share more tokens before its
full set is compared.

Documents meet in groups: all that are linked through shared prefix tokens, by
two steps at most.  A group compares its members with a few matrix products, in
blocks of bounded size, and returns one row per member.  So a thousand copies of
a text cost a thousand rows, not half a million pairs.

A group of many blocks is compared in two passes.  First each document meets its
own block and a few documents that all blocks are given, which links nearly all
variants of one text.  Then only documents that are still apart, and have a prefix
token in common, meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm.components import connected_components
from basketlab.llm.counters import total_counts
from basketlab.llm.members import may_be_listed
from basketlab.llm.own_ids import drop_by_id, without_ids
from basketlab.llm.wordhash import distinct_per_text, mix, shingle_hashes, text_blocks, word_hashes, word_spans
from basketlab.runtime import passing_table, saved_table

# Texts are hashed in blocks of this many bytes, whose arrays a processor's cache can hold.
_BLOCK_BYTES = 1 << 18

# Shingle frequencies are estimated with counters that share 2 ** SKETCH_BITS
# places.  More make the estimate sharper on a larger corpus; results don't
# depend on it.
SKETCH_BITS = 21

# A prefix may ask for up to this many shared tokens.
MAX_SHARED = 4

# A group is compared in blocks of about this many documents and shingles.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 400_000
# So many documents of a large group are compared with all others at first.
PIVOTS = 8
_COLUMNS = 8192


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of a string column, block by block: first row, hashes, where each text begins."""
    for first_row, data, offsets in text_blocks(texts, _BLOCK_BYTES):
        starts, ends, first_word = word_spans(data, offsets)
        yield first_row, *distinct_per_text(*shingle_hashes(word_hashes(data, starts, ends), first_word, width))


class ShingleOrder:
    """The global order of shingles, and the prefix each document needs under it."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.percent = percent
        self.rank = np.round(4 * np.log2(1.0 + counts)).astype(np.uint8)
        mean = counts.mean()
        # What exceeds the noise of a shared counter is taken as the shingle's frequency.
        self.frequency = np.maximum(2.0 ** (np.arange(256) / 4) - 1 - mean - 4 * np.sqrt(mean), 0)

    def prefixes(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes in global order within each text, which of them are prefix, and how many must be shared.

        A similar text holds at least ``percent`` of this one's shingles.  With all
        but that many, plus k, in the prefix, k of the shared ones must lie in both
        prefixes.
        """
        size = np.diff(first)
        text = np.repeat(np.arange(len(size)), size)
        rank = self.rank[hashes >> np.uint64(64 - SKETCH_BITS)]
        order = np.lexsort((hashes, rank, text))
        hashes, rank = hashes[order], rank[order]
        needed = -(-self.percent * size // 100)
        partners = np.concatenate(([0.0], np.cumsum(self.frequency[rank])))
        shared = np.minimum(1, size)
        lowest = np.full(len(size), np.inf)
        for k in range(1, MAX_SHARED + 1):
            length = np.minimum(size - needed + k, size)
            met = partners[first[:-1] + length] - partners[first[:-1]]
            # Reading the prefix, meeting its partners, and comparing those that share k tokens.
            cost = np.where(k <= needed, length + met + met / k * size / 16, np.inf)
            better = cost < lowest
            shared, lowest = np.where(better, k, shared), np.where(better, cost, lowest)
        place = np.arange(len(hashes)) - first[:-1][text]
        return hashes, place < (size - needed + shared)[text], shared


def shingle_order(docs: DataFrame, width: int, percent: int) -> ShingleOrder:
    """Count the shingles of all documents into the shared counters."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for _, hashes, _ in shingle_sets(batch["text"], width):
            np.add.at(counts, (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        return counts

    return ShingleOrder(total_counts(docs.select("text"), count, 1 << SKETCH_BITS), percent)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each member of a group reaches through ``linked`` pairs."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        reached = np.where(linked, root, len(linked)).min(axis=1)
        reached = reached[reached]
        if (reached == root).all():
            return root
        root = reached


def _common(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many of the given hashes each pair of ``n`` texts has in common."""
    order = np.argsort(hashes, kind="stable")
    hashes, text = hashes[order], text[order]
    fresh = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, bool)
    column = np.cumsum(fresh) - 1
    repeated = np.bincount(column)[column] > 1 if len(hashes) else fresh
    text, column = text[repeated], np.unique(column[repeated], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float64)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + _COLUMNS, _COLUMNS))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            holds = np.zeros((n, min(_COLUMNS, column[b - 1] - k * _COLUMNS + 1)), dtype=np.float32)
            holds[text[a:b], column[a:b] - k * _COLUMNS] = 1
            common += holds @ holds.T
    return common


def linked_texts(texts: pa.Array, order: ShingleOrder, width: int) -> np.ndarray:
    """The first text of the column that each text is linked to, directly or through others."""
    parts = [order.prefixes(*x[1:]) + (np.diff(x[2]),) for x in shingle_sets(texts, width)]
    hashes, prefix, shared, size = (np.concatenate(x) for x in zip(*parts, strict=True))
    n = len(size)
    text = np.repeat(np.arange(n), size)
    close = _common(hashes[prefix], text[prefix], n) >= np.minimum(shared[:, None], shared[None, :])
    np.fill_diagonal(close, False)
    close &= (size > 0)[:, None]
    if not close.any():
        return np.arange(n)
    compared = close.any(axis=1)[text]
    common = _common(hashes[compared], text[compared], n)
    union = size[:, None] + size[None, :] - common
    return _roots(close & (100 * common >= order.percent * union))


def _fingerprints(docs: DataFrame, order, width: int) -> DataFrame:
    """One row per document: size and fingerprint of its shingle set, and its prefix."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, hashes, first in shingle_sets(batch["text"], width):
                n = len(first) - 1
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt))))) for salt in (1, 2)]
                ordered, prefix, _ = order.value.prefixes(hashes, first)
                kept = np.concatenate(([0], np.cumsum(prefix)))[first]
                tokens = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(ordered[prefix].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first_row, n), pa.array(np.diff(first))]
                    + [pa.array((x[first[1:]] - x[first[:-1]]).view(np.int64)) for x in sums]
                    + [tokens],
                    ["doc_id", "n_shingles", "print1", "print2", "prefix"],
                )

    schema = "doc_id long, n_shingles long, print1 long, print2 long, prefix array<long>"
    return docs.mapInArrow(fingerprint, schema)


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    return rows.withColumn("times", F.count("*").over(Window.partitionBy(*key))).where("times > 1").drop("times")


def _meeting_tokens(prefixes: DataFrame, percent: int) -> DataFrame:
    """Prefix tokens through which documents meet that may be similar: ``token, doc_id, n_shingles``.

    Such documents have a common prefix token, and sizes that differ by no more
    than the similarity allows.
    """
    tokens = _repeated(prefixes.select("doc_id", "n_shingles", F.explode("prefix").alias("token")), "token")
    # Sizes fall into bands as wide as the largest ratio of two similar sets, so
    # these lie in the same band or in neighbours.  Each document takes its token
    # to its own band and the next.  Rows of a token are together already, so this
    # needs no further shuffle.
    band = F.floor(F.log("n_shingles") / (1.000001 * math.log(100 / percent) + 1e-9))
    tokens = _repeated(tokens.withColumn("band", F.explode(F.array(band, band + 1))), "token", "band")
    return saved_table(tokens.select(F.xxhash64("token", "band").alias("token"), "doc_id", "n_shingles"), "shared-tokens")


def _token_groups(tokens: DataFrame) -> DataFrame:
    """The group of each token: ``token, group``.

    It is the smallest token that one of its documents also holds, so the many
    tokens that near copies have in common lead to one group or a few.
    """
    smallest = tokens.groupBy("doc_id").agg(F.min("token").alias("smallest"))
    return tokens.join(smallest, "doc_id").groupBy("token").agg(F.min("smallest").alias("group"))


def _sizes(members: DataFrame, *key: str) -> DataFrame:
    """How many blocks the documents of each key need: ``key..., docs, blocks``."""
    sizes = members.groupBy(*key).agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES))
    return sizes.select(*key, "docs", blocks.alias("blocks"))


def _own_block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("blocks"))


def _first_meetings(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each document in its own block of its group, and some in all blocks: ``left, right, doc_id``.

    Documents with the same ``left`` and ``right`` are compared.
    """
    placed = groups.join(sizes.where("docs > 1"), "group")
    draw = F.xxhash64("doc_id", F.lit("pivot"))
    drawn = placed.where("blocks > 1").groupBy("group", F.pmod(draw, F.lit(PIVOTS))).agg(F.min_by("doc_id", draw).alias("doc_id"))
    drawn = drawn.select("group", "doc_id", F.lit(True).alias("pivot"))
    placed = placed.join(drawn, ["group", "doc_id"], "left")
    met = F.when(F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(_own_block()))
    return placed.select(F.col("group").alias("left"), F.explode(met).alias("right"), "doc_id")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    known = components.select(F.col("node").alias("doc_id"), "component")
    return rows.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _not_all_linked(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` whose documents belong to more than one component."""
    return rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select(key)


def _later_meetings(tokens: DataFrame, components: DataFrame) -> DataFrame:
    """Documents that hold a common token but aren't linked yet: ``left, right, doc_id``.

    Large components fill blocks of their own, which needn't meet each other.  The
    small ones share blocks, which meet all blocks of their group.
    """
    tokens = _with_component(tokens, components)
    tokens = saved_table(tokens.join(_not_all_linked(tokens, "token"), "token"), "tokens-apart")
    members = tokens.join(_token_groups(tokens), "token").select("group", "doc_id", "n_shingles", "component").distinct()

    # All small components of a group are one unit, number 0.
    large = _sizes(members, "group", "component").where("blocks > 1").select("group", "component", F.lit(True).alias("large"))
    members = members.join(large, ["group", "component"], "left").withColumn("large", F.coalesce("large", F.lit(False)))
    members = members.withColumn("unit", F.when(F.col("large"), F.col("component")).otherwise(0))
    members = saved_table(members.drop("component"), "documents-apart")
    unit = ["group", "large", "unit"]
    sizes = _sizes(members, *unit)
    blocks = sizes.select(*unit, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("own"))
    blocks = saved_table(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks-apart")

    may_link = F.expr("a.group = b.group and a.block <= b.block and not (a.large and b.large and a.unit = b.unit)")
    pairs = blocks.alias("a").join(blocks.alias("b"), may_link).selectExpr("a.block as left", "b.block as right")
    met = pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    placed = members.join(sizes, unit).withColumn("own", _own_block()).join(blocks, [*unit, "own"])
    return placed.select("block", "doc_id").join(met, "block").select("left", "right", "doc_id")


def _with_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds the texts to documents in groups.

    Most documents are in no group, so their texts aren't shuffled for the join.
    """
    docs = may_be_listed(docs.where("doc_id is not null"), F.col("doc_id"), groups.select("doc_id"), "grouped")
    return docs.where("grouped").drop("grouped").join(groups.hint("merge"), "doc_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the sets of their ``width``-word shingles have at
    least ``percent`` % of their union in common.  ``component_id`` is the smallest
    ``doc_id`` that a document reaches through links, its own included.

    Words are split at ASCII white space, and A-Z count as a-z.  A text with fewer
    than ``width`` words is one shingle; null texts and those without words have
    none, and are linked with nothing.  Repeated rows count as copies of each
    other.  Rows without ``doc_id`` get a null component unless they have a copy.
    An empty table gives an empty result, and other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select("doc_id", "text")
    order = spark.sparkContext.broadcast(shingle_order(docs, width, percent))
    key = ["n_shingles", "print1", "print2"]
    # The prefixes take much room and are only needed to find common tokens.
    with passing_table(_fingerprints(docs, order, width), "shingle-prefixes") as sets:
        prints = saved_table(sets.drop("prefix"), "shingle-fingerprints")
        # Documents with the same shingles are compared once, as a class.
        sets = sets.where("n_shingles > 0 and doc_id is not null")
        classes = prints.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
        classes = saved_table(classes, "shingle-classes")
        first = classes.select(F.col("class_id").alias("doc_id"))
        copies = sets.select("doc_id").join(first.hint("merge"), "doc_id", "left_anti")
        tokens = _meeting_tokens(without_ids(sets, copies), percent)
    token_groups = saved_table(_token_groups(tokens), "token-groups")
    groups = saved_table(tokens.join(token_groups, "token").select("group", "doc_id", "n_shingles").distinct(), "document-groups")
    sizes = saved_table(_sizes(groups, "group"), "group-sizes")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = np.asarray(table["doc_id"])
        roots = ids[linked_texts(table["text"].chunk(0), order.value, width)]
        linked = roots != ids
        return pa.table({"a": ids[linked], "b": roots[linked]})

    def links(meetings: DataFrame) -> DataFrame:
        texts = _with_texts(saved_table(meetings, "compared-documents"), docs)
        return texts.groupBy("left", "right").applyInArrow(link, "a long, b long")

    components = connected_components(links(_first_meetings(groups, sizes)))
    # Groups of one block are done, and so are those that are one component by now.
    large = groups.join(sizes.where("blocks > 1").select("group"), "group")
    apart = saved_table(_not_all_linked(_with_component(large, components), "group"), "groups-apart")
    if not apart.isEmpty():
        split = saved_table(tokens.join(token_groups.join(apart, "group").select("token"), "token"), "tokens-of-split-groups")
        components = connected_components(components.union(links(_later_meetings(split, components))))
    found = classes.join(components, classes["class_id"] == components["node"], "left")
    found = saved_table(found.select(*key, F.coalesce("component", "class_id").alias("component_id")), "shingle-components")
    known = prints.select("doc_id", *key).join(found.hint("merge"), key, "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return known.select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group left, the one with the smallest ``doc_id``.

    Rows whose ``doc_id`` is null or occurs more than once give way to others.
    """
    return drop_by_id(docs, lambda rows: near_duplicates(rows, width, percent).where("doc_id <> component_id"))
