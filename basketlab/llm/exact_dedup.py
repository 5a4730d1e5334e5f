"""Exact deduplication of documents that holds up when one text makes up much of the corpus.

Copies are combined three times: within each task, then within salted parts of
each digest's documents, then across the salts.  Every step groups on the digest
and the full text, so two texts that share a digest never merge.  Only texts
whose digest may occur more than once take part; the others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.members import may_be_listed
from basketlab.llm.own_ids import drop_by_id
from basketlab.runtime import saved_table

# Parts that the documents of one digest are split into before they are merged.
SALTS = 64


def text_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _winners(texts: DataFrame, salts: int) -> DataFrame:
    """The largest ``doc_id`` and the number of rows of each distinct text."""
    salted = texts.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Column | None = None, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; a null text counts as empty.  Of
    equal texts the row with the largest ``doc_id`` stays, and ``keep_id`` names
    it on every row of the group.  ``digest`` may replace the SHA-256 that routes
    the texts; a weaker one costs time but never changes the result.  Rows that
    repeat a ``doc_id`` are counted each.  A null ``doc_id`` never wins over
    another and is not kept unless all of its group are null.  An empty table
    gives an empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", text_sha256(F.col("text")))
    texts = texts.withColumn("digest", F.col("text_sha256") if digest is None else digest)
    repeated = texts.groupBy("digest").count().where("count > 1").select("digest")
    repeated = saved_table(repeated, "repeated-digests")
    texts = may_be_listed(texts, F.col("digest"), repeated, "suspect")
    # Saved, so that both sides of the join below come straight from a shuffle
    # and Spark can split the partition of a very frequent text.
    copies = saved_table(texts.where("suspect"), "suspect-documents")
    winners = saved_table(_winners(copies, salts), "kept-documents")
    merged = copies.join(winners.hint("merge"), ["digest", "text"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    single = texts.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(merged)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns: the one with the largest ``doc_id``.

    Rows whose ``doc_id`` is null or occurs more than once give way to others.
    """
    return drop_by_id(docs, lambda rows: exact_duplicates(rows).where("not kept"), spare_ids_first=True)
