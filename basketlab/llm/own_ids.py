"""Dropping documents by their ids where some rows have none or share one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.members import may_be_listed
from basketlab.runtime import saved_table


def without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected; only those that may be are shuffled."""
    rejected = saved_table(rejected.select("doc_id"), "rejected-ids")
    suspect = "_".join(("suspect", *docs.columns))  # longer than any column's name
    docs = may_be_listed(docs, F.col("doc_id"), rejected, suspect)
    cleared = docs.where(F.col(suspect)).join(rejected.hint("merge"), "doc_id", "left_anti").select(docs.columns)
    return docs.where(~F.col(suspect)).unionByName(cleared).drop(suspect)


def drop_by_id(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], spare_ids_first: bool = False) -> DataFrame:
    """The documents whose ``doc_id`` isn't among those that ``rejected(docs)`` returns, with all their columns.

    Each row is judged by itself.  If any ``doc_id`` is null or occurs more than
    once, ``rejected`` sees all rows under new ids in the same order, those of such
    rows after all others or, with ``spare_ids_first``, before them.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared"))
    shared = saved_table(shared, "shared-ids")
    if shared.isEmpty():
        return without_ids(docs, rejected(docs))

    given, spare, row = ("_".join((name, *docs.columns)) for name in ("given", "spare", "row"))
    rows = docs.join(shared, docs["doc_id"].eqNullSafe(shared["shared"]), "left").withColumns(
        {given: F.col("doc_id"), spare: (F.col("shared").isNotNull() | F.col("doc_id").isNull()) != F.lit(spare_ids_first), row: F.monotonically_increasing_id()}
    )
    # Sorted rows have rising numbers.  Saved, so that each keeps its own however often it is read.
    rows = rows.orderBy(spare, given, row).withColumn("doc_id", F.monotonically_increasing_id())
    rows = saved_table(rows.select(*docs.columns, given), "documents-with-new-ids")
    return without_ids(rows, rejected(rows)).withColumn("doc_id", F.col(given)).select(docs.columns)
