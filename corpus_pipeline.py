"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``.  All but the last return the documents
they keep, with all columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.llm.decontaminate import drop_contaminated
from basketlab.llm.exact_dedup import drop_exact_duplicates
from basketlab.llm.jaccard_join import keep_one_per_group
from basketlab.llm.language import keep_identified
from basketlab.llm.packing import pack_documents
from basketlab.llm.queries import LANGUAGES
from basketlab.runtime import saved_table
from basketlab.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language."""
    return keep_identified(docs, LANGUAGES)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identified),
    ("exact copies", distinct_texts),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
