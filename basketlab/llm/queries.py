"""The text operators with production settings, over the tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import (
    decontaminate,
    embedding_dedup,
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    language,
    packing,
    secret_scan,
    token_alignment,
    toxicity,
    url_filter,
    warc,
)
from basketlab.sources.tables import table_path

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)

LANGUAGES = ("en", "de", "fr", "es")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it is sure enough to keep."""
    return language.identify_languages(_table(spark, data_dir, "documents"), LANGUAGES)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of identical texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or in pieces."""
    return decontaminate.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled pages written to web archives, equal content once, and read back."""
    manifest = warc.write_archives(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of up to 1024, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings in every document."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("pattern_spans", 256))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents rearranged for filling in a middle, and of the texts rebuilt from them."""
    rearranged = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    digests = {"output_sha256": exact_dedup.text_sha256(F.col("output")), "restored_sha256": exact_dedup.text_sha256(restored)}
    return rearranged.withColumns(digests).drop("output")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual these matches are."""
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more, directly or through others."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
