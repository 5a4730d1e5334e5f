"""Streaming results over a folder of input tables.

Each function takes ``(spark, data_dir)``, runs its stream over the folder's
``basket_lines`` (and ``profile_lines``) table until the available input is
drained, and returns the resulting table.  Output tables and checkpoints
live in a fresh folder under the session's shared checkpoint folder; running
the same stream again on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.plans.basket_queries import baskets, patterns
from basketlab.plans.model import SHIPPED_FALLBACK, shipped_model
from basketlab.runtime import shared_path
from basketlab.sources.tables import table_path
from basketlab.streaming import streams


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    base = shared_path(spark, f"stream-{name}")
    return f"{base}/table", f"{base}/checkpoint"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_basket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed baskets ingested from the basket stream, each basket once."""
    table, checkpoint = _locations(spark, "ingest")
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    _drain(streams.start_basket_ingest(spark, source, table, checkpoint))
    return spark.read.parquet(table).select("basket_id", "store_id", "checkout_at", "received_at", "items")


def stream_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-basket counts per item over the basket stream."""
    table, checkpoint = _locations(spark, "item-counts")
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    _drain(streams.start_item_counts(spark, source, table, checkpoint))
    return spark.read.parquet(table).select("item", F.col("freq").cast("long"))


def stream_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running basket counts of the saved pattern file's itemsets."""
    table, checkpoint = _locations(spark, "itemset-support")
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    sets = patterns(spark, data_dir)
    _drain(streams.start_itemset_support(spark, source, sets, f"{table}-rows", table, checkpoint))
    return spark.read.parquet(table).select("items", "freq")


def stream_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped rule set, refreshed after every batch of the basket stream."""
    table, checkpoint = _locations(spark, "rules")
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    _drain(streams.start_association_rules(spark, source, f"{table}-rows", table, checkpoint))
    return spark.read.parquet(table).select("antecedent", "consequent", "confidence")


def stream_recommend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles from a stream scored against rules mined from all baskets."""
    model = shipped_model(baskets(spark, data_dir))
    table, checkpoint = _locations(spark, "recommend")
    source = streams.exact_glob(table_path(data_dir, "profile_lines"))
    _drain(
        streams.start_profile_scoring(
            spark, source, model.rules, table, checkpoint, SHIPPED_FALLBACK, model.item_freq
        )
    )
    return spark.read.parquet(table).select("profile_id", "item", "score")


def stream_daily_item_counts(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Final daily item counts by checkout date, rows accepted up to two days late.

    Dates whose limit ``now`` has passed (default: the current time) are
    published, whatever arrives later.
    """
    table, checkpoint = _locations(spark, "daily")
    now = now or dt.datetime.now(dt.timezone.utc)
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    _drain(streams.start_daily_item_counts(spark, source, f"{table}-rows", table, checkpoint, now))
    return spark.read.schema("item string, n_baskets long, checkout_date date").parquet(table).select("checkout_date", "item", "n_baskets")


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that sell now: baskets count half after a week, a quarter after two."""
    table, checkpoint = _locations(spark, "trending")
    source = streams.exact_glob(table_path(data_dir, "basket_lines"))
    _drain(streams.start_trending_items(spark, source, table, checkpoint))
    return spark.read.schema("item string, heat double").parquet(table).where("heat >= 1")
