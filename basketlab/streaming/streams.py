"""Streaming queries over basket and profile lines.

Each ``start_*`` function builds and starts one StreamingQuery from a source
location (a folder or glob of Parquet files), an output table location and a
checkpoint location, and returns the query.  ``trigger`` is passed through to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to drain
what is there and stop, or ``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlab.functions import item_set, utc_day_start_micros
from basketlab.operators import recommend
from basketlab.operators.daily_rules import DailyRules
from basketlab.operators.mining import count_itemsets
from basketlab.runtime import hold, path_exists, release_after
from basketlab.sources.tables import BASKET_LINES_SCHEMA, PROFILE_LINES_SCHEMA

_MICROS_PER_DAY = 86_400_000_000
# Rows count for their checkout date when received before the date's start
# plus this many days (the day itself and two more).
ACCEPT_DAYS = 3


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can be a stream source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def basket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw basket lines as a stream, read with the fixed schema."""
    reader = spark.readStream.schema(BASKET_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def unique_baskets(stream: DataFrame) -> DataFrame:
    """Parsed baskets, each basket_id once across all batches.

    The de-duplication state holds every id seen; it is partitioned by id
    across the shuffle partitions (use the RocksDB state store for large
    streams).
    """
    deduped = stream.dropDuplicates(["basket_id"])
    return deduped.select(
        "basket_id", "store_id", "checkout_at", "received_at", item_set("line").alias("items")
    )


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_basket_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each new basket once to a Parquet table (exactly-once file sink)."""
    baskets = unique_baskets(basket_stream(spark, source))
    writer = (
        baskets.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def _overwrite_each_batch(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that rewrites the whole table: replays are harmless."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return write


def start_item_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of distinct baskets per item, rewritten after each batch."""
    baskets = unique_baskets(basket_stream(spark, source))
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("freq")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(table))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def start_trending_items(
    spark: SparkSession, source: str, table: str, checkpoint: str, half_life_days: float = 7, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of baskets per item that halves every ``half_life_days``, rewritten after each batch.

    The state has one sum per item and half-life, faded to the start of that span,
    so no number grows or shrinks without bound.  The table has ``item, heat``, all
    faded to the latest ``checkout_at`` received.
    """
    at = F.unix_micros("checkout_at") / F.lit(half_life_days * _MICROS_PER_DAY)
    baskets = unique_baskets(basket_stream(spark, source).where("checkout_at is not null"))
    # Empty baskets have no item but may be the latest.
    sold = baskets.select(at.alias("at"), F.explode_outer("items").alias("item")).withColumn("span", F.floor("at"))
    sums = sold.groupBy("item", "span").agg(F.sum(F.pow(F.lit(2.0), F.col("at") - F.col("span"))).alias("heat"), F.max("at").alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with release_after():
            batch = hold(batch)
            latest = batch.agg(F.max("latest")).first()[0]
            faded = F.col("heat") * F.pow(F.lit(2.0), F.col("span") - F.lit(latest))
            heats = batch.where("item is not null").groupBy("item").agg(F.sum(faded).alias("heat"))
            heats.write.mode("overwrite").parquet(table)

    return _start(sums.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def _batches(spark: SparkSession, rows: str, schema: str, upto: int) -> DataFrame:
    """What the batches up to ``upto`` have left under ``rows``."""
    saved = spark.read.schema(f"{schema}, batch_id long").option("basePath", rows).parquet(rows)
    return saved.where(F.col("batch_id") <= upto)


def start_itemset_support(
    spark: SparkSession,
    source: str,
    itemsets: DataFrame,
    rows: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running basket counts of fixed itemsets (zero included).

    Only the new baskets of a batch are counted and added to the totals that the
    batch before left under ``rows``; the sums also go to ``table``.
    """
    sets = itemsets.select("items").filter(F.size("items") > 0).distinct()

    def add(batch: DataFrame, batch_id: int) -> None:
        with release_after():
            counts = count_itemsets(sets, hold(batch)).select("items", "freq")
            before, totals = (f"{rows}/batch_id={number}" for number in (batch_id - 1, batch_id))
            if path_exists(spark, before):
                counts = counts.unionByName(spark.read.parquet(before)).groupBy("items").agg(F.sum("freq").alias("freq"))
            counts.write.mode("overwrite").parquet(totals)
        spark.read.parquet(totals).write.mode("overwrite").parquet(table)

    baskets = unique_baskets(basket_stream(spark, source)).select("items")
    return _start(baskets.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)


def start_association_rules(
    spark: SparkSession,
    source: str,
    rows: str,
    table: str,
    checkpoint: str,
    min_support: float = 0.2,
    min_confidence: float = 0.6,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the rule table current after every batch, without mining everything again.

    ``rows`` holds the baskets received and the counts of all sets that were ever
    frequent or fell just short.  A batch adds to these counts; earlier baskets are
    read again only for sets that it makes worth counting for the first time.
    """
    state = DailyRules(spark, rows, min_support, min_confidence, at_least=1)
    one_day = F.timestamp_seconds(F.lit(0))  # so that counts are kept in total and not by day

    def refresh(batch: DataFrame, batch_id: int) -> None:
        with release_after():
            state.add(batch.withColumn("received_at", one_day), batch_id)
            state.rules().drop("received_date").write.mode("overwrite").parquet(table)

    baskets = unique_baskets(basket_stream(spark, source)).select("basket_id", "items")
    return _start(baskets.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint), trigger)


def start_profile_scoring(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    table: str,
    checkpoint: str,
    fallback: str | None = "0",
    item_freq: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score arriving profiles against fixed rules, one result row per profile.

    Each batch is written to its own ``batch_id=<n>`` folder with overwrite,
    so a replayed batch replaces its own output and nothing is doubled.
    """
    profiles = spark.readStream.schema(PROFILE_LINES_SCHEMA).parquet(source)
    parsed = profiles.select("profile_id", item_set("line").alias("items"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with release_after():
            recs = recommend.recommend_top1(batch, rules, fallback, item_freq)
            recs.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def timely_baskets(lines: DataFrame) -> DataFrame:
    """Rows that count for their UTC checkout date: ``checkout_date, basket_id, received_at, line``.

    A row counts when it was received before the date's start plus three days.
    """
    start = utc_day_start_micros("checkout_at")
    timely = lines.where(F.col("checkout_at").isNotNull() & (F.unix_micros("received_at") < start + ACCEPT_DAYS * _MICROS_PER_DAY))
    date = F.date_from_unix_date((start / _MICROS_PER_DAY).cast("int"))
    return timely.select(date.alias("checkout_date"), "basket_id", "received_at", "line")


def start_daily_item_counts(
    spark: SparkSession,
    source: str,
    rows: str,
    table: str,
    checkpoint: str,
    now: dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the basket counts per item of each checkout date once no more rows can count for it.

    Timely rows are kept under ``rows``, by batch and date, and each date's latest
    reception beside them; only rows of dates to publish are read again.  A date is published
    when the latest reception seen, or the clock ``now``, has passed its limit.  If
    a timely row still arrives after that, its date is published again.  A batch
    that is repeated after a stop replaces what it wrote before.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        timely_baskets(batch).write.mode("overwrite").partitionBy("checkout_date").parquet(f"{rows}/batch_id={batch_id}")
        kept = _batches(spark, rows, "basket_id long, received_at timestamp, line string, checkout_date date", batch_id)
        arrived = kept.where(F.col("batch_id") == batch_id).groupBy("checkout_date").agg(F.max(F.unix_micros("received_at")).alias("latest"))
        arrived.coalesce(1).write.mode("overwrite").parquet(f"{rows}-days/batch_id={batch_id}")
        days = _batches(spark, f"{rows}-days", "checkout_date date, latest long", batch_id).groupBy("checkout_date")
        days = days.agg(F.max("latest").alias("latest"), F.max("batch_id").alias("batch_id")).collect()  # a row per calendar day
        before = max((day["latest"] for day in days if day["batch_id"] < batch_id), default=None)
        clock = max([day["latest"] for day in days] + ([int(now.timestamp() * 1_000_000)] if now else []), default=None)
        epoch = dt.date(1970, 1, 1)
        limit = {day["checkout_date"]: ((day["checkout_date"] - epoch).days + ACCEPT_DAYS) * _MICROS_PER_DAY for day in days}
        changed = {day["checkout_date"] for day in days if day["batch_id"] == batch_id}
        due = [day for day, end in limit.items() if end <= clock and (day in changed or before is None or now or end > before)]
        baskets = kept.where(F.col("checkout_date").isin(due)).dropDuplicates(["checkout_date", "basket_id"])
        counts = baskets.select("checkout_date", F.explode(item_set("line")).alias("item")).groupBy("checkout_date", "item")
        counts = counts.agg(F.count(F.lit(1)).alias("n_baskets"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("checkout_date").parquet(table)

    writer = basket_stream(spark, source).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
