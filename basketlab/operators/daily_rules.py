"""Rules kept current day by day, without mining earlier baskets again.

A state folder keeps the baskets received and how many baskets of each day hold
each set that was ever counted: the frequent ones and the border of those that fell
short.  New baskets add to these counts.  Earlier baskets are read again only if a
set of the border becomes frequent, and then only for the larger sets it brings up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions import is_subset
from basketlab.operators.mining import candidate_itemsets, min_count_expr
from basketlab.operators.rules import association_rules
from basketlab.runtime import bounded_broadcast, path_exists, release_after, saved_table

_BASKETS = "basket_id long, day date, items array<string>"
_COUNTS = "items array<string>, day date, n long"
_RUNS = "number long, batch long, baskets string, counts string"


class DailyRules:
    """Association rules as of the end of each day, over all baskets delivered by then.

    A set is frequent on a day if ``ceil(min_support * N)`` of that day's ``N``
    baskets, and ``at_least`` as many, hold it.  ``folder`` keeps the state; all
    executors must reach it.  A run's tables are written first and then listed in one
    small file, so an interrupted run leaves nothing that counts.
    """

    def __init__(self, spark: SparkSession, folder: str, min_support: float = 0.2, min_confidence: float = 0.6, at_least: int = 20):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_support, self.min_confidence, self.at_least = min_support, min_confidence, at_least

    def _runs(self) -> list:
        path = f"{self.folder}/runs"
        return sorted(self.spark.read.schema(_RUNS).json(path).collect()) if path_exists(self.spark, path) else []

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _baskets(self) -> DataFrame:
        return self._read([run["baskets"] for run in self._runs()], _BASKETS)

    def _counts(self) -> DataFrame:
        """The counts that the last run left, which include those of all earlier ones."""
        return self._read([run["counts"] for run in self._runs()[-1:]], _COUNTS)

    def _running(self, counts: DataFrame) -> DataFrame:
        """Sets with their baskets up to each day on which some were added: (items, day, freq, frequent)."""
        daily = counts.groupBy("items", "day").agg(F.sum("n").alias("n"))
        upto = Window.partitionBy("items").orderBy("day")
        totals = daily.withColumn("freq", F.sum("n").over(upto)).select("items", "day", "freq")
        n = totals.filter(F.size("items") == 0).select("day", F.col("freq").alias("n_baskets"))
        least = min_count_expr(F.col("n_baskets"), self.min_support, "ceil", self.at_least)
        return totals.join(F.broadcast(n), "day").withColumn("frequent", F.col("freq") >= least)

    @staticmethod
    def _count(sets: DataFrame, baskets: DataFrame) -> DataFrame:
        """How many baskets of each day hold each set: (items, day, n)."""
        sets, _ = bounded_broadcast(sets.select(F.col("items").alias("set"), F.col("items")[0].alias("item")))
        held = baskets.select("day", "items", F.explode("items").alias("item")).join(sets, "item").filter(is_subset("set", "items"))
        return held.groupBy(F.col("set").alias("items"), "day").agg(F.count("*").alias("n"))

    def add(self, baskets: DataFrame, batch: int | None = None) -> None:
        """Take in new deliveries: ``basket_id, received_at, items``; ids seen before are left out.

        ``received_at`` is read in UTC.  A basket that comes late for its day still
        counts from that day on.  With a ``batch`` number, all ids are taken to be new
        and not compared with earlier ones; a batch that was added before is left out.
        """
        if batch is None or batch not in [run["batch"] for run in self._runs()]:
            with release_after():
                self._add(baskets, batch)

    def _add(self, baskets: DataFrame, batch: int | None) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
        earlier = self._baskets()
        new = baskets.select("basket_id", day.alias("day"), "items")
        if batch is None:
            new = new.join(earlier.select("basket_id"), "basket_id", "left_anti")
        new = saved_table(new, "new-baskets")
        if new.isEmpty():
            return
        known = self._counts()
        counted = known.select("items").distinct()
        every = F.array().cast("array<string>").alias("items")  # all baskets hold the empty set
        single = F.array("item").alias("items")
        added = new.groupBy(every, "day").agg(F.count("*").alias("n"))
        added = added.unionByName(new.select("day", F.explode("items").alias("item")).groupBy(single, "day").agg(F.count("*").alias("n")))
        added = saved_table(added.unionByName(self._count(counted.filter(F.size("items") > 1), new)), "daily-counts")
        size = 1
        while True:
            counts = known.unionByName(added).filter(F.size("items").isin(0, size))
            level = self._running(counts).filter((F.size("items") == size) & F.col("frequent")).select("items").distinct()
            border = candidate_itemsets(saved_table(level, "ever-frequent-sets"), prune=True)
            if border.isEmpty():
                break
            border = saved_table(border.join(counted, "items", "left_anti"), "new-sets")
            if not border.isEmpty():
                # A set that no basket holds gets a row too, so that it is known next time.
                none = border.select("items", F.lit(new.agg(F.min("day")).first()[0]).alias("day"), F.lit(0).cast("long").alias("n"))
                more = self._count(border, earlier.select("day", "items").unionByName(new.select("day", "items")))
                added = added.unionByName(saved_table(more.unionByName(none), "daily-counts"))
            size += 1
        counts = known.unionByName(added).groupBy("items", "day").agg(F.sum("n").alias("n"))
        self._commit(new, counts, batch)

    def _commit(self, baskets: DataFrame, counts: DataFrame, batch: int | None) -> None:
        """Keep a run's tables in the state folder, then list them."""
        number = len(self._runs())
        suffix = self.spark.sql("SELECT uuid()").first()[0]
        paths = [f"{self.folder}/{name}-{number}-{suffix}" for name in ("baskets", "counts")]
        baskets.write.parquet(paths[0])
        counts.write.parquet(paths[1])
        self.spark.createDataFrame([(number, batch, *paths)], _RUNS).coalesce(1).write.mode("append").json(f"{self.folder}/runs")

    def rules(self) -> DataFrame:
        """The rules of each day with a delivery: (received_date, antecedent, consequent, confidence)."""
        running = saved_table(self._running(self._counts()), "running-counts")
        ever = running.filter("frequent").select("items").distinct()
        changes = running.join(ever, "items", "left_semi").select("items", "day", "freq")
        days = running.filter(F.size("items") == 0).select("day", F.col("freq").alias("n_baskets"))
        # A set's count stays until the next day that adds to it.
        until = F.lead("day").over(Window.partitionBy("items").orderBy("day"))
        spans = changes.filter(F.size("items") > 0).select("items", "freq", F.col("day").alias("since"), until.alias("until"))
        least = min_count_expr(F.col("n_baskets"), self.min_support, "ceil", self.at_least)
        daily = F.explode(F.sequence("since", F.coalesce(F.date_sub("until", 1), F.lit(self._last_day(days))))).alias("day")
        itemsets = spans.select("items", "freq", daily).join(F.broadcast(days), "day").filter(F.col("freq") >= least)
        itemsets = saved_table(itemsets.select(F.col("day").alias("received_date"), "items", "freq"), "daily-itemsets")
        return association_rules(itemsets, self.min_confidence, ["received_date"]).select("received_date", "antecedent", "consequent", "confidence")

    @staticmethod
    def _last_day(days: DataFrame):
        return days.agg(F.max("day")).first()[0]
