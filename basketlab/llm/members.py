"""Telling most rows that aren't on a list without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A list is sent to all tasks as this many bits, whatever its length.
BITS = 1 << 24


def may_be_listed(rows: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """Adds the boolean column ``name``: true where ``key`` is in the only column of ``listed``.

    It is also true for some other rows, and for more of them the longer the list
    is, so an exact join has to follow for those rows.  The others needn't be
    shuffled for it.  A null key counts as one more value.
    """
    word, bits, place = (f"{name}_{part}" for part in ("word", "bits", "place"))

    def placed(value: Column) -> list[Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(BITS))
        return [F.shiftright(bit, 6).alias(word), F.pmod(bit, F.lit(64)).cast("int").alias(place)]

    table = listed.select(*placed(F.col(listed.columns[0])))
    # One bit each, so that adding up the distinct ones sets them all.
    table = table.groupBy(word).agg(F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias(bits))
    marked = rows.select("*", *placed(key)).join(F.broadcast(table), word, "left")
    return marked.withColumn(name, F.coalesce(F.expr(f"getbit({bits}, {place})") == 1, F.lit(False))).select(*rows.columns, name)
