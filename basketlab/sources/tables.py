"""Explicit schemas and loaders for the raw input tables.

Every table is read with a fixed schema (no inference), so a column that
changes type fails at the scan instead of deep inside a job, and Spark can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per exported checkout record; copies share every column.
BASKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("checkout_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One row per line of a profile file; the position is the profile's identity.
PROFILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Sample answers: the expected item per profile ("0" = nothing to recommend).
ANSWER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("item", T.StringType()),
    ]
)

# A pattern file saved by an earlier mining run: one itemset per line.
PATTERN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Loyalty card swiped for a basket, and the store whose online shop a profile browsed.
BASKET_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
    ]
)
PROFILE_STORES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
    ]
)

# Order tables used to build baskets from order lines (only the columns used).
LINEITEM_SCHEMA = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
    ]
)
PART_SCHEMA = T.StructType(
    [
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
    ]
)

SCHEMAS = {
    "basket_lines": BASKET_LINES_SCHEMA,
    "profile_lines": PROFILE_LINES_SCHEMA,
    "answer_lines": ANSWER_LINES_SCHEMA,
    "pattern_lines": PATTERN_LINES_SCHEMA,
    "basket_members": BASKET_MEMBERS_SCHEMA,
    "profile_stores": PROFILE_STORES_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "part": PART_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def load_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its schema."""
    return load_table(spark, table_path(data_dir, name), SCHEMAS[name])
