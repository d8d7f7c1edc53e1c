"""Declared schemas and readers for the stored and landed tables.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers declare the schema instead of inferring it, so a drifted file fails
loudly and streaming sources can reuse the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SYMBOLS = T.StructType(
    [
        T.StructField("symbol_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("bar_id", T.LongType()),
        T.StructField("symbol_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DecimalType(12, 2)),
        T.StructField("high", T.DecimalType(12, 2)),
        T.StructField("low", T.DecimalType(12, 2)),
        T.StructField("close", T.DecimalType(12, 2)),
        T.StructField("volume", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CHART_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MACRO_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DASHBOARD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("window", T.IntegerType()),
        T.StructField("n_clusters", T.IntegerType()),
    ]
)

NEWS_FEEDS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

COMPANY_NAMES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

SCHEMAS = {
    "symbols": SYMBOLS,
    "bars": BARS,
    "chart_payloads": CHART_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "news_feeds": NEWS_FEEDS,
    "company_names": COMPANY_NAMES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbols")


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> None:
    """Register the data folder's tables as temporary views under their own names."""
    for name in names or list(SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_scan(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over registered views.

    An empty result is still a DataFrame with the query's columns.
    """
    return spark.sql(query, args=params or {})


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches with the same columns (by name); ``None`` entries are skipped."""
    present = [b for b in batches if b is not None]
    if not present:
        raise ValueError("no batch to union")
    out = present[0]
    for b in present[1:]:
        out = out.unionByName(b)
    return out
