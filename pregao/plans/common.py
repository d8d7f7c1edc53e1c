"""Shared pieces of the jobs: default parameters, input loading, materialisation."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators.indicators import log_returns
from pregao.operators.prices import filter_period, filter_symbols
from pregao.sources.tables import read_bars, read_symbols

# Reporting month used when a job is run without a period.
REPORT_START = "2026-12-01"
REPORT_END = "2026-12-31"
DEFAULT_WINDOW = 20
DEFAULT_CLUSTERS = 4


def bar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(symbol_id, ts, close)`` from the stored bars; only these columns are scanned."""
    return read_bars(spark, data_dir).select("symbol_id", "ts", "close")


def symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_symbols(spark, data_dir).select("symbol_id", "symbol")


def period_prices(spark: SparkSession, data_dir: str, start: str, end: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """``(symbol_id, ts, close)`` of the period, of all stored symbols or of those listed."""
    prices = filter_period(bar_prices(spark, data_dir), start, end)
    return filter_symbols(prices, symbol_names(spark, data_dir), symbols)


def period_returns(spark: SparkSession, data_dir: str, start: str, end: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Log returns between consecutive bars inside the period, keyed by ``symbol_id``."""
    return log_returns(period_prices(spark, data_dir, start, end, symbols), ["symbol_id"])


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one job run."""
    return f"{work_dir(spark)}/pregao-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several branches reuse.

    Writes a reliable checkpoint into the shared checkpoint folder, so a lost
    executor does not force the whole upstream plan to run again.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)
