"""Where the input tables of a data folder live.

A data folder holds one Parquet file (or folder) per table, named after the
table with ``.parquet`` behind it: ``price_messages``, ``busy_price_messages``, ``metric_messages``,
``market_responses``, ``metrics_log``, ``daily_summaries`` and ``metrics_table_reads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.tables import (read_metrics_table, read_responses,
                                     read_summary_table)
from tickwise.sources.topics import read_topic

PRICE_TOPIC = "price_messages"
BUSY_PRICE_TOPIC = "busy_price_messages"
METRICS_TOPIC = "metric_messages"
RESPONSES = "market_responses"
METRICS_TABLE = "metrics_log"
SUMMARY_TABLE = "daily_summaries"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name``, a Parquet file or folder, inside a data folder."""
    return f"{folder}/{name}.parquet"


def price_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed tick topic of a data folder."""
    return read_topic(spark, table_path(folder, PRICE_TOPIC))


def metrics_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed metrics topic of a data folder."""
    return read_topic(spark, table_path(folder, METRICS_TOPIC))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed poll responses of a data folder."""
    return read_responses(spark, table_path(folder, RESPONSES))


def metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics table of a data folder."""
    return read_metrics_table(spark, table_path(folder, METRICS_TABLE))


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily summary table of a data folder."""
    return read_summary_table(spark, table_path(folder, SUMMARY_TABLE))
