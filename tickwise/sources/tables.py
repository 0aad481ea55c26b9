"""Stored tables: the metrics table, the summary table and landed responses.

Tables are Parquet. A table may be a catalog table or a bare path; readers
accept either. Whole-table replacement writes a new version folder and then
points the catalog table at it, so readers see the old or the new content,
never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import (DAILY_SUMMARY, DAILY_SUMMARY_FIELDS, MARKET_RESPONSE,
                              METRICS_TABLE, METRICS_TABLE_FIELDS, WINDOW_METRIC_FIELDS)
from tickwise.sources.topics import streamable

METRICS_TABLE_NAME = "metrics_log"
SUMMARY_TABLE_NAME = "daily_summaries"


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored window-metrics table (every revision is its own row).

    A ``window_date`` partition column, when the table has one, is kept so
    day filters can prune partitions.
    """
    df = spark.read.parquet(path)
    extra = ["window_date"] if "window_date" in df.columns else []
    return df.select(*METRICS_TABLE_FIELDS, *extra)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Metrics table scan without the audit columns (id, inserted_at)."""
    return read_metrics_table(spark, path).select(*WINDOW_METRIC_FIELDS)


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily summary table."""
    return spark.read.parquet(path).select(*DAILY_SUMMARY_FIELDS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll responses, read with a fixed schema."""
    return spark.read.schema(MARKET_RESPONSE).parquet(path)


def read_responses_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll responses as a stream of landed files."""
    return spark.readStream.schema(MARKET_RESPONSE).parquet(streamable(path))


def register_view(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet file or folder under ``name`` for SQL and lookups."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def table_exists_anywhere(spark: SparkSession, name: str) -> bool:
    """True when ``name`` is a temporary view or a table in any database."""
    catalog = spark.catalog
    if catalog.tableExists(name):
        return True
    for db in catalog.listDatabases():
        if catalog.tableExists(name, db.name):
            return True
    return False


def create_metrics_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the metrics table if absent (never drops an existing one)."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in METRICS_TABLE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def create_summary_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the summary table, partitioned by day, if absent."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DAILY_SUMMARY.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
              f"PARTITIONED BY (summary_date) LOCATION '{location}'")


def replace_table_content(spark: SparkSession, name: str, content: DataFrame,
                          base_location: str, partition_by: list[str] | None = None) -> str:
    """Atomically replace a catalog table's content.

    The new rows go to a fresh version folder; only after the write commits is
    the table pointed at it. Old version folders are left for readers still on
    them and for time travel; a retention job may remove them later.
    """
    location = f"{base_location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = content.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return location


def reset_metrics_table(spark: SparkSession, name: str, base_location: str) -> str:
    """Explicit reset: drop the catalog entry and create the table empty at a new
    version folder. Data files of the old version are left in place."""
    location = f"{base_location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_metrics_table(spark, name, location)
    return location


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                partitions: int = 1) -> None:
    """Append rows to a database table through Spark's JDBC writer.

    Spark commits per task, so a small result (a day's summary) is written from
    ``partitions`` tasks, one by default, to keep the append one transaction.
    Needs the database's JDBC driver on the classpath.
    """
    df.coalesce(partitions).write.jdbc(url, table, mode="append", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table through Spark's JDBC reader (filters are pushed to it)."""
    return spark.read.jdbc(url, table, properties=properties)
