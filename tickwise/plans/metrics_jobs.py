"""Batch jobs over the stored metrics table (read-only ones)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import daily, revisions
from tickwise.plans import defaults
from tickwise.plans.layout import metrics_table


def previous_day_extract(spark: SparkSession, folder: str,
                         run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Stored window metrics of the day before ``run_date``, by window start."""
    return daily.extract_columns(daily.previous_day(metrics_table(spark, folder), run_date))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-coin rollup of every stored revision, for every day in the table."""
    return daily.daily_rollup(metrics_table(spark, folder))


def latest_window_revision(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored revision of each coin's window."""
    return revisions.latest_revisions(metrics_table(spark, folder))


def window_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored window was revised and how late the last revision came."""
    return revisions.revision_counts(metrics_table(spark, folder))


def daily_summary_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup counting only each window's latest revision."""
    return daily.daily_rollup(revisions.latest_revisions(metrics_table(spark, folder)))


def revision_bias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin-day shift of the summary caused by counting every revision."""
    return daily.revision_bias(daily_summary(spark, folder),
                               daily_summary_latest_revisions(spark, folder))


def metrics_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the metrics table (every revision and layout)."""
    return metrics_table(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def metrics_coin_staleness(spark: SparkSession, folder: str,
                           as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Per coin, the last insert into the metrics table and whether it is stale."""
    cutoff = F.lit(as_of - defaults.STALE_AFTER)
    return (metrics_table(spark, folder)
            .where(F.col("coin").isNotNull() & F.col("inserted_at").isNotNull())
            .groupBy("coin")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max("inserted_at").alias("last_inserted_at"),
                 F.max("window_start").alias("last_window_start"))
            .withColumn("stale", F.col("last_inserted_at") < cutoff))


# Reference SQL (DuckDB) for the read-only metrics-table jobs.
PREVIOUS_DAY_EXTRACT_SQL = """
SELECT coin, window_start, window_end, avg_price, min_price, max_price, volatility
FROM metrics_log
WHERE window_start >= TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""


def _rollup_sql(source: str) -> str:
    return f"""
SELECT coin, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS summary_date,
       avg(avg_price) AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
       avg(volatility) AS avg_volatility, count(*) AS number_of_windows
FROM {source} WHERE coin IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
"""


DAILY_SUMMARY_SQL = _rollup_sql("metrics_log")

LATEST_WINDOW_REVISION_SQL = """
SELECT id, coin, window_start, window_end, avg_price, min_price, max_price, volatility, inserted_at
FROM (SELECT *, row_number() OVER (PARTITION BY coin, window_start
                                  ORDER BY inserted_at DESC NULLS LAST, id DESC) AS rn
      FROM metrics_log WHERE window_start IS NOT NULL)
WHERE rn = 1
"""

DAILY_SUMMARY_LATEST_REVISIONS_SQL = ("WITH latest AS (" + LATEST_WINDOW_REVISION_SQL + ")"
                                      + _rollup_sql("latest"))

WINDOW_REVISION_COUNTS_SQL = """
SELECT coin, window_start, count(*) AS revisions, min(inserted_at) AS first_inserted_at,
       max(inserted_at) AS last_inserted_at,
       (epoch_us(max(inserted_at)) - epoch_us(max(window_end)))::DOUBLE / 1e6
         AS revision_span_s
FROM metrics_log WHERE window_start IS NOT NULL
GROUP BY coin, window_start
"""

REVISION_BIAS_REPORT_SQL = f"""
WITH a AS ({DAILY_SUMMARY_SQL}), l AS ({DAILY_SUMMARY_LATEST_REVISIONS_SQL})
SELECT a.coin, a.summary_date, a.number_of_windows AS all_windows,
       l.number_of_windows AS latest_windows, a.avg_price - l.avg_price AS avg_price_shift,
       a.avg_volatility - l.avg_volatility AS avg_volatility_shift
FROM a LEFT JOIN l ON a.coin = l.coin AND a.summary_date = l.summary_date
"""

METRICS_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM metrics_log"

METRICS_COIN_STALENESS_SQL = """
SELECT coin, count(*) AS rows, max(inserted_at) AS last_inserted_at,
       max(window_start) AS last_window_start,
       max(inserted_at) < TIMESTAMPTZ '2025-06-30 23:45:00+00' AS stale
FROM metrics_log WHERE coin IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY coin
"""
