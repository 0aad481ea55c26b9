"""Daily summary jobs that write: the daily job, load, upsert and backfill.

The summary table is Parquet, partitioned by ``summary_date``. Appends are one
Spark write job, committed together; replacing days uses dynamic partition
overwrite, so only the dates being written are touched and a rerun leaves one
copy. The summary is small (one row per coin and day), so it is written with
few files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import daily
from tickwise.plans import defaults
from tickwise.plans.layout import metrics_table, summary_table
from tickwise.schemas import DAILY_SUMMARY, DAILY_SUMMARY_FIELDS
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_summary_table

# Files per summary write: one row per coin and day needs no more.
SUMMARY_FILES = 1


def day_summary(metrics: DataFrame, run_date: dt.date) -> DataFrame:
    """Summary of the day before ``run_date``; fails when that day has no rows.

    The result is checkpointed to the shared folder, so the rows written and
    the rows returned are the same and the extract is not recomputed.
    """
    extract = daily.require_rows(daily.previous_day(metrics, run_date))
    return daily.daily_rollup(extract).checkpoint()


def append_summary(summary: DataFrame, table_path: str) -> None:
    """Append summary rows to the table in one write job (one commit)."""
    (summary.select(*DAILY_SUMMARY_FIELDS).coalesce(SUMMARY_FILES)
     .write.mode("append").partitionBy("summary_date").parquet(table_path))


def replace_days(summary: DataFrame, table_path: str) -> None:
    """Write summary rows, replacing only the dates they carry."""
    (summary.select(*DAILY_SUMMARY_FIELDS).repartition("summary_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("summary_date").parquet(table_path))


def stage_summary_table(spark: SparkSession, source: DataFrame, purpose: str) -> str:
    """Copy an existing summary table into a writable, date-partitioned table."""
    path = new_work_dir(spark, purpose) + "/daily_summaries"
    replace_days(source, path)
    return path


def today_utc() -> dt.date:
    """The current UTC date, the run date of a scheduled daily job."""
    return dt.datetime.now(dt.timezone.utc).date()


def run_daily_job(spark: SparkSession, metrics: DataFrame, table_path: str,
                  run_date: dt.date | None = None) -> DataFrame:
    """Extract the previous day, roll it up per coin and append it to the table.

    ``run_date`` defaults to today (UTC), so a scheduled run summarises
    yesterday; pass a date to backfill. Raises
    :class:`tickwise.operators.daily.EmptyExtract` before writing when the day
    has no stored metrics. Returns the appended rows.
    """
    summary = day_summary(metrics, run_date or today_utc())
    append_summary(summary, table_path)
    return summary


def run_schedule(spark: SparkSession, metrics: DataFrame, table_path: str, first: dt.date, last: dt.date) -> list[dt.date]:
    """Run the daily job for every date from ``first`` to ``last``, each run seeing
    only what was stored by its midnight. Runs whose day is empty append nothing
    and do not stop the others; their dates are returned."""
    failed = []
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        try:
            run_daily_job(spark, daily.as_stored_at(metrics, day), table_path, day)
        except daily.EmptyExtract:
            failed.append(day)
    return failed


def run_upsert(spark: SparkSession, metrics: DataFrame, table_path: str,
               run_date: dt.date | None = None) -> DataFrame:
    """Replace the run day's rows in the table with a fresh summary (run_date
    defaults to today, UTC)."""
    summary = day_summary(metrics, run_date or today_utc())
    replace_days(summary, table_path)
    return summary


def run_backfill(metrics: DataFrame, table_path: str) -> None:
    """Summarise every day present in the metrics table, replacing those days."""
    replace_days(daily.daily_rollup(metrics), table_path)


def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job into a new summary table; returns the appended rows."""
    table_path = new_work_dir(spark, "daily-job") + "/daily_summaries"
    return run_daily_job(spark, metrics_table(spark, folder), table_path, defaults.RUN_DATE)


def daily_job_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """A month of scheduled daily jobs into a new summary table; returns the table."""
    path = new_work_dir(spark, "daily-schedule") + "/daily_summaries"
    # An empty table first: every run may find its day empty.
    append_summary(spark.createDataFrame([], DAILY_SUMMARY), path)
    run_schedule(spark, metrics_table(spark, folder), path, defaults.FIRST_RUN, defaults.LAST_RUN)
    return spark.read.schema(DAILY_SUMMARY).parquet(path).select(*DAILY_SUMMARY_FIELDS)


def daily_summary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the run day's summary to (a working copy of) the stored summary
    table and read the whole table back."""
    path = stage_summary_table(spark, summary_table(spark, folder), "summary-load")
    run_daily_job(spark, metrics_table(spark, folder), path, defaults.RUN_DATE)
    return read_summary_table(spark, path)


def daily_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the run day in (a working copy of) the stored summary table, twice,
    showing that a rerun leaves one row per coin for the day."""
    path = stage_summary_table(spark, summary_table(spark, folder), "summary-upsert")
    metrics = metrics_table(spark, folder)
    run_upsert(spark, metrics, path, defaults.RUN_DATE)
    run_upsert(spark, metrics, path, defaults.RUN_DATE)
    return read_summary_table(spark, path)


def daily_summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day of the metrics table into a new summary table, twice,
    showing that a rerun replaces rather than duplicates."""
    path = new_work_dir(spark, "summary-backfill") + "/daily_summaries"
    metrics = metrics_table(spark, folder)
    run_backfill(metrics, path)
    run_backfill(metrics, path)
    return read_summary_table(spark, path)


def summary_duplicate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-days stored more than once in the summary table."""
    return daily.duplicate_days(summary_table(spark, folder))


def daily_summary_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summaries reconciled with a fresh rollup of the metrics table."""
    return daily.compare_summaries(summary_table(spark, folder),
                                   daily.daily_rollup(metrics_table(spark, folder)))


_ROLLUP_DAY_SQL = """
SELECT coin, DATE '2025-06-14' AS summary_date, avg(avg_price) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price,
       avg(volatility) AS avg_volatility, count(*) AS number_of_windows
FROM metrics_log
WHERE window_start >= TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-06-15 00:00:00+00' AND coin IS NOT NULL
GROUP BY coin
"""

# Reference SQL (DuckDB) for the summary jobs.
DAILY_SUMMARY_JOB_SQL = _ROLLUP_DAY_SQL

DAILY_JOB_SCHEDULE_SQL = """
WITH run AS (SELECT unnest(generate_series(DATE '2025-06-02', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day)
SELECT coin, day - 1 AS summary_date, avg(avg_price) AS avg_price, min(min_price) AS min_price,
       max(max_price) AS max_price, avg(volatility) AS avg_volatility, count(*) AS number_of_windows
FROM run JOIN metrics_log ON inserted_at < day::TIMESTAMP AT TIME ZONE 'UTC'
     AND CAST(window_start AT TIME ZONE 'UTC' AS DATE) = day - 1
WHERE coin IS NOT NULL GROUP BY coin, day
"""

DAILY_SUMMARY_LOAD_SQL = ("SELECT * FROM daily_summaries UNION ALL " + _ROLLUP_DAY_SQL)

DAILY_SUMMARY_UPSERT_SQL = ("SELECT * FROM daily_summaries WHERE summary_date <> DATE '2025-06-14' "
                            "UNION ALL " + _ROLLUP_DAY_SQL)

DAILY_SUMMARY_BACKFILL_SQL = """
SELECT coin, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS summary_date,
       avg(avg_price) AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
       avg(volatility) AS avg_volatility, count(*) AS number_of_windows
FROM metrics_log WHERE coin IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
"""

SUMMARY_DUPLICATE_DAYS_SQL = """
SELECT coin, summary_date, count(*) AS copies,
       count(DISTINCT (coin, summary_date, avg_price, min_price, max_price, avg_volatility,
                       number_of_windows)) AS distinct_versions,
       count(DISTINCT (coin, summary_date, avg_price, min_price, max_price, avg_volatility,
                       number_of_windows)) = 1 AS agree
FROM daily_summaries GROUP BY coin, summary_date HAVING count(*) > 1
"""

DAILY_SUMMARY_COMPARE_SQL = f"""
WITH fresh AS ({DAILY_SUMMARY_BACKFILL_SQL}),
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, summary_date
             ORDER BY number_of_windows DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM daily_summaries WHERE coin IS NOT NULL AND summary_date IS NOT NULL) WHERE rn = 1),
j AS (SELECT coalesce(s.coin, f.coin) AS coin, coalesce(s.summary_date, f.summary_date) AS summary_date,
             s.coin IS NOT NULL AS in_s, f.coin IS NOT NULL AS in_f,
             s.avg_price AS sa, f.avg_price AS fa, s.min_price AS smin, f.min_price AS fmin,
             s.max_price AS smax, f.max_price AS fmax, s.avg_volatility AS sv, f.avg_volatility AS fv,
             s.number_of_windows AS sn, f.number_of_windows AS fn
      FROM stored s FULL OUTER JOIN fresh f ON s.coin = f.coin AND s.summary_date = f.summary_date)
SELECT coin, summary_date,
  CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_f THEN 'extra'
       WHEN (sa IS NULL AND fa IS NULL OR abs(sa - fa) <= 1e-9 * greatest(abs(sa), abs(fa)))
        AND (smin IS NULL AND fmin IS NULL OR abs(smin - fmin) <= 1e-9 * greatest(abs(smin), abs(fmin)))
        AND (smax IS NULL AND fmax IS NULL OR abs(smax - fmax) <= 1e-9 * greatest(abs(smax), abs(fmax)))
        AND (sv IS NULL AND fv IS NULL OR abs(sv - fv) <= 1e-9 * greatest(abs(sv), abs(fv)))
        AND (sn IS NULL AND fn IS NULL OR sn = fn)
       THEN 'same' ELSE 'differs' END AS status,
  sn AS stored_windows, fn AS fresh_windows
FROM j
"""
