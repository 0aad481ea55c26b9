"""Health-check jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import health
from tickwise.plans import defaults
from tickwise.plans.layout import METRICS_TABLE, SUMMARY_TABLE, metrics_table, table_path
from tickwise.sources.tables import register_view

METRICS_TABLE_NAME = METRICS_TABLE
SUMMARY_TABLE_NAME = SUMMARY_TABLE


def register_tables(spark: SparkSession, folder: str) -> None:
    """Expose the stored tables that a data folder has in the catalog under their names."""
    for name in (METRICS_TABLE_NAME, SUMMARY_TABLE_NAME):
        spark.catalog.dropTempView(name)
        try:
            register_view(spark, name, table_path(folder, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise


def health_tables_exist(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables are registered in the catalog (any database)."""
    register_tables(spark, folder)
    return health.existence_report(spark, {"summary_table_exists": SUMMARY_TABLE_NAME,
                                           "metrics_table_exists": METRICS_TABLE_NAME})


def health_freshness(spark: SparkSession, folder: str,
                     as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """The metrics table received rows in the 15 minutes before ``as_of``."""
    counts = health.activity_counts(metrics_table(spark, folder), as_of,
                                    defaults.FRESHNESS_LOOKBACK, defaults.GROWTH_LOOKBACK)
    return counts.select(*health.check_row("metrics_freshness", F.col("fresh")))


def health_row_growth(spark: SparkSession, folder: str,
                      as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """The metrics table grew in the 30 seconds before ``as_of``."""
    counts = health.activity_counts(metrics_table(spark, folder), as_of,
                                    defaults.FRESHNESS_LOOKBACK, defaults.GROWTH_LOOKBACK)
    return counts.select(*health.check_row("metrics_row_growth", F.col("growth")))


def run_health_check(spark: SparkSession, metrics: DataFrame | None,
                     as_of: dt.datetime | None = None,
                     summary_name: str = SUMMARY_TABLE_NAME,
                     metrics_name: str = METRICS_TABLE_NAME) -> DataFrame:
    """The scheduled check: existence, then freshness, then growth; raises on failure.

    ``as_of`` defaults to now. The report is checkpointed first so the rows
    raised with are the rows computed, without a second scan.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    report = health.gated_report(spark, summary_name, metrics_name, metrics, as_of,
                                 defaults.FRESHNESS_LOOKBACK, defaults.GROWTH_LOOKBACK)
    return health.raise_on_failure(report.checkpoint())


def health_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled health check of a data folder's tables; the report is returned
    whether it passed or failed (a failure is raised to schedulers by
    :func:`run_health_check`)."""
    register_tables(spark, folder)
    metrics = metrics_table(spark, folder) if spark.catalog.tableExists(METRICS_TABLE_NAME) else None
    try:
        return run_health_check(spark, metrics, defaults.AS_OF)
    except health.HealthCheckFailed as failure:
        return failure.report


def health_history(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness and growth replayed every 15 minutes over the stored month."""
    return health.check_history(spark, metrics_table(spark, folder), defaults.HISTORY_FIRST,
                                defaults.HISTORY_LAST, defaults.HISTORY_STEP,
                                defaults.FRESHNESS_LOOKBACK, defaults.GROWTH_LOOKBACK)


# Reference SQL (DuckDB).
HEALTH_FRESHNESS_SQL = """
SELECT 'metrics_freshness' AS "check",
       CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status, count(*) AS observed
FROM metrics_log WHERE inserted_at >= TIMESTAMPTZ '2025-06-30 23:45:00+00'
"""

HEALTH_ROW_GROWTH_SQL = """
SELECT 'metrics_row_growth' AS "check",
       CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status, count(*) AS observed
FROM metrics_log WHERE inserted_at > TIMESTAMPTZ '2025-06-30 23:59:30+00'
                   AND inserted_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

HEALTH_TABLES_EXIST_SQL = """
SELECT * FROM (VALUES ('summary_table_exists', 'pass', 1::BIGINT),
                      ('metrics_table_exists', 'pass', 1::BIGINT)) t("check", status, observed)
"""

HEALTH_CHECK_JOB_SQL = f"""
WITH f AS ({HEALTH_FRESHNESS_SQL}), g AS ({HEALTH_ROW_GROWTH_SQL})
SELECT * FROM (VALUES ('summary_table_exists', 'pass', 1::BIGINT),
                      ('metrics_table_exists', 'pass', 1::BIGINT)) t("check", status, observed)
UNION ALL SELECT * FROM f
UNION ALL SELECT g."check", CASE WHEN f.observed > 0 THEN g.status ELSE 'skipped' END,
                 CASE WHEN f.observed > 0 THEN g.observed END FROM g, f
"""

HEALTH_HISTORY_SQL = """
WITH slots AS (
  SELECT TIMESTAMPTZ '2025-06-01 00:15:00+00' + i * INTERVAL 15 MINUTE AS as_of
  FROM range(2880) r(i)),
c AS (
  SELECT s.as_of,
    (SELECT count(*) FROM metrics_log m WHERE m.inserted_at >= s.as_of - INTERVAL 15 MINUTE
                                          AND m.inserted_at <= s.as_of) AS fresh_rows,
    (SELECT count(*) FROM metrics_log m WHERE m.inserted_at > s.as_of - INTERVAL 30 SECOND
                                          AND m.inserted_at <= s.as_of) AS g
  FROM slots s)
SELECT as_of, fresh_rows, CASE WHEN fresh_rows > 0 THEN 'pass' ELSE 'fail' END AS fresh_status,
       CASE WHEN fresh_rows > 0 THEN g END AS growth_rows,
       CASE WHEN fresh_rows = 0 THEN 'skipped' WHEN g > 0 THEN 'pass' ELSE 'fail' END AS growth_status
FROM c
"""
