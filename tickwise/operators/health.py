"""Health checks of the stored tables, as queryable check rows.

Each check yields ``(check, status, observed)`` rows with status ``pass``,
``fail`` or ``skipped``; :func:`raise_on_failure` turns a failed report into
an error for schedulers. Freshness and growth are counted in one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import CHECK
from tickwise.sources.tables import table_exists_anywhere


class HealthCheckFailed(RuntimeError):
    """At least one check failed; ``report`` holds the check rows."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__("health checks failed: " + ", ".join(failed))
        self.report = report
        self.failed = failed


def _status(observed: Column) -> Column:
    return F.when(observed > 0, F.lit("pass")).otherwise(F.lit("fail"))


def freshness_count(inserted_at: Column, as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    """Rows inserted at or after ``as_of - lookback`` (no upper bound)."""
    return F.count_if(inserted_at >= F.lit(as_of - lookback))


def growth_count(inserted_at: Column, as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    """Rows at ``as_of`` minus rows at ``as_of - lookback``: inserts in (as_of - lookback, as_of]."""
    return (F.count_if(inserted_at <= F.lit(as_of))
            - F.count_if(inserted_at <= F.lit(as_of - lookback)))


def activity_counts(table: DataFrame, as_of: dt.datetime, fresh_lookback: dt.timedelta,
                    growth_lookback: dt.timedelta) -> DataFrame:
    """One row: the freshness and growth counts, from a single scan of insert times."""
    ins = F.col("inserted_at")
    return table.select("inserted_at").agg(
        freshness_count(ins, as_of, fresh_lookback).cast("long").alias("fresh"),
        growth_count(ins, as_of, growth_lookback).cast("long").alias("growth"))


def check_row(name: str, observed: Column, status: Column | None = None) -> list[Column]:
    """Columns of one check row; the status defaults to pass when observed is above 0."""
    return [F.lit(name).alias("check"),
            (status if status is not None else _status(observed)).alias("status"),
            observed.cast("long").alias("observed")]


def existence_report(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows ``<check>`` -> table found in the catalog (1) or not (0)."""
    rows = [(check, "pass" if table_exists_anywhere(spark, table) else "fail",
             1 if table_exists_anywhere(spark, table) else 0)
            for check, table in names.items()]
    return spark.createDataFrame(rows, CHECK)


def gated_report(spark: SparkSession, summary_table: str, metrics_table: str,
                 metrics: DataFrame | None, as_of: dt.datetime,
                 fresh_lookback: dt.timedelta, growth_lookback: dt.timedelta) -> DataFrame:
    """The four checks with gating.

    Existence of both tables comes first; if either is missing, freshness and
    growth are skipped. If freshness fails, growth is skipped. Skipped checks
    have NULL observed.
    """
    exists = existence_report(spark, {"summary_table_exists": summary_table,
                                      "metrics_table_exists": metrics_table})
    both_exist = metrics is not None and all(
        r.status == "pass" for r in exists.collect())
    if not both_exist:
        skipped = spark.createDataFrame(
            [("metrics_freshness", "skipped", None), ("metrics_row_growth", "skipped", None)], CHECK)
        return exists.unionByName(skipped)
    counts = activity_counts(metrics, as_of, fresh_lookback, growth_lookback)
    fresh_ok = F.col("fresh") > 0
    fresh = counts.select(*check_row("metrics_freshness", F.col("fresh")))
    growth = counts.select(
        F.lit("metrics_row_growth").alias("check"),
        F.when(fresh_ok, _status(F.col("growth"))).otherwise(F.lit("skipped")).alias("status"),
        F.when(fresh_ok, F.col("growth")).cast("long").alias("observed"))
    return exists.unionByName(fresh).unionByName(growth)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise :class:`HealthCheckFailed` when any check row has status fail."""
    failed = [r.check for r in report.where(F.col("status") == "fail").select("check").collect()]
    if failed:
        raise HealthCheckFailed(report, failed)
    return report


def check_history(spark: SparkSession, table: DataFrame, first: dt.datetime, last: dt.datetime,
                  step: dt.timedelta, fresh_lookback: dt.timedelta,
                  growth_lookback: dt.timedelta) -> DataFrame:
    """Replay freshness and growth at every check time from ``first`` to ``last``.

    No cross join: each row is routed to the check times whose look-back
    windows contain its insert time (at most a few per row, computed with
    arithmetic), then counted per check time with a partial aggregate. The
    check-time grid (a fixed, small number of rows) supplies empty slots.
    Requires the look-backs to be no longer than the step.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    first_us = int(first.timestamp() * 1_000_000)
    n_slots = int((last - first) / step) + 1
    fresh_us = int(fresh_lookback.total_seconds() * 1_000_000)
    growth_us = int(growth_lookback.total_seconds() * 1_000_000)
    if fresh_us > step_us or growth_us > step_us:
        raise ValueError("look-backs longer than the check step are not supported")

    t = F.unix_micros(F.col("inserted_at"))
    # Smallest slot index k with first + k*step >= t.
    k0 = F.ceil((t - F.lit(first_us)) / F.lit(step_us)).cast("long")

    def slot_time(k: Column) -> Column:
        return F.lit(first_us) + k * F.lit(step_us)

    # Freshness: as_of - lookback <= t <= as_of; with lookback <= step the
    # candidates are slot k0 and, when t sits exactly on the look-back edge, k0 + 1.
    fresh_slots = F.filter(
        F.array(k0, k0 + 1),
        lambda k: (slot_time(k) >= t) & (slot_time(k) - F.lit(fresh_us) <= t))
    rows = table.where(F.col("inserted_at").isNotNull()).select(
        F.explode(fresh_slots).alias("slot"),
        ((slot_time(k0) - t) < F.lit(growth_us)).alias("grows"), k0.alias("k0"))
    rows = rows.where((F.col("slot") >= 0) & (F.col("slot") < n_slots))
    counts = rows.groupBy("slot").agg(
        F.count(F.lit(1)).alias("fresh_rows"),
        F.count_if(F.col("grows") & (F.col("slot") == F.col("k0"))).alias("growth_rows"))
    grid = spark.range(n_slots).withColumnRenamed("id", "slot")
    joined = grid.join(counts, "slot", "left")
    fresh_rows = F.coalesce(F.col("fresh_rows"), F.lit(0)).cast("long")
    growth_rows = F.coalesce(F.col("growth_rows"), F.lit(0)).cast("long")
    fresh_ok = fresh_rows > 0
    return joined.select(
        F.timestamp_micros(F.lit(first_us) + F.col("slot") * F.lit(step_us)).alias("as_of"),
        fresh_rows.alias("fresh_rows"),
        _status(fresh_rows).alias("fresh_status"),
        F.when(fresh_ok, growth_rows).alias("growth_rows"),
        F.when(fresh_ok, _status(growth_rows)).otherwise(F.lit("skipped")).alias("growth_status"))
