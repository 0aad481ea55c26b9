"""Daily summaries of stored window metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import clean_double
from tickwise.schemas import DAILY_SUMMARY_FIELDS, WINDOW_METRIC_FIELDS

SUMMARY_MEASURES = ["avg_price", "min_price", "max_price", "avg_volatility", "number_of_windows"]


class EmptyExtract(RuntimeError):
    """The day to summarise has no stored window metrics."""


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal of UTC midnight starting ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def previous_day(metrics: DataFrame, run_date: dt.date) -> DataFrame:
    """Window metrics whose window_start falls on the day before ``run_date`` (UTC, half-open).

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    start = run_date - dt.timedelta(days=1)
    day = ((F.col("window_start") >= utc_midnight(start))
           & (F.col("window_start") < utc_midnight(run_date)))
    if "window_date" in metrics.columns:
        # Tables partitioned by the UTC date of window_start: read one folder.
        day = day & (F.col("window_date") == F.lit(start))
    return metrics.where(day)


def as_stored_at(table: DataFrame, moment: dt.date) -> DataFrame:
    """The rows that the table held at UTC midnight of ``moment``; rows without an insert time are left out."""
    return table.where(F.col("inserted_at") < utc_midnight(moment))


def extract_columns(metrics: DataFrame) -> DataFrame:
    """The seven window-metric columns (no id, no insert time)."""
    return metrics.select(*WINDOW_METRIC_FIELDS)


def daily_rollup(metrics: DataFrame) -> DataFrame:
    """Per coin and UTC date of window_start: the daily summary.

    Means of window means and of known volatilities, extremes of the window
    extremes, and the number of stored rows (every revision counts). NULL
    coins and rows without a window are dropped; NaN counts as missing, so a
    measure with no values is NULL. A partial aggregate: the shuffle carries
    one row per coin-day per task.
    """
    return (metrics.where(F.col("coin").isNotNull() & F.col("window_start").isNotNull())
            .groupBy("coin", utc_date("window_start").alias("summary_date"))
            .agg(F.avg(clean_double("avg_price")).alias("avg_price"),
                 F.min(clean_double("min_price")).alias("min_price"),
                 F.max(clean_double("max_price")).alias("max_price"),
                 F.avg(clean_double("volatility")).alias("avg_volatility"),
                 F.count(F.lit(1)).alias("number_of_windows"))
            .select(*DAILY_SUMMARY_FIELDS))


def require_rows(extract: DataFrame) -> DataFrame:
    """Fail when the extract is empty (the day has nothing to summarise)."""
    if extract.isEmpty():
        raise EmptyExtract("no stored window metrics for the requested day")
    return extract


def duplicate_days(summary: DataFrame) -> DataFrame:
    """Coin-days stored more than once and whether the copies agree."""
    version = F.struct(*[F.col(c) for c in DAILY_SUMMARY_FIELDS])
    return (summary.groupBy("coin", "summary_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("distinct_versions"))
            .where(F.col("copies") > 1)
            .select("coin", "summary_date", "copies", "distinct_versions",
                    (F.col("distinct_versions") == 1).alias("agree")))


def one_row_per_day(summary: DataFrame) -> DataFrame:
    """Of a coin-day stored several times, keep the row with the most windows,
    then the largest avg_price (NULLs lowest)."""
    rank = F.struct(F.col("number_of_windows").isNotNull(), F.col("number_of_windows"),
                    F.col("avg_price").isNotNull(), F.col("avg_price"))
    best = F.max_by(F.struct(*[F.col(c) for c in DAILY_SUMMARY_FIELDS]), rank)
    return (summary.where(F.col("coin").isNotNull() & F.col("summary_date").isNotNull())
            .groupBy("coin", "summary_date").agg(best.alias("row"))
            .select(*[F.col("row").getField(c).alias(c) for c in DAILY_SUMMARY_FIELDS]))


def _close(a: Column, b: Column) -> Column:
    both_null = a.isNull() & b.isNull()
    near = (a == b) | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return both_null | F.coalesce(near, F.lit(False))


def compare_summaries(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Reconcile stored and freshly computed summaries per coin-day.

    status: missing (fresh only), extra (stored only), same (five measures
    equal within relative 1e-9, NULL equal to NULL) or differs.
    """
    s = one_row_per_day(stored).select(
        "coin", "summary_date", *[F.col(c).alias("s_" + c) for c in SUMMARY_MEASURES])
    f = fresh.select("coin", "summary_date", *[F.col(c).alias("f_" + c) for c in SUMMARY_MEASURES],
                     F.lit(True).alias("in_fresh"))
    s = s.withColumn("in_stored", F.lit(True))
    j = s.join(f, ["coin", "summary_date"], "full_outer")
    same = None
    for c in SUMMARY_MEASURES:
        cond = _close(F.col("s_" + c).cast("double"), F.col("f_" + c).cast("double"))
        same = cond if same is None else same & cond
    status = (F.when(F.col("in_stored").isNull(), F.lit("missing"))
              .when(F.col("in_fresh").isNull(), F.lit("extra"))
              .when(same, F.lit("same")).otherwise(F.lit("differs")))
    return j.select("coin", "summary_date", status.alias("status"),
                    F.col("s_number_of_windows").alias("stored_windows"),
                    F.col("f_number_of_windows").alias("fresh_windows"))


def revision_bias(all_revisions: DataFrame, latest_only: DataFrame) -> DataFrame:
    """How counting every revision shifts each coin-day's summary."""
    a = all_revisions.select("coin", "summary_date",
                             F.col("number_of_windows").alias("all_windows"),
                             F.col("avg_price").alias("a_avg"),
                             F.col("avg_volatility").alias("a_vol"))
    latest = latest_only.select("coin", "summary_date",
                                F.col("number_of_windows").alias("latest_windows"),
                                F.col("avg_price").alias("l_avg"),
                                F.col("avg_volatility").alias("l_vol"))
    return (a.join(latest, ["coin", "summary_date"], "left")
            .select("coin", "summary_date", "all_windows", "latest_windows",
                    (F.col("a_avg") - F.col("l_avg")).alias("avg_price_shift"),
                    (F.col("a_vol") - F.col("l_vol")).alias("avg_volatility_shift")))
