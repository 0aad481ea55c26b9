"""Window metrics: mean, min, max and sample deviation of price per coin and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import WINDOW_METRIC_FIELDS


def clean_double(col: Column | str) -> Column:
    """NaN read from storage counts as missing, so averages never turn NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def price_measures(price: Column) -> list[Column]:
    """The four window measures of a price column; NULL prices are skipped.

    ``stddev_samp`` is NULL for one price and 0.0 when all prices are equal.
    """
    return [F.avg(price).alias("avg_price"), F.min(price).alias("min_price"),
            F.max(price).alias("max_price"), F.stddev_samp(price).alias("volatility")]


def window_metrics(ticks: DataFrame, size: str, time_col: str = "ts",
                   price_col: str = "price_usd", keep_window_struct: bool = False) -> DataFrame:
    """Per coin and tumbling event-time window of ``size``: price measures.

    Windows are half-open and aligned to the epoch; a NULL time drops the tick,
    a NULL coin is its own group, and empty windows give no row. Works on a
    stream as well (update or complete output). The aggregate is partial
    before the shuffle, so one busy coin does not overload a task.
    """
    grouped = (ticks.where(F.col(time_col).isNotNull())
               .groupBy(F.col("coin"), F.window(F.col(time_col), size).alias("window"))
               .agg(*price_measures(clean_double(price_col))))
    if keep_window_struct:
        return grouped.select("window", "coin", "avg_price", "min_price", "max_price", "volatility")
    return grouped.select(
        "coin", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_price", "min_price", "max_price", "volatility").select(*WINDOW_METRIC_FIELDS)
