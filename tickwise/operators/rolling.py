"""Rolling metrics over each coin's last ticks in arrival order.

Per tick: ``pct_change`` against the coin's previous price, ``rolling_avg``
of the last ``n`` prices and their sample deviation once ``min_obs`` exist.

A plain ``Window.partitionBy('coin')`` would put every tick of a coin into
one task; a coin holding most of the topic would then sort most of the data
alone. Instead the window runs per coin and bucket, a stretch of arrival
order: either an hour, which costs no extra pass, or a range of about equal
row count (:func:`rolling_metrics_by_ranges`), which also splits a coin whose
ticks crowd into a few hours. Only the first ``n - 1`` rows of each bucket need
rows from earlier buckets; those are recomputed exactly from a small "edge" set
holding the first and last ``n - 1`` rows of every bucket, whose size depends
on the number of buckets, not on the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.numbering import in_ranges
from tickwise.session import stored

ORDER = ["broker_ts", "partition", "offset"]
MEASURES = ["pct_change", "rolling_avg", "volatility"]


def _measures(w: Window, n: int, min_obs: int, price: Column) -> dict[str, Column]:
    frame = w.rowsBetween(-(n - 1), 0)
    previous = F.lag(price, 1).over(w)
    return {
        "pct_change": F.when(previous == 0, F.lit(None).cast("double"))
                       .otherwise((price - previous) / previous),
        "rolling_avg": F.avg(price).over(frame),
        "volatility": F.when(F.count(price).over(frame) >= min_obs,
                             F.stddev_samp(price).over(frame)),
    }


def rolling_metrics(ticks: DataFrame, n: int = 5, min_obs: int = 3,
                    bucket_seconds: int = 3600, drop_copies: bool = False) -> DataFrame:
    """Rolling metrics per tick.

    ``ticks`` needs ``coin, price, broker_ts, partition, offset`` with no NULL
    price. Output adds ``pct_change, rolling_avg, volatility``.
    ``bucket_seconds`` sets how finely a coin's ticks are split across tasks;
    results do not depend on it. With ``drop_copies``, identical copies of a
    record are removed inside the same shuffle that groups the buckets (the
    copies land in the same task), so deduplication costs no extra exchange.
    """
    bucket_us = bucket_seconds * 1_000_000
    bucketed = ticks.withColumn("bucket", F.floor(F.unix_micros("broker_ts") / F.lit(bucket_us)))
    return _over_buckets(bucketed, n, min_obs, drop_copies).select(*ticks.columns, *MEASURES)


def rolling_metrics_by_ranges(ticks: DataFrame, work: str, n: int = 5, min_obs: int = 3, drop_copies: bool = False,
                              ranges: int | None = None) -> DataFrame:
    """As :func:`rolling_metrics`, with buckets of about equal row count however ticks are spread over coins and time.

    The ticks are written to ``work`` once as they come and once in ranges, so
    that finding the ranges' bounds does not decode them again.
    """
    rows = stored(ticks.select("coin", "broker_ts", "partition", "offset", "price"), f"{work}/ticks")
    ranged = in_ranges(rows, ["coin", *ORDER], f"{work}/ranges", ranges).withColumnRenamed("part", "bucket")
    return _over_buckets(ranged, n, min_obs, drop_copies).select(*rows.columns, *MEASURES)


def revised_metrics(ticks: DataFrame, n: int = 5, min_obs: int = 3, bucket_seconds: int = 3600) -> DataFrame:
    """Rolling metrics of those ticks whose last ``n`` prices hold a new one (``is_new``), the tick itself included."""
    bucketed = ticks.withColumn("bucket", F.floor(F.unix_micros("broker_ts") / F.lit(bucket_seconds * 1_000_000)))
    return _over_buckets(bucketed, n, min_obs, False, F.col("is_new")).where("touched").select(*ticks.columns, *MEASURES)


def _over_buckets(t: DataFrame, n: int, min_obs: int, drop_copies: bool, is_new: Column | None = None) -> DataFrame:
    """Rolling measures of ticks with a ``bucket`` that rises with each coin's arrival order."""
    price = F.col("price")

    def measures(w: Window) -> dict[str, Column]:
        touched = {} if is_new is None else {"touched": F.max(is_new).over(w.rowsBetween(-(n - 1), 0))}
        return _measures(w, n, min_obs, price) | touched

    if drop_copies:
        t = t.repartition("coin", "bucket").distinct()
    within = Window.partitionBy("coin", "bucket").orderBy(*ORDER)
    t = (t.withColumn("idx", F.row_number().over(within))
          .withColumn("is_tail", F.lead(F.lit(1), n - 1).over(within).isNull())
          .withColumns(measures(within)))
    inner = t.where(F.col("idx") >= n)

    across = Window.partitionBy("coin").orderBy(*ORDER)
    edge = (t.where((F.col("idx") < n) | F.col("is_tail"))
             .drop(*MEASURES, "touched")
             .withColumns(measures(across))
             .where(F.col("idx") < n))
    return inner.unionByName(edge)
