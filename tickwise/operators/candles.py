"""Price candles without gaps, and prices with a misplaced decimal point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.daily import utc_date
from tickwise.operators.numbering import in_ranges, place_in_group
from tickwise.operators.windows import window_metrics

HOUR = 3600


def hourly_candles(ticks: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per coin and hour from ``begin`` to ``end``: open, high, low, close and number of ticks.

    Hours without ticks repeat the coin's last price; a coin's candles start with its
    first tick. ``ticks`` are distinct, with coin, ts, price_usd and their position.
    Ticks are first reduced to one row an hour, and all before ``begin`` to one row,
    so filling the gaps handles hours, not ticks.
    """
    first, last = int(begin.timestamp()), int(end.timestamp())
    order = F.struct("ts", "broker_ts", "partition", "offset")
    hour = F.greatest(F.floor(F.unix_micros("ts") / (HOUR * 1_000_000)) * HOUR, F.lit(first - HOUR))
    hours = (ticks.where(F.col("coin").isNotNull() & F.col("price_usd").isNotNull() & (F.col("ts") < F.lit(end)))
             .groupBy("coin", hour.alias("hour"))
             .agg(F.min_by("price_usd", order).alias("open"), F.max("price_usd").alias("high"), F.min("price_usd").alias("low"),
                  F.max_by("price_usd", order).alias("close"), F.count("*").alias("ticks")))
    until = F.coalesce(F.lead("hour").over(Window.partitionBy("coin").orderBy("hour")), F.lit(last))
    filled = hours.withColumn("until", until).withColumn("at", F.explode(F.sequence("hour", F.col("until") - HOUR, F.lit(HOUR).cast("long")))).where(F.col("at") >= first)
    own = F.col("at") == F.col("hour")
    return filled.select("coin", F.timestamp_seconds("at").alias("hour_start"),
                         *(F.when(own, F.col(c)).otherwise(F.col("close")).alias(c) for c in ("open", "high", "low")), "close",
                         F.when(own, F.col("ticks")).otherwise(0).alias("ticks"))


def usual_prices(ticks: DataFrame, work: str) -> DataFrame:
    """Per coin and UTC day the median of its prices above 0 (the lower one of an even number).

    Prices are numbered over ranges of about equal size, so a busy coin's day is not sorted in one task.
    """
    key = ["coin", "day"]
    ranged = in_ranges(ticks.where("price_usd > 0").select(*key, "price_usd"), [*key, "price_usd"], work)
    middle = ranged.groupBy(*key).agg(F.ceil(F.count("*") / 2).alias("middle"))
    placed = place_in_group(ranged, key, ["price_usd"])
    return placed.join(middle, key).where("place = middle").select(*key, F.col("price_usd").alias("usual_price"))


def mark_false_prices(ticks: DataFrame, work: str, factor: float = 10.0) -> DataFrame:
    """Adds ``usual_price`` and ``is_false``: the price is over ``factor`` times the coin's usual one that day, or under its ``factor``-th part."""
    dated = ticks.withColumn("day", utc_date("ts"))
    price, usual = F.col("price_usd"), F.col("usual_price")
    false = (price > factor * usual) | (price < usual / factor)
    return dated.join(usual_prices(dated, work), ["coin", "day"], "left").withColumn("is_false", F.coalesce(false, F.lit(False))).drop("day")


def restated_minutes(marked: DataFrame) -> DataFrame:
    """Metrics of the 1-minute windows that hold false prices, with and without them."""
    minute = F.timestamp_micros(F.floor(F.unix_micros("ts") / 60_000_000) * 60_000_000)
    spoiled = (marked.groupBy("coin", minute.alias("window_start"))
               .agg(F.count_if("is_false").alias("false_ticks"), F.avg("price_usd").alias("spoiled_avg")).where("false_ticks > 0"))
    clean = window_metrics(marked.where("not is_false").select("coin", "ts", "price_usd"), "1 minute").drop("window_end")
    return spoiled.join(clean, ["coin", "window_start"], "left").select(
        "coin", "window_start", "false_ticks", "spoiled_avg", "avg_price", "min_price", "max_price", "volatility")
