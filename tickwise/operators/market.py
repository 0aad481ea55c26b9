"""The market across coins: an overview at one moment, and which coins move together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.daily import utc_date
from tickwise.operators.numbering import in_ranges, place_in_group


def _recency():
    """Order of ticks by event time, later arrivals winning ties."""
    return F.struct("ts", "broker_ts", "partition", "offset")


def overview(ticks: DataFrame, as_of: dt.datetime, work: str, span: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per coin with a tick in the last ``span`` before ``as_of``: price, change, extremes and market-cap rank.

    ``ticks`` are distinct and hold a tick's decoded fields and its position. One
    aggregate finds both the latest tick and the price before the span, so no join
    looks prices up. Ranks come from counts per range of market caps, written to ``work``.
    """
    begin = F.lit(as_of - span)
    recent = F.col("ts") > begin
    rows = (ticks.where(F.col("coin").isNotNull() & F.col("price_usd").isNotNull() & (F.col("ts") <= F.lit(as_of)))
            .groupBy("coin").agg(
                F.max_by(F.struct("ts", "price_usd", "market_cap", "volume", "change_24h"), _recency()).alias("last"),
                F.count_if(recent).alias("ticks"), F.max(F.when(recent, F.col("price_usd"))).alias("high"),
                F.min(F.when(recent, F.col("price_usd"))).alias("low"),
                F.max_by("price_usd", F.when(~recent, _recency())).alias("price_before"))
            .where("ticks > 0"))
    change = F.when(F.col("price_before") != 0, 100 * (F.col("last.price_usd") - F.col("price_before")) / F.col("price_before"))
    ranked = place_in_group(in_ranges(rows, [F.desc("last.market_cap")], work), [], [F.desc("last.market_cap")], "cap_rank", ties=True)
    return ranked.select(
        "coin", F.col("last.ts").alias("last_ts"), F.col("last.price_usd").alias("price"), "last.market_cap", "last.volume",
        F.col("last.change_24h").alias("reported_change"), "ticks", "high", "low", "price_before", change.alias("change"),
        F.when(F.col("last.market_cap").isNotNull(), F.col("cap_rank")).alias("cap_rank"))


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Per coin and UTC date the change of its closing price from the calendar day before, where both days have one."""
    closes = (ticks.where(F.col("coin").isNotNull() & F.col("ts").isNotNull() & F.col("price_usd").isNotNull())
              .groupBy("coin", utc_date("ts").alias("day")).agg(F.max_by("price_usd", _recency()).alias("close")))
    by_day = Window.partitionBy("coin").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("close").over(by_day))
    return (closes.withColumn("before", before).where("before != 0")
            .select("coin", "day", ((F.col("close") - F.col("before")) / F.col("before")).alias("change")))


def return_correlations(returns: DataFrame, min_days: int = 3, blocks: int = 8) -> DataFrame:
    """Per pair of coins with ``min_days`` common dates or more: their number and the correlation of the returns.

    Coins are dealt to blocks, and each pair of blocks meets on its own, so one
    date's pairs are spread over many tasks. What a task knows of a pair is
    merged before it is sent on.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("coin"), F.lit(blocks)).cast("int")
    a = returns.select("day", F.col("coin").alias("coin_a"), F.col("change").alias("x"), own.alias("i"), every.alias("j"))
    b = returns.select("day", F.col("coin").alias("coin_b"), F.col("change").alias("y"), own.alias("j"), every.alias("i"))
    pairs = a.join(b, ["day", "i", "j"]).where("coin_a < coin_b").groupBy("coin_a", "coin_b").agg(
        # Not corr(): it fails where a coin's returns are all equal.
        F.count("*").alias("days"), F.try_divide(F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x")), F.stddev_pop("y")).alias("r"), (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return pairs.where(F.col("days") >= min_days).select(
        "coin_a", "coin_b", "days", F.when(F.col("x_varies") & F.col("y_varies"), bounded).alias("correlation"))
