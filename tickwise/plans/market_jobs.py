"""Jobs that look across coins: the market at one moment, and coins that move together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles, market
from tickwise.operators.asof import latest_before
from tickwise.operators.ticks import decode_ticks
from tickwise.plans import defaults
from tickwise.plans.layout import BUSY_PRICE_TOPIC, table_path
from tickwise.plans.tick_jobs import TICKS_SQL, unique_ticks
from tickwise.plans.topic_jobs import SNAPSHOT_INGEST_PUBLISH_SQL, snapshot_ticks
from tickwise.session import new_work_dir, stored
from tickwise.sources.topics import read_topic, unique_records


def market_overview_24h(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Dashboard table: each coin's price, 24-hour change, high, low and market-cap rank."""
    ticks = unique_ticks(spark, folder, "coin", "ts", "broker_ts", "price_usd", "market_cap", "volume", "change_24h")
    return market.overview(ticks, as_of, new_work_dir(spark, "market-overview"))


def coin_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the daily returns of every pair of coins with three common days or more."""
    ticks = unique_ticks(spark, folder, "coin", "ts", "broker_ts", "price_usd")
    return market.return_correlations(market.daily_returns(ticks).checkpoint())


def price_chart_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles of every coin for a month's price charts, without gaps."""
    ticks = unique_ticks(spark, folder, "coin", "ts", "broker_ts", "price_usd")
    return candles.hourly_candles(ticks, defaults.CHART_BEGIN, defaults.CHART_END)


def quote_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote the API returned beside the price that the tick topic showed at that moment."""
    priced = F.col("coin").isNotNull() & F.col("price_usd").isNotNull()
    quotes = snapshot_ticks(spark, folder).where(priced).select(
        "response_id", "position", "coin", F.col("fetched_at").alias("at"), F.col("price_usd").alias("quoted_price"))
    ticks = unique_ticks(spark, folder, "coin", "ts", "broker_ts", "price_usd").where(priced & F.col("ts").isNotNull())
    found = latest_before(quotes, ticks.withColumnRenamed("ts", "at"), "coin", "at", ["broker_ts", "partition", "offset"], "tick",
                          new_work_dir(spark, "feed-audit"))
    return found.select(
        "response_id", "position", "coin", F.col("at").alias("fetched_at"), "quoted_price", F.col("tick.at").alias("tick_ts"),
        F.col("tick.price_usd").alias("tick_price"), ((F.unix_micros("at") - F.unix_micros("tick.at")) / 1e6).alias("age_s"),
        F.try_divide(F.col("tick.price_usd") - F.col("quoted_price"), "quoted_price").alias("difference"))


def clean_false_prices(ticks: DataFrame, quarantine_path: str, work: str) -> DataFrame:
    """Write false prices, with the usual one, to a quarantine table; returns the restated minutes they spoiled."""
    marked = stored(candles.mark_false_prices(ticks, f"{work}/prices"), f"{work}/marked")
    marked.where("is_false").drop("is_false").write.mode("append").parquet(quarantine_path)
    return candles.restated_minutes(marked)


def false_price_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of the busy tick topic that false prices spoiled, restated without them."""
    work = new_work_dir(spark, "false-prices")
    decoded = decode_ticks(read_topic(spark, table_path(folder, BUSY_PRICE_TOPIC)))
    usable = F.col("coin").isNotNull() & F.col("ts").isNotNull() & F.col("price_usd").isNotNull()
    ticks = stored(unique_records(decoded.where(usable).select("partition", "offset", "coin", "ts", "price_usd")), f"{work}/ticks")
    return clean_false_prices(ticks, f"{work}/quarantine", work)


# Reference SQL (DuckDB).
PRICE_CHART_CANDLES_SQL = "WITH " + TICKS_SQL + """
, t AS (SELECT coin, ts, price_usd AS p, row_number() OVER (PARTITION BY coin ORDER BY ts, broker_ts, "partition", "offset") AS n
        FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-01 00:00:00+00', TIMESTAMPTZ '2025-06-30 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
g AS (SELECT coin, hour_start FROM h, (SELECT coin, min(ts) AS first FROM t GROUP BY coin) WHERE first < hour_start + INTERVAL 1 HOUR),
c AS (SELECT coin, date_trunc('hour', ts) AS hour_start, arg_min(p, n) AS open, max(p) AS high, min(p) AS low, arg_max(p, n) AS close,
             count(*) AS ticks FROM t GROUP BY 1, 2),
f AS (SELECT g.coin, g.hour_start, c.open, c.high, c.low, c.ticks, l.close AS last
      FROM g LEFT JOIN c USING (coin, hour_start) ASOF LEFT JOIN c l ON l.coin = g.coin AND l.hour_start <= g.hour_start)
SELECT coin, hour_start, coalesce(open, last) AS open, coalesce(high, last) AS high, coalesce(low, last) AS low, last AS close,
       coalesce(ticks, 0) AS ticks FROM f
"""

QUOTE_FEED_AUDIT_SQL = "WITH " + TICKS_SQL + f"""
, r AS (SELECT DISTINCT response_id, fetched_at FROM market_responses),
q AS (SELECT response_id, "position", coin, fetched_at, price_usd AS quoted_price
      FROM ({SNAPSHOT_INGEST_PUBLISH_SQL}) JOIN r USING (response_id) WHERE coin IS NOT NULL AND price_usd IS NOT NULL),
t AS (SELECT coin, ts, arg_max(price_usd, (broker_ts, "partition", "offset")) AS price FROM ticks
      WHERE coin IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL GROUP BY coin, ts)
SELECT response_id, "position", q.coin, fetched_at, quoted_price, t.ts AS tick_ts, t.price AS tick_price,
       (epoch_us(fetched_at) - epoch_us(t.ts)) / 1e6 AS age_s,
       CASE WHEN quoted_price <> 0 THEN (t.price - quoted_price) / quoted_price END AS difference
FROM q ASOF LEFT JOIN t ON q.coin = t.coin AND t.ts <= q.fetched_at
"""

FALSE_PRICE_CLEANUP_SQL = "WITH " + TICKS_SQL.replace("price_messages", "busy_price_messages") + """
, t AS (SELECT coin, ts, price_usd AS p, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ticks
        WHERE coin IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL),
u AS (SELECT coin, day, quantile_disc(p, 0.5) AS usual FROM t WHERE p > 0 GROUP BY 1, 2),
m AS (SELECT t.*, coalesce(p > 10 * usual OR p < usual / 10, false) AS wrong FROM t LEFT JOIN u USING (coin, day))
SELECT coin, date_trunc('minute', ts) AS window_start, count(*) FILTER (WHERE wrong) AS false_ticks, avg(p) AS spoiled_avg,
       avg(p) FILTER (WHERE NOT wrong) AS avg_price, min(p) FILTER (WHERE NOT wrong) AS min_price,
       max(p) FILTER (WHERE NOT wrong) AS max_price, stddev_samp(p) FILTER (WHERE NOT wrong) AS volatility
FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE wrong) > 0
"""

MARKET_OVERVIEW_24H_SQL = "WITH " + TICKS_SQL + """
, t AS (SELECT *, ts > TIMESTAMPTZ '2025-06-30 00:00:00+00' AS recent FROM ticks
        WHERE coin IS NOT NULL AND price_usd IS NOT NULL AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY coin, recent ORDER BY ts DESC, broker_ts DESC, "partition" DESC, "offset" DESC) AS rn FROM t),
s AS (SELECT coin, count(*) AS ticks, max(price_usd) AS high, min(price_usd) AS low FROM t WHERE recent GROUP BY coin),
o AS (SELECT l.coin, l.ts AS last_ts, l.price_usd AS price, l.market_cap, l.volume, l.change_24h AS reported_change,
             s.ticks, s.high, s.low, b.price_usd AS price_before
      FROM r l JOIN s USING (coin) LEFT JOIN r b ON b.coin = l.coin AND NOT b.recent AND b.rn = 1 WHERE l.recent AND l.rn = 1)
SELECT *, CASE WHEN price_before <> 0 THEN 100 * (price - price_before) / price_before END AS change,
       CASE WHEN market_cap IS NOT NULL THEN 1 + (SELECT count(*) FROM o p WHERE p.market_cap > o.market_cap) END AS cap_rank
FROM o
"""

COIN_RETURN_CORRELATION_SQL = "WITH " + TICKS_SQL + """
, c AS (SELECT coin, day, price_usd AS close FROM (
          SELECT coin, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, price_usd, row_number() OVER (
            PARTITION BY coin, CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY ts DESC, broker_ts DESC, "partition" DESC, "offset" DESC) AS rn
          FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL) WHERE rn = 1),
r AS (SELECT a.coin, a.day, (a.close - b.close) / b.close AS x
      FROM c a JOIN c b ON a.coin = b.coin AND b.day = a.day - 1 WHERE b.close <> 0)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS days,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.coin < b.coin GROUP BY 1, 2 HAVING count(*) >= 3
"""
