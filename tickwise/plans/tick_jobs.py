"""Batch jobs over the tick topic: decoding and window metrics.

Each job takes the session and a data folder and returns a lazy DataFrame;
nothing is collected. Ticks are decoded per row, filtered, narrowed to the
columns the job needs and only then deduplicated by (partition, offset), so
the dedup shuffle carries as few bytes as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from tickwise.operators import reports
from tickwise.operators.metrics_wire import decode_window_metrics, encode_window_metrics
from tickwise.operators.rolling import rolling_metrics as rolling_over
from tickwise.operators.rolling import rolling_metrics_by_ranges
from tickwise.operators.ticks import (decode_tick_messages, decode_ticks, decode_ticks_with_key,
                                      encode_ticks, payload_digest, quarantine, retry_groups)
from tickwise.operators.windows import window_metrics
from tickwise.plans import defaults
from tickwise.plans.layout import BUSY_PRICE_TOPIC, metrics_table, metrics_topic, price_topic, table_path
from tickwise.schemas import TICK_FIELDS
from tickwise.session import new_work_dir
from tickwise.sources.topics import (as_messages, read_topic, read_topic_folder, unique_records,
                                     write_topic_folder)


def unique_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tick-topic record, copies dropped on the raw bytes.

    Used where decoded doubles must come out bit for bit: grouping on decoded
    doubles would fold -0.0 into 0.0.
    """
    return unique_records(price_topic(spark, folder).select("partition", "offset", "timestamp",
                                                            "value"))


def tick_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick-topic record decoded into typed tick fields and event time."""
    return decode_ticks(unique_raw_records(spark, folder))


def timed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Unique ticks with an event time: coin, price_usd, ts (plus position)."""
    ticks = (decode_ticks(price_topic(spark, folder))
             .where(F.col("ts").isNotNull())
             .select("partition", "offset", "coin", "price_usd", "ts"))
    return unique_records(ticks)


def window_metrics_for(spark: SparkSession, folder: str, size: str) -> DataFrame:
    """Per coin and tumbling window of ``size``: the window price measures."""
    return window_metrics(timed_ticks(spark, folder), size)


def window_metrics_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and 1-minute window of event time: mean, min, max, sample deviation."""
    return window_metrics_for(spark, folder, "1 minute")


def window_metrics_10m(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and 10-minute window of event time (the debug console's size)."""
    return window_metrics_for(spark, folder, "10 minutes")


def window_metrics_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and 1-hour window of event time."""
    return window_metrics_for(spark, folder, "1 hour")


def window_metrics_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and UTC day of event time: tick-level daily price statistics."""
    return window_metrics_for(spark, folder, "1 day")


def priced_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks with a price, in the shape the rolling operator reads (copies kept;
    the rolling operator drops them in its own shuffle)."""
    return with_price(decode_ticks(price_topic(spark, folder)))


def with_price(ticks: DataFrame) -> DataFrame:
    """Decoded ticks that carry a price, narrowed to what the rolling operators read."""
    return ticks.where(F.col("price_usd").isNotNull()).select(
        "partition", "offset", "broker_ts", "coin", F.col("price_usd").alias("price"))


def rolling_metrics_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling metrics of the busy tick topic, where one coin has most of the ticks."""
    ticks = with_price(decode_ticks(read_topic(spark, table_path(folder, BUSY_PRICE_TOPIC))))
    found = rolling_metrics_by_ranges(ticks, new_work_dir(spark, "rolling-ranges"), drop_copies=True)
    return found.select("partition", "offset", "coin", "price", "pct_change", "rolling_avg", "volatility")


def rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick: return, mean of the coin's last five prices, their deviation from three."""
    return rolling_over(priced_ticks(spark, folder), drop_copies=True).select(
        "partition", "offset", "coin", "price", "pct_change", "rolling_avg", "volatility")


def tick_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick: relative change from the coin's previous price in arrival order."""
    return rolling_over(priced_ticks(spark, folder), drop_copies=True).select(
        "partition", "offset", "coin", "price", "pct_change")


def unique_ticks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Unique decoded ticks narrowed to ``columns`` (plus the record position)."""
    cols = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
    return unique_records(decode_ticks(price_topic(spark, folder)).select(*cols))


def tick_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and day: how late ticks reach the topic, to choose a watermark."""
    return reports.lateness_report(unique_ticks(spark, folder, "coin", "ts", "broker_ts"))


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality counts of the tick topic."""
    raw = price_topic(spark, folder)
    decoded = decode_ticks_with_key(raw).withColumn("payload", payload_digest()).drop("key", "value")
    return reports.quality_report(raw, unique_records(decoded))


def coin_minute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and day: minutes of the day that had at least one tick."""
    return reports.minute_coverage(unique_ticks(spark, folder, "coin", "ts"))


def coin_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of more than 15 minutes between a coin's consecutive ticks."""
    ticks = decode_ticks(price_topic(spark, folder)).select("coin", "ts")
    return reports.feed_gaps(ticks)


def coin_freshness(spark: SparkSession, folder: str,
                   as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Per coin: last tick time and whether the feed is stale at ``as_of``."""
    return reports.coin_freshness(unique_ticks(spark, folder, "coin", "ts"), as_of,
                                  defaults.STALE_AFTER)


def coin_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price board: each coin's most recent priced tick by event time."""
    return reports.latest_prices(
        unique_ticks(spark, folder, "coin", "ts", "price_usd", "broker_ts"))


def coin_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Coin texts that differ from their trimmed lower-case form."""
    return reports.spelling_variants(unique_ticks(spark, folder, "coin"),
                                     metrics_table(spark, folder).select("coin"))


def approx_daily_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and day: approximate median and 95th percentile of tick prices."""
    return reports.daily_price_quantiles(unique_ticks(spark, folder, "coin", "ts", "price_usd"))


def approx_distinct_coins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: ticks and approximately how many distinct coins ticked."""
    return reports.distinct_coins_per_day(unique_ticks(spark, folder, "coin", "ts"))


def topic_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of both landed topics: offsets, holes and time range."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = price_topic(spark, folder).select(*cols).unionByName(
        metrics_topic(spark, folder).select(*cols))
    return reports.offset_summary(both)


def tick_retry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per distinct payload, with its first record and how many carried it."""
    return retry_groups(price_topic(spark, folder))


def quarantine_to_table(records: DataFrame, table_path: str) -> None:
    """Write unusable tick records, each with its reason, to the quarantine table."""
    (unique_records(quarantine(records)).write.mode("append").partitionBy("reason")
     .parquet(table_path))


def tick_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tick records the metric jobs cannot use, written to a quarantine table."""
    path = new_work_dir(spark, "tick-quarantine") + "/quarantine"
    quarantine_to_table(price_topic(spark, folder), path)
    return spark.read.parquet(path).select("partition", "offset", "reason", "raw")


def tick_publish_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every decoded tick as a JSON message on a topic folder, then read the
    topic back from its earliest offset and decode it again."""
    topic_path = new_work_dir(spark, "tick-replay") + "/crypto_prices"
    ticks = decode_ticks(unique_raw_records(spark, folder)).select(*TICK_FIELDS)
    messages = as_messages(encode_ticks(ticks), "crypto_prices", None, "value")
    write_topic_folder(messages, topic_path, batch_id=0)
    return decode_tick_messages(read_topic_folder(spark, topic_path))


def metrics_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute window metrics wrapped as keyed JSON messages and decoded back."""
    topic_path = new_work_dir(spark, "metrics-envelope") + "/crypto_metrics"
    envelope = encode_window_metrics(window_metrics_1m(spark, folder))
    write_topic_folder(as_messages(envelope, "crypto_metrics", "key_text", "value_text"),
                       topic_path, batch_id=0)
    return decode_window_metrics(read_topic_folder(spark, topic_path), keep=())


# Reference SQL (DuckDB) for the decoded, deduplicated tick set: the rules of
# tick_parse written independently of the Spark code, used by the tests.
TICKS_SQL = r"""
rec AS (SELECT DISTINCT "partition", "offset", "timestamp" AS broker_ts, key, value
        FROM price_messages),
txt AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM rec),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM txt),
obj AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM valid),
raw_ticks AS (
  SELECT "partition", "offset", broker_ts, key, value, ok,
    CASE WHEN ok AND json_type(j, '$.coin') = 'VARCHAR'
         THEN json_extract_string(j, '$.coin') END AS coin,
    CASE WHEN ok AND json_type(j, '$.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.price_usd')::DOUBLE END AS price_usd,
    CASE WHEN ok AND json_type(j, '$.market_cap') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.market_cap')::VARCHAR AS BIGINT) END AS market_cap,
    CASE WHEN ok AND json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.volume')::VARCHAR AS BIGINT) END AS volume,
    CASE WHEN ok AND json_type(j, '$.change_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.change_24h')::DOUBLE END AS change_24h,
    CASE WHEN ok AND json_type(j, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(j, '$.timestamp') END AS "timestamp"
  FROM obj),
ticks AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp",
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
         THEN TRY_CAST(replace(regexp_replace("timestamp", 'Z$', ''), 'T', ' ') AS TIMESTAMP)
              AT TIME ZONE 'UTC' END AS ts
  FROM raw_ticks)
"""

TICK_PARSE_SQL = "WITH " + TICKS_SQL + """
SELECT "partition", "offset", broker_ts, coin, price_usd, market_cap, volume, change_24h,
       "timestamp", ts FROM ticks
"""


def window_metrics_sql(size_seconds: int) -> str:
    """Reference SQL for per-coin tumbling-window metrics of ``size_seconds``."""
    us = size_seconds * 1_000_000
    return "WITH " + TICKS_SQL + f"""
, w AS (SELECT coin, price_usd,
          make_timestamp((epoch_us(ts) // {us}) * {us}) AT TIME ZONE 'UTC' AS window_start
        FROM ticks WHERE ts IS NOT NULL)
SELECT coin, window_start, window_start + INTERVAL {size_seconds} SECOND AS window_end,
       avg(price_usd) AS avg_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
       stddev_samp(price_usd) AS volatility
FROM w GROUP BY coin, window_start
"""


WINDOW_METRICS_1M_SQL = window_metrics_sql(60)
WINDOW_METRICS_10M_SQL = window_metrics_sql(600)
WINDOW_METRICS_1H_SQL = window_metrics_sql(3600)
WINDOW_METRICS_1D_SQL = window_metrics_sql(86400)


ROLLING_METRICS_SQL = "WITH " + TICKS_SQL + """
, p AS (SELECT "partition", "offset", broker_ts, coin, price_usd AS price FROM ticks
        WHERE price_usd IS NOT NULL),
r AS (SELECT *,
        lag(price) OVER w AS prev,
        avg(price) OVER f AS rolling_avg,
        count(price) OVER f AS n,
        stddev_samp(price) OVER f AS sd
      FROM p
      WINDOW w AS (PARTITION BY coin ORDER BY broker_ts, "partition", "offset"),
             f AS (PARTITION BY coin ORDER BY broker_ts, "partition", "offset"
                   ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT "partition", "offset", coin, price,
       CASE WHEN prev = 0 THEN NULL ELSE (price - prev) / prev END AS pct_change,
       rolling_avg, CASE WHEN n >= 3 THEN sd END AS volatility
FROM r
"""

ROLLING_METRICS_BUCKETS_SQL = ROLLING_METRICS_SQL.replace("price_messages", "busy_price_messages")

TICK_PCT_CHANGE_SQL = ("SELECT \"partition\", \"offset\", coin, price, pct_change FROM ("
                       + ROLLING_METRICS_SQL + ")")

TICK_LATENESS_REPORT_SQL = "WITH " + TICKS_SQL + """
, l AS (SELECT coin, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS tick_date,
               (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS lateness
        FROM ticks WHERE ts IS NOT NULL)
SELECT coin, tick_date, count(*) AS ticks, count(*) FILTER (WHERE lateness > 120) AS late_2m,
       count(*) FILTER (WHERE lateness < 0) AS ahead, max(lateness) AS max_lateness_s
FROM l GROUP BY coin, tick_date
"""

TICK_QUALITY_REPORT_SQL = "WITH " + TICKS_SQL + """
, r AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS rows
        FROM price_messages GROUP BY 1),
s AS (SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS records,
        count(*) FILTER (WHERE NOT ok) AS not_json, count(*) FILTER (WHERE coin IS NULL) AS no_coin,
        count(*) FILTER (WHERE price_usd IS NULL) AS no_price,
        count(*) FILTER (WHERE price_usd = 0) AS zero_price,
        count(*) FILTER (WHERE "timestamp" IS NULL) AS no_time,
        count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ts IS NULL) AS bad_time,
        count(*) FILTER (WHERE coin <> lower(regexp_replace(coin, '^\\s+|\\s+$', '', 'g'))) AS odd_coin
      FROM ticks GROUP BY 1),
rt AS (SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS retries
       FROM (SELECT broker_ts, row_number() OVER (PARTITION BY key, value
                 ORDER BY broker_ts, "partition", "offset") AS rn
             FROM ticks WHERE value IS NOT NULL) WHERE rn > 1 GROUP BY 1)
SELECT r.broker_date, r.rows, coalesce(records, 0) AS records, coalesce(not_json, 0) AS not_json,
       coalesce(no_coin, 0) AS no_coin, coalesce(no_price, 0) AS no_price,
       coalesce(zero_price, 0) AS zero_price, coalesce(no_time, 0) AS no_time,
       coalesce(bad_time, 0) AS bad_time, coalesce(odd_coin, 0) AS odd_coin,
       coalesce(retries, 0) AS retries
FROM r LEFT JOIN s USING (broker_date) LEFT JOIN rt USING (broker_date)
"""

COIN_MINUTE_COVERAGE_SQL = "WITH " + TICKS_SQL + """
SELECT coin, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS tick_date, count(*) AS ticks,
       count(DISTINCT epoch_us(ts) // 60000000) AS minutes_with_ticks,
       count(DISTINCT epoch_us(ts) // 60000000) / 1440.0 AS coverage
FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

COIN_FEED_GAPS_SQL = "WITH " + TICKS_SQL + """
, d AS (SELECT DISTINCT coin, ts FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT coin, lag(ts) OVER (PARTITION BY coin ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT coin, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 900000000
"""

COIN_FRESHNESS_SQL = "WITH " + TICKS_SQL + """
SELECT coin, count(*) AS ticks, max(ts) AS last_ts,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(ts))) / 1e6 AS age_s,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(ts))) / 1e6 > 900 AS stale
FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL GROUP BY coin
"""

COIN_LATEST_PRICE_SQL = "WITH " + TICKS_SQL + """
SELECT coin, ts, price_usd, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY coin ORDER BY ts DESC, broker_ts DESC,
                               "partition" DESC, "offset" DESC) AS rn
  FROM ticks WHERE coin IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL) WHERE rn = 1
"""

COIN_SPELLING_VARIANTS_SQL = "WITH " + TICKS_SQL + """
, t AS (SELECT coin, count(*) AS n FROM ticks WHERE coin IS NOT NULL GROUP BY coin),
m AS (SELECT coin, count(*) AS n FROM metrics_log WHERE coin IS NOT NULL GROUP BY coin),
a AS (SELECT coalesce(t.coin, m.coin) AS coin, coalesce(t.n, 0) AS tick_rows,
             coalesce(m.n, 0) AS metric_rows FROM t FULL OUTER JOIN m ON t.coin = m.coin),
v AS (SELECT *, lower(regexp_replace(coin, '^\\s+|\\s+$', '', 'g')) AS canonical FROM a)
SELECT coin, canonical, tick_rows, metric_rows,
       canonical IN (SELECT coin FROM a) AS canonical_known
FROM v WHERE canonical <> coin
"""

TOPIC_OFFSET_SUMMARY_SQL = """
WITH b AS (SELECT topic, "partition", "offset", "timestamp" FROM price_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM metric_messages)
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM b GROUP BY topic, "partition"
"""

TICK_RETRY_DEDUP_SQL = "WITH " + TICKS_SQL + """
SELECT "partition", "offset", broker_ts, copies, coin, price_usd, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY broker_ts, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY key, value) AS copies
  FROM ticks WHERE value IS NOT NULL) WHERE rn = 1
"""

TICK_QUARANTINE_SQL = "WITH " + TICKS_SQL + """
SELECT "partition", "offset", reason, raw FROM (
  SELECT "partition", "offset",
    CASE WHEN NOT ok THEN 'not_json' WHEN "timestamp" IS NULL THEN 'no_time'
         WHEN ts IS NULL THEN 'bad_time' WHEN coin IS NULL THEN 'no_coin'
         WHEN price_usd IS NULL THEN 'no_price' END AS reason,
    CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
  FROM ticks) WHERE reason IS NOT NULL
"""

TICK_PUBLISH_REPLAY_SQL = "WITH " + TICKS_SQL + """
SELECT coin, price_usd, market_cap, volume, change_24h, "timestamp" FROM ticks
"""

METRICS_ENVELOPE_SQL = ("SELECT coin AS key, * FROM (" + WINDOW_METRICS_1M_SQL + ")")

STREAM_TICK_DEDUP_SQL = "WITH " + TICKS_SQL + """
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key, any_value(coin) AS coin,
       any_value(price_usd) AS price_usd, any_value(ts) AS ts
FROM ticks WHERE value IS NOT NULL GROUP BY key, value
"""

TICK_TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp",
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date
FROM price_messages
"""
