"""Jobs over the metrics topic, landed responses and the metrics table's content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import daily, revisions, snapshots
from tickwise.operators.metrics_wire import (decode_window_metrics, encode_window_metrics, latest_published,
                                             layout)
from tickwise.operators.numbering import in_ranges, place_in_group
from tickwise.operators.repair import missing_rows
from tickwise.operators.ticks import decode_ticks, encode_ticks
from tickwise.operators.windows import window_metrics
from tickwise.plans import defaults, summary_jobs
from tickwise.plans.layout import metrics_table, metrics_topic, responses
from tickwise.schemas import METRICS_TABLE_FIELDS, TICK_FIELDS, WINDOW_METRIC, WINDOW_METRIC_FIELDS
from tickwise.session import new_work_dir, stored
from tickwise.sources.tables import (create_metrics_table, read_metrics_table, read_summary_table,
                                     replace_table_content)
from tickwise.sources.topics import (as_messages, read_topic, read_topic_stream, unique_records,
                                     write_topic_folder)
from tickwise.streaming.consumers import start_metrics_consumer
from tickwise.streaming.runner import drain


def metrics_decode_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Every metrics-topic record decoded with the window-metric layout."""
    return unique_records(decode_window_metrics(metrics_topic(spark, folder)))


def metric_layout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each metrics-topic record's layout: window, rolling, other or junk."""
    recs = metrics_topic(spark, folder)
    return unique_records(recs.select("partition", "offset", layout(F.col("value")).alias("layout"),
                                      F.col("key").isNotNull().alias("has_key")))


def metrics_topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted metrics topic: the last published revision of each window."""
    decoded = unique_records(decode_window_metrics(
        metrics_topic(spark, folder).withColumnRenamed("timestamp", "broker_ts"),
        keep=("partition", "offset", "broker_ts")))
    return latest_published(decoded)


def snapshot_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of the distinct successful landed responses."""
    return snapshots.snapshot_ticks(snapshots.unique_responses(responses(spark, folder)))


def publish_snapshot_ticks(ticks: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Publish ticks as JSON messages with explicit nulls and no key."""
    write_topic_folder(as_messages(encode_ticks(ticks), "crypto_prices", None, "value"),
                       topic_path, batch_id)


def snapshot_ingest_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses to tick messages on a tick topic folder; returns the ticks."""
    ticks = snapshot_ticks(spark, folder).drop("fetched_at").checkpoint()
    publish_snapshot_ticks(ticks.select(*TICK_FIELDS),
                           new_work_dir(spark, "snapshot-ticks") + "/crypto_prices")
    return ticks


def snapshot_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per poller, day and HTTP status: responses, quotes, priced quotes, unreadable."""
    return snapshots.status_counts(snapshots.unique_responses(responses(spark, folder)))


def snapshot_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and 1-minute window of poll time: the window price metrics."""
    ticks = snapshot_ticks(spark, folder).select("coin", "price_usd",
                                                 F.col("fetched_at").alias("ts"))
    return window_metrics(ticks, "1 minute")


def responses_to_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """From landed responses to daily summaries. Each stage reads only what the one
    before it left in a topic or a table, as the separate jobs do."""
    work = new_work_dir(spark, "responses-to-summary")
    publish_snapshot_ticks(snapshot_ticks(spark, folder).select(*TICK_FIELDS), work + "/crypto_prices")
    ticks = decode_ticks(read_topic(spark, work + "/crypto_prices")).where(F.col("ts").isNotNull())
    envelope = encode_window_metrics(window_metrics(ticks.select("coin", "price_usd", "ts"), "1 minute"))
    write_topic_folder(as_messages(envelope, "crypto_metrics", "key_text", "value_text"), work + "/crypto_metrics", 0)
    drain(start_metrics_consumer(read_topic_stream(spark, work + "/crypto_metrics"), work + "/metrics_log",
                                 work + "/checkpoint"))
    summary_jobs.run_backfill(read_metrics_table(spark, work + "/metrics_log"), work + "/daily_summaries")
    return read_summary_table(spark, work + "/daily_summaries")


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-day extract written as CSV with a header, read back with a fixed schema."""
    from tickwise.sources.csv_io import read_csv, write_csv
    path = new_work_dir(spark, "csv-extract") + "/extract"
    extract = daily.extract_columns(daily.previous_day(metrics_table(spark, folder),
                                                       defaults.RUN_DATE))
    write_csv(extract, path)
    return read_csv(spark, path, WINDOW_METRIC)


def _stage_metrics_table(spark: SparkSession, content: DataFrame | None, purpose: str) -> tuple[str, str]:
    """A catalog metrics table in a new working folder, optionally filled with ``content``."""
    base = new_work_dir(spark, purpose)
    name = "metrics_" + base.rsplit("-", 1)[-1]
    create_metrics_table(spark, name, base + "/initial")
    if content is not None:
        content.select(*METRICS_TABLE_FIELDS).write.mode("append").parquet(base + "/initial")
        spark.catalog.refreshTable(name)
    return name, base


def repair_metrics_table(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Append to the metrics table what the metrics topic holds and the table lacks; returns the appended rows.

    Rows get ids above all stored ones and the time of the repair. Stored files are not touched.
    """
    work = new_work_dir(spark, "metrics-repair")
    decoded = unique_records(decode_window_metrics(messages))
    table = read_metrics_table(spark, table_path)
    lost = missing_rows(decoded, table, WINDOW_METRIC_FIELDS)
    top = table.agg(F.max("id")).first()[0] or 0
    numbered = place_in_group(in_ranges(lost, ["window_start", "coin"], work), [], WINDOW_METRIC_FIELDS, "id")
    rows = stored(numbered.select((F.col("id") + top).alias("id"), *WINDOW_METRIC_FIELDS, F.current_timestamp().alias("inserted_at")),
                  f"{work}-rows")
    rows.select(*METRICS_TABLE_FIELDS).write.mode("append").parquet(table_path)
    return rows.select(*WINDOW_METRIC_FIELDS)


def compact_metrics_table(spark: SparkSession, name: str, base_location: str) -> DataFrame:
    """Rewrite a catalog metrics table so each window keeps its latest revision.

    The new content is written to a new version folder and the table is then
    pointed at it in one catalog change, so readers never see a partial table.
    """
    current = spark.table(name)
    replace_table_content(spark, name, revisions.compact(current), base_location)
    return spark.table(name)


def metrics_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact (a working copy of) the stored metrics table; returns its new content."""
    name, base = _stage_metrics_table(spark, metrics_table(spark, folder), "metrics-compaction")
    return compact_metrics_table(spark, name, base)


def replay_into_metrics_table(spark: SparkSession, ticks: DataFrame, name: str,
                              base_location: str) -> DataFrame:
    """Recompute 1-minute window metrics from replayed ticks and replace the
    metrics table's content with one row per window (new ids, insert time now)."""
    metrics = window_metrics(ticks, "1 minute")
    rows = metrics.select(F.monotonically_increasing_id().alias("id"), *metrics.columns,
                          F.current_timestamp().alias("inserted_at"))
    replace_table_content(spark, name, rows, base_location)
    return spark.table(name)


def window_metrics_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the metrics table from the tick topic replayed from its earliest offset."""
    from tickwise.plans.tick_jobs import timed_ticks
    name, base = _stage_metrics_table(spark, None, "metrics-replay")
    replay_into_metrics_table(spark, timed_ticks(spark, folder), name, base)
    return replay_into_metrics_table(spark, timed_ticks(spark, folder), name, base)


# Reference SQL (DuckDB).
_METRIC_DECODE_SQL = r"""
rec AS (SELECT DISTINCT "partition", "offset", "timestamp" AS broker_ts, key, value FROM metric_messages),
txt AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM rec),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM txt),
obj AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM valid),
dec AS (
  SELECT "partition", "offset", broker_ts, CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
    CASE WHEN ok AND json_type(j, '$.coin') = 'VARCHAR' THEN json_extract_string(j, '$.coin') END AS coin,
    CASE WHEN ok AND json_type(j, '$.window_start') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(j, '$.window_start') AS TIMESTAMPTZ) END AS window_start,
    CASE WHEN ok AND json_type(j, '$.window_end') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(j, '$.window_end') AS TIMESTAMPTZ) END AS window_end,
    CASE WHEN ok AND json_type(j, '$.avg_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.avg_price')::DOUBLE END AS avg_price,
    CASE WHEN ok AND json_type(j, '$.min_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.min_price')::DOUBLE END AS min_price,
    CASE WHEN ok AND json_type(j, '$.max_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.max_price')::DOUBLE END AS max_price,
    CASE WHEN ok AND json_type(j, '$.volatility') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.volatility')::DOUBLE END AS volatility,
    ok, j
  FROM obj)
"""

METRICS_DECODE_MIXED_SQL = "WITH " + _METRIC_DECODE_SQL + """
SELECT "partition", "offset", key, coin, window_start, window_end, avg_price, min_price,
       max_price, volatility FROM dec
"""

METRIC_LAYOUT_SPLIT_SQL = "WITH " + _METRIC_DECODE_SQL + """
SELECT "partition", "offset",
  CASE WHEN NOT ok THEN 'junk'
       WHEN json_exists(j, '$.window_start') THEN 'window'
       WHEN json_exists(j, '$.price') THEN 'rolling' ELSE 'other' END AS layout,
  key IS NOT NULL AS has_key
FROM dec
"""

METRICS_TOPIC_LATEST_SQL = "WITH " + _METRIC_DECODE_SQL + """
SELECT coin, window_start, window_end, avg_price, min_price, max_price, volatility FROM (
  SELECT *, row_number() OVER (PARTITION BY coin, window_start
                               ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM dec WHERE coin IS NOT NULL AND window_start IS NOT NULL) WHERE rn = 1
"""

CSV_ROUND_TRIP_SQL = """
SELECT coin, window_start, window_end, avg_price, min_price, max_price, volatility
FROM metrics_log
WHERE window_start >= TIMESTAMPTZ '2025-06-14 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""

METRICS_TABLE_COMPACTION_SQL = """
SELECT id, coin, window_start, window_end, avg_price, min_price, max_price, volatility, inserted_at
FROM (SELECT *, row_number() OVER (PARTITION BY coin, window_start
                                  ORDER BY inserted_at DESC NULLS LAST, id DESC) AS rn
      FROM metrics_log WHERE window_start IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM metrics_log WHERE window_start IS NULL
"""

_SNAPSHOT_TICKS_SQL = r"""
resp AS (SELECT DISTINCT * FROM market_responses),
ok AS (SELECT * FROM resp WHERE status_code = 200 AND json_valid(body)),
arr AS (SELECT * FROM ok WHERE json_type(body::JSON) = 'ARRAY'),
el AS (SELECT response_id, fetched_at, generate_subscripts(CAST(body::JSON AS JSON[]), 1) - 1 AS position,
              unnest(CAST(body::JSON AS JSON[])) AS e FROM arr),
good AS (SELECT * FROM el WHERE response_id NOT IN
          (SELECT response_id FROM el WHERE json_type(e) <> 'OBJECT')),
snap AS (
  SELECT response_id, position::INTEGER AS position,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS coin,
    CASE WHEN json_type(e, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(e, '$.current_price')::DOUBLE END AS price_usd,
    CASE WHEN json_type(e, '$.market_cap') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(e, '$.market_cap')::VARCHAR AS BIGINT) END AS market_cap,
    CASE WHEN json_type(e, '$.total_volume') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(e, '$.total_volume')::VARCHAR AS BIGINT) END AS volume,
    CASE WHEN json_type(e, '$.price_change_percentage_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(e, '$.price_change_percentage_24h')::DOUBLE END AS change_24h,
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS "timestamp",
    fetched_at
  FROM good)
"""

SNAPSHOT_INGEST_PUBLISH_SQL = "WITH " + _SNAPSHOT_TICKS_SQL + """
SELECT response_id, position, coin, price_usd, market_cap, volume, change_24h, "timestamp" FROM snap
"""

SNAPSHOT_WINDOW_METRICS_SQL = "WITH " + _SNAPSHOT_TICKS_SQL + """
, w AS (SELECT coin, price_usd,
          make_timestamp((epoch_us(fetched_at) // 60000000) * 60000000) AT TIME ZONE 'UTC' AS window_start
        FROM snap)
SELECT coin, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       avg(price_usd) AS avg_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
       stddev_samp(price_usd) AS volatility
FROM w GROUP BY coin, window_start
"""

SNAPSHOT_STATUS_REPORT_SQL = """
WITH resp AS (SELECT DISTINCT * FROM market_responses),
r AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN body::JSON END AS a
      FROM resp)
SELECT poller, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, status_code,
       count(*) AS responses, coalesce(sum(json_array_length(a)), 0)::BIGINT AS quotes,
       coalesce(sum(CASE WHEN a IS NOT NULL THEN
         len(list_filter(CAST(a AS JSON[]), lambda x: json_type(x, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')))
         ELSE 0 END), 0)::BIGINT AS priced_quotes,
       count(*) FILTER (WHERE a IS NULL) AS unreadable
FROM r GROUP BY ALL
"""

SNAPSHOT_STREAM_TICKS_SQL = "WITH " + _SNAPSHOT_TICKS_SQL + """
SELECT coin, price_usd, market_cap, volume, change_24h, "timestamp" FROM snap
"""


RESPONSES_TO_DAILY_SUMMARY_SQL = f"""
SELECT coin, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS summary_date, avg(avg_price) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price, avg(volatility) AS avg_volatility,
       count(*) AS number_of_windows
FROM ({SNAPSHOT_WINDOW_METRICS_SQL}) WHERE coin IS NOT NULL GROUP BY 1, 2
"""
