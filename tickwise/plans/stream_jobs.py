"""Streaming jobs run over a data folder's landed topics.

Each job streams the landed table (a new file is a new slice of the topic),
drains what is available, and returns the content of its sink. Checkpoints
and sinks live in a fresh folder under the shared checkpoint root, so a run
can be resumed by starting the same job on the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.layout import METRICS_TOPIC, PRICE_TOPIC, RESPONSES, table_path
from tickwise.schemas import WINDOW_METRIC_FIELDS
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_responses_stream
from tickwise.sources.topics import read_topic_stream
from tickwise.streaming import consumers, rolling, ticks, windows
from tickwise.streaming.runner import drain


#: Landed files taken into one micro-batch, so that a long history is worked off in steps.
FILES_PER_BATCH = 500


def _price_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_stream(spark, table_path(folder, PRICE_TOPIC), FILES_PER_BATCH)


def _metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_stream(spark, table_path(folder, METRICS_TOPIC), FILES_PER_BATCH)


def window_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Main stream: per-coin 1-minute window metrics in update mode, published
    as keyed messages; returns the last published revision of each window."""
    work = new_work_dir(spark, "window-stream")
    drain(windows.start_window_updates(_price_stream(spark, folder), work + "/crypto_metrics",
                                       work + "/checkpoint"))
    return windows.last_published(spark, work + "/crypto_metrics")


def window_metrics_console(spark: SparkSession, folder: str) -> DataFrame:
    """Debug stream: 10-minute window metrics, the whole result printed each
    micro-batch; returns the final snapshot."""
    work = new_work_dir(spark, "console-stream")
    drain(windows.start_console(_price_stream(spark, folder), work + "/snapshot",
                                work + "/checkpoint"))
    return spark.read.parquet(work + "/snapshot")


def stream_watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute window metrics emitted once each, after a 2-minute watermark."""
    work = new_work_dir(spark, "watermarked-stream")
    drain(windows.start_watermarked(_price_stream(spark, folder), work + "/windows",
                                    work + "/checkpoint"))
    return spark.read.parquet(work + "/windows").select(*WINDOW_METRIC_FIELDS)


def rolling_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling metrics per tick, fanned out to a topic and a table; returns the
    latest revision of every tick."""
    work = new_work_dir(spark, "rolling-stream")
    drain(rolling.start_rolling_fanout(_price_stream(spark, folder), work + "/rolling_topic",
                                       work + "/rolling_metrics", work + "/checkpoint"))
    return rolling.read_rolling(spark, work + "/rolling_metrics")


def metrics_consumer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics topic appended to a metrics table with surrogate ids and insert times."""
    work = new_work_dir(spark, "metrics-consumer")
    name = "metrics_log_" + work.rsplit("-", 1)[-1]
    drain(consumers.start_metrics_consumer(_metrics_stream(spark, folder), work + "/metrics_log",
                                           work + "/checkpoint", table_name=name))
    return spark.table(name).select(
        "partition", "offset", "id", *WINDOW_METRIC_FIELDS, "inserted_at")


def metrics_topic_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics topic merged into a table with one row per coin and window."""
    work = new_work_dir(spark, "metrics-upsert")
    drain(consumers.start_upsert(spark, _metrics_stream(spark, folder), work + "/windows",
                                 work + "/checkpoint"))
    return consumers.read_upserted(spark, work + "/windows").select(*WINDOW_METRIC_FIELDS)


def stream_tick_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Tick stream with producer retries dropped: each distinct payload once."""
    work = new_work_dir(spark, "tick-dedup")
    drain(ticks.start_payload_dedup(_price_stream(spark, folder), work + "/ticks",
                                    work + "/checkpoint"))
    return spark.read.parquet(work + "/ticks")


def tick_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick topic archived into a broker-date partitioned folder, exactly once."""
    work = new_work_dir(spark, "tick-archive")
    drain(ticks.start_archive(_price_stream(spark, folder), work + "/archive",
                              work + "/checkpoint"))
    return spark.read.parquet(work + "/archive").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "broker_date")


def coin_price_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Price board kept on the stream: each coin's latest priced tick by event time."""
    work = new_work_dir(spark, "price-board")
    drain(ticks.start_price_board(spark, _price_stream(spark, folder), work + "/board",
                                  work + "/checkpoint"))
    return ticks.read_board(spark, work + "/board").select(
        "coin", "ts", "price_usd", "partition", "offset")


def snapshot_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses streamed into tick messages; returns the decoded topic."""
    from tickwise.operators.ticks import decode_tick_messages
    work = new_work_dir(spark, "snapshot-stream")
    responses = read_responses_stream(spark, table_path(folder, RESPONSES))
    drain(ticks.start_snapshot_ingest(responses, work + "/crypto_prices", work + "/checkpoint"))
    return decode_tick_messages(spark.read.parquet(work + "/crypto_prices"))


def tick_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable tick records written to a quarantine table as the topic streams."""
    work = new_work_dir(spark, "quarantine-stream")
    drain(ticks.start_quarantine(_price_stream(spark, folder), work + "/quarantine",
                                 work + "/checkpoint"))
    return spark.read.parquet(work + "/quarantine").select(
        "partition", "offset", "reason", F.col("raw"))
