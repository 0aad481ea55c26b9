"""Long-running streaming applications wired to Kafka.

These connect the tested building blocks the way the pipeline runs in
production: the tick topic feeds the window job, which publishes changed
windows to the metrics topic; the metrics topic feeds the metrics table; the
legacy rolling job replays the tick topic from its earliest offset. They need
the Kafka connector on the classpath and run with Spark's default trigger
until stopped; every query keeps its own checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources.topics import kafka_sink, read_kafka_stream
from tickwise.streaming import consumers, rolling, windows
from tickwise.streaming.runner import CONTINUOUS_MICRO_BATCHES

TICK_TOPIC = "crypto_prices"
METRICS_TOPIC = "crypto_metrics"
ROLLING_TOPIC = "crypto_rolling_metrics"


def start_window_app(spark: SparkSession, servers: str, checkpoint: str,
                     max_offsets_per_trigger: int | None = None,
                     min_partitions: int | None = None) -> StreamingQuery:
    """Tick topic (from the latest offset on first start) to per-coin 1-minute
    window metrics, each changed window published keyed by coin."""
    ticks = read_kafka_stream(spark, servers, TICK_TOPIC, "latest", min_partitions,
                              max_offsets_per_trigger)
    return windows.start_window_updates(ticks, kafka_sink(servers, METRICS_TOPIC), checkpoint,
                                        trigger=CONTINUOUS_MICRO_BATCHES, dedup=False)


def start_metrics_table_app(spark: SparkSession, servers: str, table_path: str,
                            checkpoint: str) -> StreamingQuery:
    """Metrics topic appended to the metrics table (ids, insert time)."""
    messages = read_kafka_stream(spark, servers, METRICS_TOPIC, "latest")
    return consumers.start_metrics_consumer(messages, table_path, checkpoint,
                                            trigger=CONTINUOUS_MICRO_BATCHES, dedup=False)


def start_rolling_app(spark: SparkSession, servers: str, table_path: str, checkpoint: str,
                      max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Tick topic replayed from its earliest offset into rolling metrics,
    published to the rolling topic and appended to the rolling table."""
    ticks = read_kafka_stream(spark, servers, TICK_TOPIC, "earliest",
                              max_offsets_per_trigger=max_offsets_per_trigger)
    return rolling.start_rolling_fanout(ticks, kafka_sink(servers, ROLLING_TOPIC), table_path,
                                        checkpoint, trigger=CONTINUOUS_MICRO_BATCHES)
