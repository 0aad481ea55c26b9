"""Streaming window metrics: the main update-mode job, the debug console job and
a watermarked append-mode job.

Ticks are decoded on the stream exactly as in batch; re-delivered copies of a
record (same partition and offset) are dropped with checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.metrics_wire import decode_window_metrics, encode_window_metrics
from tickwise.operators.ticks import decode_ticks
from tickwise.operators.windows import window_metrics
from tickwise.schemas import WINDOW_METRIC_FIELDS
from tickwise.sources.topics import TopicSink, as_messages, as_sink
from tickwise.streaming.runner import for_each_batch, start

METRICS_TOPIC = "crypto_metrics"


def stream_ticks(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded ticks with an event time, from a stream of tick-topic records.

    With ``dedup`` a re-delivered copy (same partition and offset) is dropped,
    however late it comes; a live Kafka topic never repeats an offset and can
    skip it.
    """
    ticks = (decode_ticks(records).where(F.col("ts").isNotNull())
             .select("partition", "offset", "broker_ts", "coin", "price_usd", "ts"))
    return ticks.dropDuplicates(["partition", "offset"]) if dedup else ticks


def start_window_updates(records: DataFrame, topic: str | TopicSink, checkpoint: str,
                         size: str = "1 minute", trigger: dict | None = None,
                         dedup: bool = True) -> StreamingQuery:
    """Main job: per-coin window metrics in update mode, each micro-batch
    publishing the windows it changed as messages keyed by coin.

    No watermark: a tick of any age revises its window, as the metrics table
    expects. ``topic`` is a topic folder (each batch lands in its own
    partition, replaced on a retried batch, so messages are neither lost nor
    repeated) or a sink such as :func:`tickwise.sources.topics.kafka_sink`.
    """
    updates = window_metrics(stream_ticks(records, dedup), size)
    sink = as_sink(topic)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(as_messages(encode_window_metrics(batch), METRICS_TOPIC, "key_text", "value_text"),
             batch_id)

    return start(for_each_batch(updates, publish, "update"), checkpoint, trigger)


def last_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The last published revision of each window in a metrics topic folder."""
    recs = spark.read.parquet(topic_path)
    decoded = decode_window_metrics(recs, keep=("batch_id", "partition", "offset"))
    rank = F.struct("batch_id", "partition", "offset")
    cols = ["key"] + WINDOW_METRIC_FIELDS
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank)
    return (decoded.groupBy("coin", "window_start").agg(best.alias("m"))
            .select(*[F.col("m").getField(c).alias(c) for c in cols]))


def start_console(records: DataFrame, snapshot_path: str | None, checkpoint: str,
                  size: str = "10 minutes",
                  trigger: dict | None = None, dedup: bool = True) -> StreamingQuery:
    """Debug job: per-coin window metrics in complete mode, every row printed each
    micro-batch. Rows are fetched one partition at a time. With ``snapshot_path``
    the latest complete result is also kept as Parquet (overwritten each batch)."""
    result = window_metrics(stream_ticks(records, dedup), size, keep_window_struct=True)

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        print(" | ".join(batch.columns))
        for row in batch.toLocalIterator():
            print(" | ".join(map(str, row)))
        if snapshot_path:
            batch.write.mode("overwrite").parquet(snapshot_path)

    return start(for_each_batch(result, show, "complete"), checkpoint, trigger)


def start_watermarked(records: DataFrame, output_path: str, checkpoint: str,
                      size: str = "1 minute", delay: str = "2 minutes",
                      trigger: dict | None = None) -> StreamingQuery:
    """Window metrics emitted once per window, in append mode, after the event-time
    watermark (``delay`` behind the latest tick time) closes the window.

    Both the copy dedup and the window state are evicted by the watermark, so
    state stays bounded; ticks later than the watermark are dropped.
    """
    ticks = (decode_ticks(records).where(F.col("ts").isNotNull())
             .select("partition", "offset", "coin", "price_usd", "ts")
             .withWatermark("ts", delay)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    metrics = window_metrics(ticks, size)
    writer = metrics.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return start(writer, checkpoint, trigger)
