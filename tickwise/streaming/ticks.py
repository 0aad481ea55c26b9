"""Streaming jobs over tick-topic records: archive, retry dedup, quarantine,
price board, and snapshot ingest from landed response files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.json import as_text
from tickwise.operators.daily import utc_date
from tickwise.operators.snapshots import snapshot_ticks
from tickwise.operators.ticks import decode_ticks, decode_ticks_with_key, encode_ticks, payload_digest, quarantine
from tickwise.schemas import TICK_FIELDS
from tickwise.sources.topics import TopicSink, as_messages, as_sink
from tickwise.streaming.runner import for_each_batch, start

ARCHIVE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def start_archive(records: DataFrame, archive_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Archive raw broker records into a folder partitioned by broker date.

    Records are copied byte for byte and never decoded or filtered; a copy of
    a record already archived (same partition and offset) is dropped with
    checkpointed state. The file sink commits each batch once, so a restart
    neither loses nor duplicates records.
    """
    rows = (records.select(*ARCHIVE_COLUMNS).dropDuplicates(["partition", "offset"])
            .withColumn("broker_date", utc_date("timestamp")))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", archive_path).partitionBy("broker_date"))
    return start(writer, checkpoint, trigger)


def start_payload_dedup(records: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Emit each distinct (key, value) payload once, however late its copies come.

    Digests of seen payloads are kept in checkpointed state with no time limit,
    so a producer retry is dropped even days later. Output: key as text and the
    decoded coin, price and event time.
    """
    decoded = decode_ticks_with_key(records.where(F.col("value").isNotNull()))
    out = (decoded.select(as_text(F.col("key")).alias("key"), "coin", "price_usd", "ts", payload_digest().alias("payload"))
           .dropDuplicates(["payload"]).drop("payload"))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return start(writer, checkpoint, trigger)


def start_quarantine(records: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write unusable tick records, each with its first reason, to a quarantine
    table as they arrive (copies of a record are dropped with state)."""
    rejected = quarantine(records).dropDuplicates(["partition", "offset"])
    writer = (rejected.writeStream.outputMode("append").format("parquet")
              .option("path", table_path).partitionBy("reason"))
    return start(writer, checkpoint, trigger)


BOARD = ("coin string, ts timestamp, price_usd double, partition int, offset bigint, "
         "broker_ts timestamp, version bigint")
BOARD_COLUMNS = ["coin", "ts", "price_usd", "partition", "offset", "broker_ts"]


def _latest_per_coin(rows: DataFrame) -> DataFrame:
    rank = F.struct("ts", "broker_ts", "partition", "offset")
    best = F.max_by(F.struct("ts", "price_usd", "partition", "offset", "broker_ts"), rank)
    return (rows.groupBy("coin").agg(best.alias("b"))
            .select("coin", "b.ts", "b.price_usd", "b.partition", "b.offset", "b.broker_ts"))


def read_board(spark: SparkSession, board_path: str, before: int | None = None) -> DataFrame:
    """The newest board snapshot (optionally the newest one older than ``before``)."""
    versions = spark.read.schema(BOARD).parquet(board_path)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return versions.where(F.lit(False)).select(*BOARD_COLUMNS)
    return versions.where(F.col("version") == newest).select(*BOARD_COLUMNS)


def start_price_board(spark: SparkSession, records: DataFrame, board_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep each coin's most recent priced tick (by event time) up to date.

    A streaming ``max_by`` per coin in update mode; each batch merges its
    changed coins into the previous board snapshot and writes the result as
    snapshot ``version = batch_id``. Earlier snapshots are never touched, so a
    batch re-run after a failure merges from the same snapshot and replaces
    only its own; the board is the same whatever the micro-batch split.
    """
    ticks = decode_ticks(records).select("partition", "offset", "broker_ts", "coin", "ts", "price_usd")
    board = _latest_per_coin(ticks.where(F.col("coin").isNotNull() & F.col("ts").isNotNull()
                                         & F.col("price_usd").isNotNull()))
    spark.createDataFrame([], BOARD).write.mode("append").partitionBy("version").parquet(board_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_board(spark, board_path, before=batch_id)
        merged = _latest_per_coin(current.unionByName(batch.select(*BOARD_COLUMNS)))
        (merged.withColumn("version", F.lit(batch_id).cast("long")).coalesce(1).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(board_path))

    return start(for_each_batch(board, merge, "update"), checkpoint, trigger)


def start_snapshot_ingest(responses: DataFrame, topic: str | TopicSink, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Landed response files to tick messages: one JSON tick per coin quote of
    each successful response, published without key. A re-landed response
    (same response_id) is dropped with state."""
    ticks = snapshot_ticks(responses.dropDuplicates(["response_id"]))
    sink = as_sink(topic)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(as_messages(encode_ticks(batch.select(*TICK_FIELDS)), "crypto_prices", None, "value"),
             batch_id)

    return start(for_each_batch(ticks, publish, "append"), checkpoint, trigger)
