"""Topic records: read landed exports, stream them, publish to them.

A topic is either a Kafka topic or, offline, a folder of Parquet files with
the Kafka source columns (``key, value, topic, partition, offset, timestamp,
timestampType``). Batch and streaming readers return the same columns, so
every operator downstream is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TOPIC_RECORD


def streamable(path: str) -> str:
    """A path that a file stream takes for a single file and for a folder alike.

    A stream wants a folder or a pattern; a pattern that only this path fits
    reads either, on any storage.
    """
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic export (file or folder) as a batch of broker records."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic export as a stream: each new file is a new slice of the topic.

    ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(streamable(path))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest",
                      min_partitions: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Kafka topic as a stream with the same columns as a landed export.

    ``min_partitions`` splits the offset ranges of few topic partitions over
    more tasks; ``max_offsets_per_trigger`` bounds a micro-batch (and with it
    the per-coin rows the rolling state function holds at once). Needs the
    Kafka connector on the classpath; offline runs use
    :func:`read_topic_stream` instead.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in TOPIC_RECORD.fields])


def unique_records(df: DataFrame) -> DataFrame:
    """One row per topic record: re-delivered copies share (partition, offset).

    Copies are identical rows, and ``df`` is a deterministic projection of
    the records that keeps (partition, offset), so distinct rows are distinct
    records. ``distinct`` runs as a hash aggregate with map-side combining
    (``dropDuplicates`` would keep other columns with ``first``, which forces
    a sort-based aggregate); the key includes (partition, offset), so the
    shuffle is evenly spread.
    """
    return df.distinct()


def as_messages(df: DataFrame, topic: str, key: str | None, value: str) -> DataFrame:
    """Shape rows as producer messages: binary key (or NULL), binary value, topic."""
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.encode(F.col(value), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def write_topic_folder(messages: DataFrame, path: str, batch_id: int,
                       partitions: int | None = None) -> None:
    """Append producer messages to a topic-shaped folder, repeatably per batch.

    Each batch lands in its own ``batch_id`` partition, replaced on rerun, so a
    retried micro-batch never duplicates messages. Records get the Kafka
    columns: ``partition`` is the writing task, ``offset`` rises within it in
    write order, and ``timestamp`` is the append time.
    """
    out = messages.select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(1 << 40)
         + (F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33)))
         ).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
        F.lit(batch_id).cast("long").alias("batch_id"))
    if partitions:
        out = out.coalesce(partitions)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish producer messages to Kafka (needs the Kafka connector)."""
    (messages.drop("topic").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic-shaped folder written by :func:`write_topic_folder`, earliest first."""
    return spark.read.parquet(path)


# A topic sink publishes one micro-batch of producer messages (key, value, topic).
TopicSink = Callable[[DataFrame, int], None]


def folder_sink(path: str) -> TopicSink:
    """Publish to a topic-shaped Parquet folder (repeatable per batch)."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        write_topic_folder(messages, path, batch_id)
    return publish


def kafka_sink(servers: str, topic: str) -> TopicSink:
    """Publish to a Kafka topic (at least once; needs the Kafka connector)."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        write_kafka(messages, servers, topic)
    return publish


def as_sink(target: str | TopicSink) -> TopicSink:
    """A folder path or a ready sink."""
    return folder_sink(target) if isinstance(target, str) else target
