"""Metrics-topic consumers: append every message to the metrics table, or
merge it into a table holding one row per coin and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.daily import utc_date
from tickwise.operators.metrics_wire import decode_window_metrics
from tickwise.operators.numbering import in_ranges, place_in_group
from tickwise.schemas import WINDOW_METRIC, WINDOW_METRIC_FIELDS
from tickwise.session import new_work_dir
from tickwise.sources.files import remove_own
from tickwise.sources.versions import VersionedTable
from tickwise.streaming.runner import for_each_batch, start

# Ids: the batch number in the high bits, the row's place in its batch below.
_PLACE_BITS = 40

ARRIVAL = ["broker_ts", "partition", "offset"]

# The upsert table: the window metric and the arrival position of the record that wrote it.
UPSERT_TABLE = T.StructType(list(WINDOW_METRIC.fields) + [
    T.StructField("broker_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())])


def with_surrogate_ids(batch: DataFrame, batch_id: int, work: str, ranges: int | None = None) -> DataFrame:
    """Give each row a unique id rising with arrival within the batch, and
    above every id of earlier batches.

    Rows are written to ``work`` in ranges of arrival order and numbered by
    counting the rows of earlier ranges, so no task sorts the whole batch.
    """
    placed = place_in_group(in_ranges(batch, ARRIVAL, work, ranges), [], ARRIVAL)
    too_many = F.raise_error(F.lit("a micro-batch holds more rows than ids are kept for")).cast("long")
    place = F.when(F.col("place") < 1 << _PLACE_BITS, F.col("place")).otherwise(too_many)
    return placed.withColumn("id", F.lit(batch_id << _PLACE_BITS).cast("long") + place).drop("place", "part")


# The consumed metrics table: record position, the metrics table's columns,
# and the partition columns (UTC date of window_start, then batch).
CONSUMED_TABLE_DDL = ("`partition` INT, `offset` BIGINT, id BIGINT, coin STRING, "
                      "window_start TIMESTAMP, window_end TIMESTAMP, avg_price DOUBLE, "
                      "min_price DOUBLE, max_price DOUBLE, volatility DOUBLE, "
                      "inserted_at TIMESTAMP, window_date DATE, batch_id BIGINT")


def create_consumed_table(spark: SparkSession, name: str, table_path: str) -> None:
    """Create the consumed metrics table in the catalog if it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CONSUMED_TABLE_DDL}) USING parquet "
              f"PARTITIONED BY (window_date, batch_id) LOCATION '{table_path}'")


def start_metrics_consumer(records: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None, dedup: bool = True,
                           table_name: str | None = None) -> StreamingQuery:
    """Append every metrics-topic message as a row of the metrics table.

    Messages are decoded leniently with the window-metric layout; each row
    gets a surrogate id and its insert time. The table is partitioned by the
    UTC date of window_start (so daily jobs read one folder) and then by
    batch; a retried batch replaces exactly its own partitions, so a restart
    neither skips nor repeats messages; rows are never updated or merged.
    With ``table_name`` the table is created in the catalog if absent and rows
    are inserted through it, so the catalog knows every new partition.
    """
    spark = records.sparkSession
    if table_name:
        create_consumed_table(spark, table_name, table_path)
    decoded = decode_window_metrics(records.withColumnRenamed("timestamp", "broker_ts"),
                                    keep=("partition", "offset", "broker_ts"))
    if dedup:
        decoded = decoded.dropDuplicates(["partition", "offset"])

    def append(batch: DataFrame, batch_id: int) -> None:
        work = new_work_dir(spark, "consumed-batch")
        rows = with_surrogate_ids(batch, batch_id, work).select(
            "partition", "offset", "id", *WINDOW_METRIC_FIELDS,
            F.current_timestamp().alias("inserted_at"),
            utc_date("window_start").alias("window_date"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if table_name:
            writer.insertInto(table_name, overwrite=True)
        else:
            writer.partitionBy("window_date", "batch_id").parquet(table_path)
        remove_own(spark, work)

    return start(for_each_batch(decoded, append, "append"), checkpoint, trigger)


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per (coin, window_start), the row latest in arrival order of both sides."""
    cols = WINDOW_METRIC_FIELDS + ARRIVAL
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*ARRIVAL))
    return (current.select(*cols).unionByName(incoming.select(*cols))
            .groupBy("coin", "window_start").agg(best.alias("m"))
            .select(*[F.col("m").getField(c).alias(c) for c in cols]))


def start_upsert(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of metric messages into a table keyed by coin and
    window_start, so a newer revision replaces an older one and never the
    reverse.

    The table is kept in parts by the UTC date of window_start. A batch writes the
    dates it touches to new files and then commits them together, so a crash at
    any point leaves the table as it was; read it with :func:`read_upserted`.
    Merging is idempotent, so a rerun batch changes nothing.
    """
    decoded = (decode_window_metrics(records.withColumnRenamed("timestamp", "broker_ts"),
                                     keep=("partition", "offset", "broker_ts"))
               .where(F.col("coin").isNotNull() & F.col("window_start").isNotNull()))
    table = VersionedTable(spark, table_path, UPSERT_TABLE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        day = utc_date("window_start").cast("string")
        dates = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
        if dates:
            table.replace_parts(merge_latest(table.read(parts=dates), batch).withColumn("day", day), "day")

    return start(for_each_batch(decoded, merge, "append"), checkpoint, trigger)


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed content of a table that :func:`start_upsert` keeps."""
    return VersionedTable(spark, table_path, UPSERT_TABLE).read()
