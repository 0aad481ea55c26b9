"""Streaming rolling metrics that stay right whatever order ticks arrive in.

Rolling metrics follow broker order, but a micro-batch can hold ticks that belong
before stored ones: files are read out of order, or topic partitions run apart. Each
such tick changes the metrics of up to four later ones. The stream therefore revises:
a micro-batch emits its own ticks and every stored tick whose last prices it
changed, and readers take the latest revision of each.

The neighbours of new ticks come from two places. The first and last four ticks of
every coin and day are kept in a small table with commit records; ticks in broker
order need nothing else. Only for coins and days with late ticks are the stored ticks
of that day read again. Both survive a restart, and a retried micro-batch gives the
same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.daily import utc_date
from tickwise.operators.rolling import MEASURES, ORDER, revised_metrics
from tickwise.operators.ticks import decode_ticks
from tickwise.sources.topics import TopicSink, as_messages, as_sink
from tickwise.sources.versions import VersionedTable
from tickwise.streaming.runner import for_each_batch, start

ROLLING_TOPIC = "crypto_rolling_metrics"
_TICK = "coin string, broker_ts timestamp, partition int, offset bigint, price double"
_TICK_COLUMNS = ["coin", *ORDER, "price"]
#: The rolling table: ticks with their metrics; a tick's latest ``batch_id`` holds its latest revision.
ROLLING_TABLE = f"{_TICK}, pct_change double, rolling_avg double, volatility double, day date, batch_id bigint"


def _same_coin_day(a: DataFrame, b: DataFrame) -> Column:
    return a["coin"].eqNullSafe(b["coin"]) & (a["day"] == b["day"])


def day_ends(ticks: DataFrame, n: int) -> DataFrame:
    """The first and last ``n - 1`` ticks of every coin and day."""
    by_day = Window.partitionBy("coin", "day")
    ends = []
    for order in (ORDER, [F.desc(c) for c in ORDER]):
        ranked = ticks.withColumn("rank", F.row_number().over(by_day.orderBy(*order)))
        ends.append(ranked.where(F.col("rank") < n).drop("rank"))
    return ends[0].unionByName(ends[1]).distinct()


def late_days(new: DataFrame, ends: DataFrame) -> DataFrame:
    """Coins and days with a new tick at or before one stored earlier."""
    place = F.struct(*ORDER)
    first = new.groupBy("coin", "day").agg(F.min(place).alias("first"))
    last = ends.groupBy("coin", "day").agg(F.max(place).alias("last"))
    return first.join(last, _same_coin_day(first, last) & (first["first"] <= last["last"]), "left_semi")


def _without(ticks: DataFrame, others: DataFrame) -> DataFrame:
    """``ticks`` whose record is not among ``others``, which may be far more: only the records in both are looked up."""
    record = ["partition", "offset"]
    both = others.select(*record).join(ticks.select(*record).distinct(), record)
    return ticks.join(both, record, "left_anti").select(*ticks.columns)


def revisions(new: DataFrame, around: DataFrame | None, ends: DataFrame, n: int = 5, min_obs: int = 3) -> tuple[DataFrame, DataFrame]:
    """What a micro-batch of ticks changes: the rolling metrics to emit, and the new ends of its coins and days.

    ``around`` holds the ticks of earlier batches on the batch's :func:`late_days`,
    None if it has no such days; ``ends`` holds those of :func:`day_ends` for all
    days. All have ``coin, broker_ts, partition, offset, price, day``. Ticks
    stored before are not new.
    """
    coins, days = new.select("coin").distinct(), new.select("day").distinct()
    fresh, known = new, ends.join(coins, ends["coin"].eqNullSafe(coins["coin"]), "left_semi")
    if around is not None:
        fresh = new.join(around, ["partition", "offset"], "left_anti").select(*new.columns)
        known = around.unionByName(known).distinct()
    # After a retry the ends may already hold this batch's ticks; they are new all the same.
    both = fresh.withColumn("is_new", F.lit(True)).unionByName(_without(known, fresh).withColumn("is_new", F.lit(False)))
    same_days = ends.join(F.broadcast(days), "day", "left_semi")
    return revised_metrics(both, n, min_obs).drop("is_new"), day_ends(fresh.unionByName(_without(same_days, fresh)), n)


def start_rolling_fanout(records: DataFrame, topic: str | TopicSink, table_path: str, checkpoint: str,
                         trigger: dict | None = None, n: int = 5, min_obs: int = 3) -> StreamingQuery:
    """Rolling metrics per tick, each record and each revision appended to the
    rolling table and published without key to the rolling topic.

    Every write of a retried batch replaces what its first attempt wrote. The
    table lies in ``table_path``, the ends of coins and days beside it.
    """
    spark, sink = records.sparkSession, as_sink(topic)
    ticks = decode_ticks(records).where(F.col("price_usd").isNotNull()).select(
        "coin", *ORDER, F.col("price_usd").alias("price"), utc_date("broker_ts").alias("day"))
    ends_table = VersionedTable(spark, f"{table_path.rstrip('/')}_day_ends", f"{_TICK}, day date")
    # An empty table first, so that the first batch can read it.
    spark.createDataFrame([], ROLLING_TABLE).write.mode("append").partitionBy("day", "batch_id").parquet(table_path)

    def revise(new: DataFrame, batch_id: int) -> None:
        if new.isEmpty():
            return
        table, stored_ends = spark.read.schema(ROLLING_TABLE).parquet(table_path), ends_table.read()
        late, around = late_days(new, stored_ends), None
        days = [row.day for row in late.select("day").distinct().collect()]
        if days:
            stored = table.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select(*_TICK_COLUMNS, "day")
            around = stored.join(late, _same_coin_day(stored, late), "left_semi").distinct()
        changed, ends = revisions(new, around, stored_ends, n, min_obs)
        (changed.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*table.columns)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(table_path))
        written = spark.read.schema(ROLLING_TABLE).parquet(table_path).where(F.col("batch_id") == batch_id)
        payload = F.to_json(F.struct("coin", "price", *MEASURES), {"ignoreNullFields": "false"})
        sink(as_messages(written.select(payload.alias("v")), ROLLING_TOPIC, None, "v"), batch_id)
        ends_table.replace_parts(ends.withColumn("part", F.col("day").cast("string")), "part")

    return start(for_each_batch(ticks, revise, "append", distinct=True), checkpoint, trigger)


def read_rolling(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest revision of every tick in a rolling table."""
    values = F.struct("coin", "price", *MEASURES)
    latest = (spark.read.schema(ROLLING_TABLE).parquet(table_path).groupBy("partition", "offset")
              .agg(F.max_by(values, "batch_id").alias("x")))
    return latest.select("partition", "offset", "x.*")
