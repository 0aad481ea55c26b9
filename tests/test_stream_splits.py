"""Streams give the batch result whatever the micro-batch split, across restarts."""
import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.rolling import rolling_metrics
from tickwise.operators.ticks import decode_ticks
from tickwise.plans import tick_jobs, topic_jobs
from tickwise.schemas import TOPIC_RECORD
from tickwise.sources.topics import read_topic, read_topic_stream
from tickwise.sources.versions import VersionedTable
from tickwise.streaming import consumers, rolling, ticks, windows
from tickwise.streaming.runner import drain

from .oracle import assert_frames_match, duckdb_frame


def split_topic(spark, table, parts, reverse=False, by_partition=False):
    """Write the landed topic as ``parts`` files in arrival order (or reversed), or one file per topic partition."""
    src = read_topic(spark, table)
    folder = tempfile.mkdtemp(prefix="topic-split-")
    staged = os.path.join(folder, "staged")
    # A single-partition sort is fine here: the test input is a few thousand rows.
    slice_ = F.col("partition") + 1 if by_partition else F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    src.withColumn("slice", slice_).repartition(1).write.partitionBy("slice").parquet(staged)
    files = []
    for i in sorted(int(name.partition("=")[2]) for name in os.listdir(staged) if name.startswith("slice=")):
        d = os.path.join(staged, f"slice={i}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    if reverse:
        files.reverse()
    return folder, files


def feed(folder, files, mtime_base):
    src = os.path.join(folder, "source")
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(src, f"part-{mtime_base + i:05d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + mtime_base + i, 1_700_000_000 + mtime_base + i))
    return src


@pytest.mark.parametrize("order", ["arrival", "reversed", "by partition"])
def test_window_and_rolling_streams_split_and_restart(spark, sf0001, order):
    table = os.path.join(sf0001, "price_messages.parquet")
    folder, files = split_topic(spark, table, 4, order == "reversed", order == "by partition")
    work = tempfile.mkdtemp(prefix="stream-run-")
    half = len(files) // 2
    for chunk, base in ((files[:half], 0), (files[half:], 100)):
        src = feed(folder, chunk, base)
        records = read_topic_stream(spark, src, max_files_per_trigger=1)
        drain(windows.start_window_updates(records, work + "/topic", work + "/cp-w"))
        records = read_topic_stream(spark, src, max_files_per_trigger=1)
        drain(rolling.start_rolling_fanout(records, work + "/rt", work + "/rolling", work + "/cp-r"))
    assert_frames_match(windows.last_published(spark, work + "/topic"),
                        duckdb_frame(sf0001, tick_jobs.METRICS_ENVELOPE_SQL))
    assert_frames_match(rolling.read_rolling(spark, work + "/rolling"), duckdb_frame(sf0001, tick_jobs.ROLLING_METRICS_SQL))


def test_rolling_stream_reads_stored_ticks_only_for_late_ones(spark, monkeypatch):
    # Ticks made up for the test: one coin without a name, a record without a price, and every record twice.
    start = dt.datetime(2025, 6, 1, 23, 58, tzinfo=dt.timezone.utc)

    def record(i):
        tick = {"coin": [None, "a", "b"][i % 3], "price_usd": None if i == 7 else float(1 + i * i % 11)}
        return None, json.dumps(tick).encode(), "ticks", 0, i, start + dt.timedelta(seconds=5 * i), 0

    batches = [range(0, 20), range(30, 50), range(20, 30), range(50, 60)]
    folder = tempfile.mkdtemp(prefix="topic-late-")
    files = []
    for number, batch in enumerate(batches):
        spark.createDataFrame([record(i) for i in batch] * 2, TOPIC_RECORD).coalesce(1).write.parquet(f"{folder}/{number}")
        files += [f"{folder}/{number}/{name}" for name in os.listdir(f"{folder}/{number}") if name.endswith(".parquet")]
    revisions, again = rolling.revisions, []

    def watched(new, around, *rest):
        again.append(around is not None and around.count())
        return revisions(new, around, *rest)

    monkeypatch.setattr(rolling, "revisions", watched)
    source = feed(folder, files, 0)
    drain(rolling.start_rolling_fanout(read_topic_stream(spark, source, 1), folder + "/rt", folder + "/rolling", folder + "/cp"))
    assert again == [False, False, 20, False]
    ticks = decode_ticks(spark.read.parquet(source)).where("price_usd is not null").withColumnRenamed("price_usd", "price")
    want = rolling_metrics(ticks.select("coin", "price", "broker_ts", "partition", "offset"), drop_copies=True)
    found = rolling.read_rolling(spark, folder + "/rolling")
    assert_frames_match(found, want.select(found.columns).toPandas())


def test_upsert_and_archive_out_of_order(spark, sf0001):
    table = os.path.join(sf0001, "metric_messages.parquet")
    folder, files = split_topic(spark, table, 4, reverse=True)
    work = tempfile.mkdtemp(prefix="stream-run-")
    for chunk, base in ((files[:2], 0), (files[2:], 100)):
        src = feed(folder, chunk, base)
        drain(consumers.start_upsert(spark, read_topic_stream(spark, src, 1), work + "/up",
                                     work + "/cp-u"))
        drain(ticks.start_archive(read_topic_stream(spark, src, 1), work + "/arch", work + "/cp-a"))
        drain(consumers.start_metrics_consumer(read_topic_stream(spark, src, 1), work + "/log",
                                               work + "/cp-c"))
    up = consumers.read_upserted(spark, work + "/up").select(
        "coin", "window_start", "window_end", "avg_price", "min_price", "max_price", "volatility")
    assert_frames_match(up, duckdb_frame(sf0001, topic_jobs.METRICS_TOPIC_LATEST_SQL))
    arch = spark.read.parquet(work + "/arch")
    assert arch.count() == arch.select("partition", "offset").distinct().count()
    assert arch.count() == read_topic(spark, table).select("partition", "offset").distinct().count()
    log = spark.read.parquet(work + "/log")
    assert log.count() == arch.count()
    assert log.select("id").distinct().count() == log.count()


def test_upsert_loses_nothing_when_a_batch_fails_midway(spark, sf0001, monkeypatch):
    table = os.path.join(sf0001, "metric_messages.parquet")
    folder, files = split_topic(spark, table, 3)
    work = tempfile.mkdtemp(prefix="stream-run-")
    src = feed(folder, files, 0)

    def run():
        drain(consumers.start_upsert(spark, read_topic_stream(spark, src, 1), work + "/up", work + "/cp"))

    commit, calls = VersionedTable._commit, []

    def fail_once(self, versions):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("storage lost between the files and their record (made up for the test)")
        commit(self, versions)

    monkeypatch.setattr(VersionedTable, "_commit", fail_once)
    with pytest.raises(Exception, match="storage lost"):
        run()
    run()
    up = consumers.read_upserted(spark, work + "/up").select(
        "coin", "window_start", "window_end", "avg_price", "min_price", "max_price", "volatility")
    assert_frames_match(up, duckdb_frame(sf0001, topic_jobs.METRICS_TOPIC_LATEST_SQL))


def test_other_streams_split_and_restart(spark, sf0001):
    table = os.path.join(sf0001, "price_messages.parquet")
    folder, files = split_topic(spark, table, 4)
    work = tempfile.mkdtemp(prefix="stream-run-")
    for chunk, base in ((files[:2], 0), (files[2:], 100)):
        src = feed(folder, chunk, base)
        drain(windows.start_console(read_topic_stream(spark, src, 1), work + "/snap", work + "/cp-c"))
        drain(ticks.start_price_board(spark, read_topic_stream(spark, src, 1), work + "/board",
                                      work + "/cp-b"))
        drain(ticks.start_payload_dedup(read_topic_stream(spark, src, 1), work + "/dedup",
                                        work + "/cp-d"))
        drain(ticks.start_quarantine(read_topic_stream(spark, src, 1), work + "/quar", work + "/cp-q"))
    snap = spark.read.parquet(work + "/snap").selectExpr(
        "coin", "window.start as window_start", "window.end as window_end",
        "avg_price", "min_price", "max_price", "volatility")
    assert_frames_match(snap, duckdb_frame(sf0001, tick_jobs.WINDOW_METRICS_10M_SQL))
    assert_frames_match(ticks.read_board(spark, work + "/board").select(
        "coin", "ts", "price_usd", "partition", "offset"),
        duckdb_frame(sf0001, tick_jobs.COIN_LATEST_PRICE_SQL))
    assert_frames_match(spark.read.parquet(work + "/dedup"),
                        duckdb_frame(sf0001, tick_jobs.STREAM_TICK_DEDUP_SQL))
    assert_frames_match(spark.read.parquet(work + "/quar").select("partition", "offset", "reason", "raw"),
                        duckdb_frame(sf0001, tick_jobs.TICK_QUARANTINE_SQL))
