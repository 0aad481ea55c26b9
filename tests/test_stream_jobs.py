import pytest

from tickwise.plans import stream_jobs as s
from tickwise.plans import tick_jobs, topic_jobs

from .oracle import assert_frames_match, duckdb_frame


def test_window_stream_equals_batch(spark, sf001):
    got = s.window_metrics_stream(spark, sf001)
    assert_frames_match(got, duckdb_frame(sf001, tick_jobs.METRICS_ENVELOPE_SQL))


def test_console_stream_equals_batch(spark, sf001):
    got = s.window_metrics_console(spark, sf001).selectExpr(
        "coin", "window.start as window_start", "window.end as window_end",
        "avg_price", "min_price", "max_price", "volatility")
    assert_frames_match(got, duckdb_frame(sf001, tick_jobs.WINDOW_METRICS_10M_SQL))


def test_rolling_stream_equals_batch(spark, sf001):
    assert_frames_match(s.rolling_metrics_stream(spark, sf001),
                        duckdb_frame(sf001, tick_jobs.ROLLING_METRICS_SQL))


def test_consumer_stream(spark, sf001):
    got = s.metrics_consumer_stream(spark, sf001)
    assert got.select("id").distinct().count() == got.count()
    assert_frames_match(got.drop("id", "inserted_at"),
                        duckdb_frame(sf001, topic_jobs.METRICS_DECODE_MIXED_SQL).drop(columns=["key"]))


def test_upsert_stream(spark, sf001):
    assert_frames_match(s.metrics_topic_upsert_stream(spark, sf001),
                        duckdb_frame(sf001, topic_jobs.METRICS_TOPIC_LATEST_SQL))


def test_archive_and_dedup_streams(spark, sf001):
    archive = s.tick_topic_archive(spark, sf001)
    assert archive.count() == archive.select("partition", "offset").distinct().count()
    assert archive.count() == tick_jobs.tick_parse(spark, sf001).count()
    dedup = s.stream_tick_dedup(spark, sf001)
    expected = duckdb_frame(sf001, "SELECT count(*) AS n FROM (SELECT DISTINCT key, value FROM "
                                   "price_messages WHERE value IS NOT NULL)")
    assert dedup.count() == int(expected.n[0])


def test_other_streams_run(spark, sf001):
    board = s.coin_price_board_stream(spark, sf001)
    assert_frames_match(board, duckdb_frame(sf001, tick_jobs.COIN_LATEST_PRICE_SQL))
    assert_frames_match(s.tick_quarantine_stream(spark, sf001),
                        duckdb_frame(sf001, tick_jobs.TICK_QUARANTINE_SQL))
    assert s.stream_watermarked_windows(spark, sf001).count() > 0
    snap = s.snapshot_ingest_stream(spark, sf001)
    assert snap.count() == duckdb_frame(sf001, "WITH " + topic_jobs._SNAPSHOT_TICKS_SQL
                                        + " SELECT count(*) AS n FROM snap").n[0]


def test_long_running_trigger(spark, sf0001):
    import os
    import tempfile

    from tickwise.sources.topics import read_topic_stream
    from tickwise.streaming import windows
    from tickwise.streaming.runner import CONTINUOUS_MICRO_BATCHES

    work = tempfile.mkdtemp(prefix="long-run-")
    stream = read_topic_stream(spark, os.path.join(sf0001, "price_messages.parquet"))
    query = windows.start_window_updates(stream, work + "/topic", work + "/cp",
                                         trigger=CONTINUOUS_MICRO_BATCHES)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_frames_match(windows.last_published(spark, work + "/topic"),
                        duckdb_frame(sf0001, tick_jobs.METRICS_ENVELOPE_SQL))
