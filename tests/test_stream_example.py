"""Update mode, lateness, watermark and restart on a hand-made tick sequence.

The ticks are made up for the test: one coin, one micro-batch per file.
"""
import datetime as dt
import json
import os
import tempfile

from tickwise.sources.topics import read_topic_stream
from tickwise.streaming import windows
from tickwise.streaming.runner import drain

UTC = dt.timezone.utc
BATCHES = [
    [("00:00:00", 10.0)],
    [("00:00:30", 20.0), ("00:01:00", 30.0)],
    [("00:10:00", 40.0)],
    [("00:10:30", 40.0)],
    [("00:00:59.999999", 60.0)],   # late
    [("00:01:10", 50.0)],          # after the restart
]


def write_batch(spark, folder, index, ticks):
    rows = []
    for j, (clock, price) in enumerate(ticks):
        payload = {"coin": "a", "price_usd": price, "market_cap": None, "volume": None,
                   "change_24h": None, "timestamp": f"2024-01-01 {clock}"}
        rows.append((None, json.dumps(payload).encode(), "crypto_prices", 0, index * 10 + j,
                     dt.datetime(2024, 1, 1, 1, index, tzinfo=UTC), 1))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    out = os.path.join(folder, f"stage-{index}")
    df.coalesce(1).write.parquet(out)
    name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    target = os.path.join(folder, "source", f"batch-{index:03d}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(os.path.join(out, name), target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def run_until(spark, folder, work, upto):
    src = os.path.join(folder, "source")
    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    drain(windows.start_window_updates(stream, work + "/topic", work + "/cp-u"))
    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    drain(windows.start_watermarked(stream, work + "/wm", work + "/cp-w"))


def test_update_mode_lateness_watermark_restart(spark):
    folder = tempfile.mkdtemp(prefix="example-")
    work = tempfile.mkdtemp(prefix="example-run-")
    for i in range(5):
        write_batch(spark, folder, i, BATCHES[i])
    run_until(spark, folder, work, 4)
    write_batch(spark, folder, 5, BATCHES[5])
    run_until(spark, folder, work, 5)

    topic = spark.read.parquet(work + "/topic")
    per_batch = {}
    for r in windows.last_published(spark, work + "/topic").collect():
        per_batch[r.window_start.strftime("%H:%M")] = (
            r.avg_price, r.min_price, r.max_price,
            None if r.volatility is None else round(r.volatility, 6))
    assert per_batch == {"00:00": (30.0, 10.0, 60.0, 26.457513),
                         "00:01": (40.0, 30.0, 50.0, 14.142136),
                         "00:10": (40.0, 40.0, 40.0, 0.0)}
    # Update mode re-emits a window in every batch that touched it.
    emitted = sorted(r.batch_id for r in topic.collect())
    assert emitted == [0, 1, 1, 2, 3, 4, 5]

    closed = {r.window_start.strftime("%H:%M"): (r.avg_price, r.min_price, r.max_price,
                                                 None if r.volatility is None else round(r.volatility, 6))
              for r in spark.read.parquet(work + "/wm").collect()}
    # The 2-minute watermark closes 00:00 and 00:01 before the late ticks come;
    # 00:10 is still open at the end.
    assert closed == {"00:00": (15.0, 10.0, 20.0, 7.071068), "00:01": (30.0, 30.0, 30.0, None)}


def test_console_prints_every_window_of_each_batch(spark, capfd):
    folder = tempfile.mkdtemp(prefix="console-")
    work = tempfile.mkdtemp(prefix="console-run-")
    write_batch(spark, folder, 0, BATCHES[0] + BATCHES[1])
    stream = read_topic_stream(spark, os.path.join(folder, "source"))
    query = windows.start_console(stream, None, work + "/cp")
    drain(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3
    printed = [line for line in capfd.readouterr().out.splitlines() if line.startswith("Row(start=")]
    assert len(printed) == 1 and printed[0].endswith("| a | 20.0 | 10.0 | 30.0 | 10.0")
