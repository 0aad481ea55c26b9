"""Metrics-topic decoding and health replay on hand-made rows (made up for the test)."""
import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators.health import check_history
from tickwise.operators.metrics_wire import decode_window_metrics, layout

UTC = dt.timezone.utc

VALUES = [
    '{"coin":"a","window_start":"2025-06-01T00:01:00.000Z","window_end":"2025-06-01T00:02:00.000Z",'
    '"avg_price":2,"min_price":1.5,"max_price":2.5}',
    '{"coin":"a","price":99,"pct_change":-0.1,"rolling_avg":103,"volatility":6.08}',
    '{"coin":"b","window_start":"2025-06-01T00:01:00.000Z","window_end":"2025-06-01T00:02:00.000Z","avg_price":"x"',
    '{"unexpected":true}',
    None,
]


def records(spark):
    rows = [(b"a" if i == 0 else None, None if v is None else v.encode(), "crypto_metrics", 0, i,
             dt.datetime(2025, 6, 1, 0, 2, tzinfo=UTC), 1) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def test_decode_and_layout(spark):
    recs = records(spark)
    got = {r.offset: r for r in decode_window_metrics(recs).collect()}
    assert got[0].key == "a" and got[0].avg_price == 2.0 and got[0].volatility is None
    assert got[0].window_start.timestamp() == dt.datetime(2025, 6, 1, 0, 1, tzinfo=UTC).timestamp()
    assert (got[1].coin, got[1].volatility, got[1].avg_price, got[1].window_start) == ("a", 6.08, None, None)
    assert all(getattr(got[2], f) is None for f in ("coin", "window_start", "avg_price"))
    layouts = {r.offset: r.layout for r in recs.select("offset", layout(F.col("value")).alias("layout")).collect()}
    assert layouts == {0: "window", 1: "rolling", 2: "junk", 3: "other", 4: "junk"}


def test_history_edges(spark):
    first = dt.datetime(2025, 6, 1, 0, 15, tzinfo=UTC)
    inserts = [
        first - dt.timedelta(minutes=15),                # on the lower edge of slot 0: counts
        first - dt.timedelta(minutes=15, microseconds=1),  # just before: counts nowhere in range
        first,                                           # on slot 0 and lower edge of slot 1
        first + dt.timedelta(minutes=15) - dt.timedelta(seconds=30),   # growth edge of slot 1: excluded
        first + dt.timedelta(minutes=15) - dt.timedelta(seconds=29),   # inside growth window of slot 1
        None,
    ]
    table = spark.createDataFrame([(t,) for t in inserts], "inserted_at timestamp")
    rows = {r.as_of.timestamp(): r for r in check_history(
        spark, table, first, first + dt.timedelta(minutes=30), dt.timedelta(minutes=15),
        dt.timedelta(minutes=15), dt.timedelta(seconds=30)).collect()}
    s0, s1, s2 = (first + dt.timedelta(minutes=15 * k) for k in range(3))
    assert (rows[s0.timestamp()].fresh_rows, rows[s0.timestamp()].growth_rows) == (2, 1)
    assert (rows[s1.timestamp()].fresh_rows, rows[s1.timestamp()].growth_rows) == (3, 1)
    assert rows[s2.timestamp()].fresh_rows == 0 and rows[s2.timestamp()].growth_status == "skipped"
    assert rows[s2.timestamp()].growth_rows is None
