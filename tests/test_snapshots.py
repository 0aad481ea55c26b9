"""Snapshot ingestion on hand-made poll responses (made up for the test)."""
import datetime as dt

from tickwise.operators.snapshots import snapshot_ticks, status_counts, unique_responses

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=UTC)

RESPONSES = [
    (1, "p", 200, '[{"id":"a","current_price":10,"symbol":"x"},{"id":"b"}]', T0),
    (2, "p", 200, "[]", T0),
    (3, "p", 429, '{"error":"rate limited"}', T0),
    (4, "p", 200, None, T0),
    (5, "p", 200, '[{"id":"c","current_price":1.5', T0),                 # cut off
    (6, "p", 200, '[{"id":"d","current_price":"2.5","total_volume":3.5,"market_cap":7,'
                  '"price_change_percentage_24h":-1}, {"id":"d","current_price":2}]', T0),
    (6, "p", 200, '[{"id":"d","current_price":"2.5","total_volume":3.5,"market_cap":7,'
                  '"price_change_percentage_24h":-1}, {"id":"d","current_price":2}]', T0),  # landed twice
    (7, "q", 500, "<html>oops</html>", T0),
    (8, "r", 200, "[{'id':'a'}]", T0),                                   # not standard JSON
    (9, "r", 200, '[{"id":"a"},"{}"]', T0),                              # a string that looks like an object
    (10, "r", 200, '[{"id":"e","id":"f"}]', T0),
]


def frame(spark):
    return spark.createDataFrame(RESPONSES, "response_id bigint, poller string, status_code int, "
                                            "body string, fetched_at timestamp")


def test_snapshot_ticks(spark):
    rows = sorted((r.response_id, r.position, r.coin, r.price_usd, r.market_cap, r.volume,
                   r.change_24h, r.timestamp)
                  for r in snapshot_ticks(unique_responses(frame(spark))).collect())
    stamp = "2025-06-01 12:00:00.000000"
    assert rows == [
        (1, 0, "a", 10.0, None, None, None, stamp),
        (1, 1, "b", None, None, None, None, stamp),
        (6, 0, "d", None, 7, None, -1.0, stamp),
        (6, 1, "d", 2.0, None, None, None, stamp),
        (10, 0, "f", None, None, None, None, stamp),
    ]


def test_status_counts(spark):
    got = {(r.poller, r.status_code): (r.responses, r.quotes, r.priced_quotes, r.unreadable)
           for r in status_counts(unique_responses(frame(spark))).collect()}
    assert got == {("p", 200): (5, 4, 2, 2), ("p", 429): (1, 0, 0, 1), ("q", 500): (1, 0, 0, 1), ("r", 200): (3, 3, 0, 1)}
