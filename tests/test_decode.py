"""Tick payload decoding on hand-made odd payloads (all rows are made up for the test)."""
import datetime as dt

from tickwise.operators.ticks import decode_ticks, quarantine

UTC = dt.timezone.utc

PAYLOADS = [
    ('{"coin":"a","price_usd":1.5,"market_cap":3,"volume":4,"change_24h":-1,"timestamp":"2025-06-01 00:00:01.5"}',
     ("a", 1.5, 3, 4, -1.0, "2025-06-01 00:00:01.5", dt.datetime(2025, 6, 1, 0, 0, 1, 500000, tzinfo=UTC))),
    ('{"coin":"b","price_usd":"1.5","volume":2.0,"timestamp":"2025-06-01T00:00:02Z","x":{"y":1}}',
     ("b", None, None, None, None, "2025-06-01T00:00:02Z", dt.datetime(2025, 6, 1, 0, 0, 2, tzinfo=UTC))),
    ('{"coin":7,"price_usd":2,"timestamp":"x"}', (None, 2.0, None, None, None, "x", None)),
    ('{"coin":" C ","timestamp":"2025-02-30 00:00:00"}', (" C ", None, None, None, None, "2025-02-30 00:00:00", None)),
    ('{"coin":"d","price_usd":"NaN","timestamp":null}', ("d", None, None, None, None, None, None)),
    ('{"coin":"e"} trailing', (None,) * 7),
    ('{"coin":"e","price_usd":1', (None,) * 7),
    ('[{"coin":"f"}]', (None,) * 7),
    ('null', (None,) * 7),
    ('', (None,) * 7),
    ('plain text', (None,) * 7),
    (None, (None,) * 7),
    ("{'coin':'a','price_usd':1.5}", (None,) * 7),
    ('{"coin":"a\tb","price_usd":1.5}', (None,) * 7),
    ('{"coin":"a"}]', (None,) * 7),
    ('{"coin":"g","volume":99999999999999999999,"market_cap":-5}', ("g", None, -5, None, None, None, None)),
    ('{"coin":"h","timestamp":"2025-06-01 00:00:03.1234567"}', ("h", None, None, None, None, "2025-06-01 00:00:03.1234567", None)),
]


def records(spark, payloads):
    rows = [(None, None if p is None else p.encode(), "t", 0, i, dt.datetime(2025, 6, 1, tzinfo=UTC), 1)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def test_decode_odd_payloads(spark):
    got = {r.offset: r for r in decode_ticks(records(spark, [p for p, _ in PAYLOADS])).collect()}
    for i, (_, want) in enumerate(PAYLOADS):
        r = got[i]
        # collect() gives naive local times; compare instants
        ts = None if r.ts is None else r.ts.timestamp()
        want_ts = None if want[6] is None else want[6].timestamp()
        assert (r.coin, r.price_usd, r.market_cap, r.volume, r.change_24h, r.timestamp, ts) == \
            want[:6] + (want_ts,), i


def test_quarantine_reasons(spark):
    reasons = {r.offset: r.reason for r in quarantine(records(spark, [p for p, _ in PAYLOADS])).collect()}
    assert 0 not in reasons and reasons[1] == "no_price"
    assert reasons[2] == "bad_time" and reasons[3] == "bad_time"
    assert reasons[4] == "no_time"
    assert all(reasons[i] == "not_json" for i in range(5, 15))
    assert reasons[15] == "no_time"
