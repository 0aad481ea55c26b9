"""Random tick payloads: the Spark decoder against a plain-Python statement of the rules.

Payloads are generated for the test; none comes from real data.
"""
import datetime as dt
import json
import random
import re

from tickwise.operators.ticks import decode_ticks

TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$")
INT_MAX = 2 ** 63 - 1


def expected(text):
    """The decoding rules, stated directly with Python's json module."""
    none = (None,) * 7
    if text is None or text.strip() == "":
        return none
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return none
    if not isinstance(obj, dict):
        return none

    def string(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def double(k):
        v = obj.get(k)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def integer(k):
        v = obj.get(k)
        ok = isinstance(v, int) and not isinstance(v, bool) and -INT_MAX - 1 <= v <= INT_MAX
        return v if ok else None

    stamp = string("timestamp")
    ts = None
    if stamp is not None and TIME_RE.match(stamp):
        try:
            ts = dt.datetime.fromisoformat(stamp.rstrip("Z").replace("T", " ")).replace(
                tzinfo=dt.timezone.utc).timestamp()
        except ValueError:
            ts = None
    return (string("coin"), double("price_usd"), integer("market_cap"), integer("volume"),
            double("change_24h"), stamp, ts)


def random_value(rnd):
    return rnd.choice([
        None, "abc", " Ab ", "", "1.5", 0, -3, 7, 2 ** 70, 1.25, -0.5, 1e-7, 3.0, True, False,
        [1, 2], {"x": 1}, "2025-06-01 10:00:00", "2025-06-01T10:00:00.123456Z",
        "2025-13-01 00:00:00", "2025-06-01 10:00:00.1234567", "NaT", "x"])


def random_payload(rnd):
    obj = {}
    for key in ["coin", "price_usd", "market_cap", "volume", "change_24h", "timestamp", "extra"]:
        if rnd.random() < 0.8:
            obj[key] = random_value(rnd)
    text = json.dumps(obj, separators=rnd.choice([(",", ":"), (", ", ": ")]))
    damage = rnd.random()
    if damage < 0.1:
        text = text[: rnd.randrange(len(text))]
    elif damage < 0.15:
        text = text + rnd.choice([" x", "}", ",{}", "  \n"])
    elif damage < 0.2:
        text = rnd.choice(["null", "[]", "[" + text + "]", "42", '"s"', "ping"])
    return text


def test_decoder_matches_rules_on_random_payloads(spark):
    rnd = random.Random(11)
    payloads = [random_payload(rnd) for _ in range(3000)] + [None]
    rows = [(None, None if p is None else p.encode(), "t", 0, i, dt.datetime(2025, 6, 1), 1)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    got = {r.offset: r for r in decode_ticks(df).collect()}
    bad = []
    for i, p in enumerate(payloads):
        r = got[i]
        ts = None if r.ts is None else r.ts.timestamp()
        row = (r.coin, r.price_usd, r.market_cap, r.volume, r.change_24h, r.timestamp, ts)
        if row != expected(p):
            bad.append((p, row, expected(p)))
    assert not bad, bad[:5]
