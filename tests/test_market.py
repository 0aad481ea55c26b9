"""Market overview, return correlation and the run schedule on hand-made rows (made up for the tests)."""
import datetime as dt
import random

import pytest

from tickwise.operators import candles, market
from tickwise.operators.asof import latest_before
from tickwise.operators.repair import missing_rows
from tickwise.plans import market_jobs, summary_jobs, tick_jobs, topic_jobs
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_summary_table

from .oracle import assert_frames_match, duckdb_frame

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 7, 1, tzinfo=UTC)


def ticks(spark, rows):
    """(coin, hours before AS_OF, price, market cap), in arrival order."""
    full = [(coin, AS_OF - dt.timedelta(hours=hours), AS_OF, 0, i, price, cap, None, None) for i, (coin, hours, price, cap) in enumerate(rows)]
    return spark.createDataFrame(full, "coin string, ts timestamp, broker_ts timestamp, partition int, offset bigint, "
                                       "price_usd double, market_cap bigint, volume bigint, change_24h double")


def test_overview_with_ties_and_missing_caps(spark):
    table = ticks(spark, [("a", 30, 8.0, 1), ("a", 24, 10.0, 1), ("a", 2, 30.0, 1), ("a", 1, 11.0, 1), ("a", 1, 12.0, 50),
                          ("b", 0, 3.0, 50), ("c", 5, 4.0, None), ("d", 24, 1.0, 99), ("e", 3, 2.0, 7), ("e", 40, 0.0, 7), ("f", -1, 5.0, 900)])
    found = {row.coin: (row.price, row.ticks, row.high, row.low, row.price_before, row.change, row.cap_rank)
             for row in market.overview(table, AS_OF, new_work_dir(spark, "overview")).collect()}
    assert found == {"a": (12.0, 3, 30.0, 11.0, 10.0, 20.0, 1), "b": (3.0, 1, 3.0, 3.0, None, None, 1),
                     "c": (4.0, 1, 4.0, 4.0, None, None, None), "e": (2.0, 1, 2.0, 2.0, 0.0, None, 3)}


def test_correlation_with_missing_days_and_equal_returns(spark):
    closes = {"a": [1, 2, 3, 6, 3, 3], "b": [2, 4, 6, 12, 6, 6], "flat": [1, 2, 4, 8, 16, 32], "gap": [1, 2, None, 3, 6, 3], "zero": [0, 1, 2, 0, 5, 1]}
    rows = [(coin, 24 * (6 - day) - 1, float(price), None) for coin, prices in closes.items() for day, price in enumerate(prices) if price is not None]
    returns = market.daily_returns(ticks(spark, rows))
    by_coin = {}
    for row in returns.collect():
        by_coin.setdefault(row.coin, []).append(row.change)
    assert sorted(by_coin["gap"]) == [-0.5, 1.0, 1.0] and len(by_coin["zero"]) == 3
    found = {(row.coin_a, row.coin_b): (row.days, row.correlation) for row in market.return_correlations(returns).collect()}
    assert found["a", "b"] == (5, pytest.approx(1.0)) and abs(found["a", "b"][1]) <= 1
    assert found["a", "flat"] == (5, None)
    assert found["a", "gap"][0] == 3 and ("gap", "zero") not in found
    assert all(a < b for a, b in found)


def test_each_scheduled_run_sees_what_was_stored_by_then(spark):
    def row(day, inserted, price, coin="a"):
        at = dt.datetime(2025, 6, day, 12, tzinfo=UTC)
        return coin, at, at, price, price, price, None, inserted

    rows = [row(1, dt.datetime(2025, 6, 1, 13, tzinfo=UTC), 1.0), row(1, dt.datetime(2025, 6, 1, 14, tzinfo=UTC), 3.0),
            row(1, dt.datetime(2025, 6, 2, tzinfo=UTC), 100.0),          # inserted at the very moment of the run: too late
            row(2, dt.datetime(2025, 6, 5, tzinfo=UTC), 100.0),          # the day's only row comes days late: that run is empty
            row(3, None, 100.0), row(3, dt.datetime(2025, 6, 3, 13, tzinfo=UTC), 5.0),
            row(3, dt.datetime(2025, 6, 3, 13, tzinfo=UTC), 5.0, None)]
    metrics = spark.createDataFrame(rows, "coin string, window_start timestamp, window_end timestamp, avg_price double, min_price double, "
                                          "max_price double, volatility double, inserted_at timestamp")
    path = new_work_dir(spark, "schedule")
    failed = summary_jobs.run_schedule(spark, metrics, path, dt.date(2025, 6, 2), dt.date(2025, 6, 5))
    assert failed == [dt.date(2025, 6, 3), dt.date(2025, 6, 5)]
    assert {tuple(r) for r in read_summary_table(spark, path).collect()} == {
        ("a", dt.date(2025, 6, 1), 2.0, 1.0, 3.0, None, 2), ("a", dt.date(2025, 6, 3), 5.0, 5.0, 5.0, None, 1)}


def test_as_of_join_equals_looking_back_row_by_row(spark):
    rng = random.Random(4)
    events = [(rng.choice(["hot"] * 8 + ["b", "c"]), rng.randrange(300), i) for i in range(900)] + [(None, 5, 900), ("b", None, 901)]
    moments = [(rng.choice(["hot"] * 8 + ["b", "new"]), rng.randrange(-5, 310), i) for i in range(400)] + [(None, 5, 400), ("hot", None, 401)]
    found = latest_before(spark.createDataFrame(moments, "coin string, at int, id int"), spark.createDataFrame(events, "coin string, at int, seq int"),
                          "coin", "at", ["seq"], "event", new_work_dir(spark, "asof"), ranges=11).collect()
    assert len(found) == len(moments)
    for row in found:
        before = [(at, seq) for coin, at, seq in events if coin is not None and coin == row.coin and None not in (at, row.at) and at <= row.at]
        assert (row.event and tuple(row.event)[1:]) == (max(before) if before else None)


def test_candles_repeat_the_last_price_where_the_feed_was_silent(spark):
    # Hours before AS_OF; the chart covers the last five.
    table = ticks(spark, [("a", 30, 7.0, 0), ("a", 2.5, 9.0, 0), ("a", 2.5, 8.0, 0), ("a", 2.2, 11.0, 0), ("b", 2, 1.0, 0), ("b", 0, 9.0, 0), ("c", 0.1, 5.0, 0)])
    found = {}
    for row in candles.hourly_candles(table, AS_OF - dt.timedelta(hours=5), AS_OF).orderBy("hour_start").collect():
        found.setdefault(row.coin, []).append((row.open, row.high, row.low, row.close, row.ticks))
    flat = (7.0, 7.0, 7.0, 7.0, 0)
    assert found == {"a": [flat, flat, (9.0, 11.0, 8.0, 11.0, 3), (11.0,) * 4 + (0,), (11.0,) * 4 + (0,)],
                     "b": [(1.0,) * 4 + (1,), (1.0,) * 4 + (0,)], "c": [(5.0,) * 4 + (1,)]}


def test_false_prices_leave_their_minute(spark):
    table = ticks(spark, [("a", 1, 2.0, 0), ("a", 1, 4.0, 0), ("a", 1, 2e6, 0), ("a", 2, 20.0, 0), ("a", 3, 0.1, 0), ("a", 4, 0.0, 0), ("a", 5, 2.0, 0), ("z", 1, 0.0, 0)])
    marked = candles.mark_false_prices(table, new_work_dir(spark, "false"))
    assert {row.usual_price for row in marked.where("coin = 'a'").collect()} == {2.0}
    found = {row.window_start.timestamp(): tuple(row)[2:] for row in candles.restated_minutes(marked).collect()}
    assert found == {(AS_OF - dt.timedelta(hours=1)).timestamp(): (1, pytest.approx(2000006 / 3), 3.0, 2.0, 4.0, pytest.approx(2 ** 0.5)),
                     (AS_OF - dt.timedelta(hours=3)).timestamp(): (1, 0.1, None, None, None, None),
                     (AS_OF - dt.timedelta(hours=4)).timestamp(): (1, 0.0, None, None, None, None)}


def test_missing_rows_count_copies_and_nulls(spark):
    def rows(*x):
        return spark.createDataFrame(x, "a string, b double")

    lost = missing_rows(rows(("x", 1.0), ("x", 1.0), ("x", 1.0), (None, None), (None, None), ("y", None)),
                        rows(("x", 1.0), (None, None), ("y", None), ("z", 2.0)), ["a", "b"])
    assert sorted(lost.collect(), key=str) == sorted([("x", 1.0), ("x", 1.0), (None, None)], key=str)


@pytest.mark.parametrize("job, sql", [
    (market_jobs.price_chart_candles, market_jobs.PRICE_CHART_CANDLES_SQL),
    (market_jobs.quote_feed_audit, market_jobs.QUOTE_FEED_AUDIT_SQL),
    (market_jobs.false_price_cleanup, market_jobs.FALSE_PRICE_CLEANUP_SQL),
    (market_jobs.market_overview_24h, market_jobs.MARKET_OVERVIEW_24H_SQL),
    (market_jobs.coin_return_correlation, market_jobs.COIN_RETURN_CORRELATION_SQL),
    (topic_jobs.responses_to_daily_summary, topic_jobs.RESPONSES_TO_DAILY_SUMMARY_SQL),
    (summary_jobs.daily_job_schedule, summary_jobs.DAILY_JOB_SCHEDULE_SQL),
    (tick_jobs.rolling_metrics_buckets, tick_jobs.ROLLING_METRICS_BUCKETS_SQL)])
def test_jobs_match_reference_sql(spark, sf0001, job, sql):
    assert_frames_match(job(spark, sf0001), duckdb_frame(sf0001, sql))
