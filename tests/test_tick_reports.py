import math

import pytest

from tickwise.plans import tick_jobs as t

from .oracle import assert_frames_match, duckdb_frame

CASES = [
    (t.tick_lateness_report, t.TICK_LATENESS_REPORT_SQL),
    (t.tick_quality_report, t.TICK_QUALITY_REPORT_SQL),
    (t.coin_minute_coverage, t.COIN_MINUTE_COVERAGE_SQL),
    (t.coin_feed_gaps, t.COIN_FEED_GAPS_SQL),
    (t.coin_freshness, t.COIN_FRESHNESS_SQL),
    (t.coin_latest_price, t.COIN_LATEST_PRICE_SQL),
    (t.coin_spelling_variants, t.COIN_SPELLING_VARIANTS_SQL),
    (t.topic_offset_summary, t.TOPIC_OFFSET_SUMMARY_SQL),
    (t.tick_retry_dedup, t.TICK_RETRY_DEDUP_SQL),
    (t.tick_quarantine, t.TICK_QUARANTINE_SQL),
    (t.tick_publish_replay, t.TICK_PUBLISH_REPLAY_SQL),
    (t.metrics_envelope, t.METRICS_ENVELOPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tick_job_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), duckdb_frame(sf001, sql))


def test_quantiles_within_rank_error(spark, sf001):
    got = {(r.coin, r.tick_date): r for r in t.approx_daily_price_quantiles(spark, sf001).collect()}
    prices = {}
    for r in t.unique_ticks(spark, sf001, "coin", "ts", "price_usd").where(
            "coin is not null and ts is not null and price_usd is not null").collect():
        prices.setdefault((r.coin, r.ts.date()), []).append(r.price_usd)
    assert got.keys() == prices.keys()
    for k, values in prices.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.ticks == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_coins_within_error(spark, sf001):
    got = {r.tick_date: r for r in t.approx_distinct_coins_per_day(spark, sf001).collect()}
    exact = {}
    for r in t.unique_ticks(spark, sf001, "coin", "ts").where("ts is not null").collect():
        d = exact.setdefault(r.ts.date(), [0, set()])
        d[0] += 1
        if r.coin is not None:
            d[1].add(r.coin)
    assert got.keys() == exact.keys()
    for k, (n, coins) in exact.items():
        assert got[k].ticks == n
        assert abs(got[k].coins - len(coins)) <= 0.05 * len(coins)
