from tickwise.plans import tick_jobs

from .oracle import assert_frames_match, duckdb_frame


def test_tick_parse_matches_sql(spark, sf001):
    assert_frames_match(tick_jobs.tick_parse(spark, sf001),
                        duckdb_frame(sf001, tick_jobs.TICK_PARSE_SQL))


def test_window_metrics_match_sql(spark, sf001):
    for job, sql in [(tick_jobs.window_metrics_1m, tick_jobs.WINDOW_METRICS_1M_SQL),
                     (tick_jobs.window_metrics_10m, tick_jobs.WINDOW_METRICS_10M_SQL),
                     (tick_jobs.window_metrics_1d, tick_jobs.WINDOW_METRICS_1D_SQL)]:
        assert_frames_match(job(spark, sf001), duckdb_frame(sf001, sql))


def test_rolling_metrics_match_sql(spark, sf001):
    assert_frames_match(tick_jobs.rolling_metrics(spark, sf001),
                        duckdb_frame(sf001, tick_jobs.ROLLING_METRICS_SQL))
    assert_frames_match(tick_jobs.tick_pct_change(spark, sf001),
                        duckdb_frame(sf001, tick_jobs.TICK_PCT_CHANGE_SQL))
