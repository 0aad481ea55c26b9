import pytest

from tickwise.plans import metrics_jobs as m

from .oracle import assert_frames_match, duckdb_frame

CASES = [
    (m.previous_day_extract, m.PREVIOUS_DAY_EXTRACT_SQL),
    (m.daily_summary, m.DAILY_SUMMARY_SQL),
    (m.latest_window_revision, m.LATEST_WINDOW_REVISION_SQL),
    (m.daily_summary_latest_revisions, m.DAILY_SUMMARY_LATEST_REVISIONS_SQL),
    (m.window_revision_counts, m.WINDOW_REVISION_COUNTS_SQL),
    (m.revision_bias_report, m.REVISION_BIAS_REPORT_SQL),
    (m.metrics_row_count, m.METRICS_ROW_COUNT_SQL),
    (m.metrics_coin_staleness, m.METRICS_COIN_STALENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metrics_job_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), duckdb_frame(sf001, sql))
