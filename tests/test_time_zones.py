"""Results do not depend on the session time zone: days, windows and time text are UTC."""
import pytest

from tickwise.plans import health_jobs, metrics_jobs, tick_jobs, topic_jobs

JOBS = [tick_jobs.tick_parse, tick_jobs.window_metrics_1d, metrics_jobs.daily_summary,
        metrics_jobs.previous_day_extract, topic_jobs.snapshot_ingest_publish,
        topic_jobs.csv_round_trip, health_jobs.health_history]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, sf0001, job):
    def rows():
        return sorted(tuple("" if v is None else repr(v) for v in r) for r in job(spark, sf0001).collect())
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
