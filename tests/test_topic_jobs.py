import pytest

from tickwise.plans import topic_jobs as j

from .oracle import assert_frames_match, duckdb_frame

CASES = [
    (j.metrics_decode_mixed, j.METRICS_DECODE_MIXED_SQL),
    (j.metric_layout_split, j.METRIC_LAYOUT_SPLIT_SQL),
    (j.metrics_topic_latest, j.METRICS_TOPIC_LATEST_SQL),
    (j.csv_round_trip, j.CSV_ROUND_TRIP_SQL),
    (j.metrics_table_compaction, j.METRICS_TABLE_COMPACTION_SQL),
    (j.snapshot_ingest_publish, j.SNAPSHOT_INGEST_PUBLISH_SQL),
    (j.snapshot_window_metrics, j.SNAPSHOT_WINDOW_METRICS_SQL),
    (j.snapshot_status_report, j.SNAPSHOT_STATUS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), duckdb_frame(sf001, sql))


def test_replay_rebuilds_one_row_per_window(spark, sf001):
    from tickwise.plans import tick_jobs
    got = j.window_metrics_replay(spark, sf001)
    assert got.select("id").distinct().count() == got.count()
    assert_frames_match(got.drop("id", "inserted_at"),
                        duckdb_frame(sf001, tick_jobs.WINDOW_METRICS_1M_SQL))
