import datetime as dt

import pytest

from tickwise.operators import daily, health
from tickwise.plans import health_jobs as h
from tickwise.plans import summary_jobs as s

from .oracle import assert_frames_match, duckdb_frame

CASES = [
    (s.daily_summary_job, s.DAILY_SUMMARY_JOB_SQL),
    (s.daily_summary_load, s.DAILY_SUMMARY_LOAD_SQL),
    (s.daily_summary_upsert, s.DAILY_SUMMARY_UPSERT_SQL),
    (s.daily_summary_backfill, s.DAILY_SUMMARY_BACKFILL_SQL),
    (s.summary_duplicate_days, s.SUMMARY_DUPLICATE_DAYS_SQL),
    (s.daily_summary_compare, s.DAILY_SUMMARY_COMPARE_SQL),
    (h.health_freshness, h.HEALTH_FRESHNESS_SQL),
    (h.health_row_growth, h.HEALTH_ROW_GROWTH_SQL),
    (h.health_tables_exist, h.HEALTH_TABLES_EXIST_SQL),
    (h.health_check_job, h.HEALTH_CHECK_JOB_SQL),
    (h.health_history, h.HEALTH_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), duckdb_frame(sf001, sql))


def _metric(spark, rows):
    return spark.createDataFrame(rows, "id bigint, coin string, window_start timestamp, "
                                 "window_end timestamp, avg_price double, min_price double, "
                                 "max_price double, volatility double, inserted_at timestamp")


def test_empty_day_fails_without_writing(spark, tmp_path):
    utc = dt.timezone.utc
    metrics = _metric(spark, [(1, "a", dt.datetime(2024, 1, 1, 0, 0, tzinfo=utc),
                               dt.datetime(2024, 1, 1, 0, 1, tzinfo=utc), 1.0, 1.0, 1.0, None,
                               dt.datetime(2024, 1, 1, 0, 1, tzinfo=utc))])
    table = str(tmp_path / "summary")
    with pytest.raises(daily.EmptyExtract):
        s.run_daily_job(spark, metrics, table, run_date=dt.date(2024, 1, 5))
    assert not (tmp_path / "summary").exists()


def test_previous_day_bounds_and_null_volatility(spark, tmp_path):
    utc = dt.timezone.utc
    starts = [dt.datetime(2023, 12, 31, 23, 59, tzinfo=utc), dt.datetime(2024, 1, 1, 0, 0, tzinfo=utc),
              dt.datetime(2024, 1, 1, 23, 59, tzinfo=utc), dt.datetime(2024, 1, 2, 0, 0, tzinfo=utc)]
    rows = [(i, "a", t, t + dt.timedelta(minutes=1), float(i), float(i), float(i), None, t)
            for i, t in enumerate(starts)]
    rows.append((9, None, starts[1], starts[1], 5.0, 5.0, 5.0, 1.0, starts[1]))
    out = s.run_daily_job(spark, _metric(spark, rows), str(tmp_path / "t"), run_date=dt.date(2024, 1, 2))
    got = out.collect()
    assert len(got) == 1 and got[0].coin == "a"
    assert got[0].number_of_windows == 2 and got[0].avg_price == 1.5
    assert got[0].avg_volatility is None


def test_gating_when_a_table_is_missing(spark, sf001):
    report = health.gated_report(spark, "no_such_summary_table", "no_such_metrics_table", None,
                                 dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
                                 dt.timedelta(minutes=15), dt.timedelta(seconds=30))
    rows = {r.check: (r.status, r.observed) for r in report.collect()}
    assert rows["summary_table_exists"] == ("fail", 0)
    assert rows["metrics_freshness"] == ("skipped", None)
    assert rows["metrics_row_growth"] == ("skipped", None)


def _summary(spark, rows):
    return spark.createDataFrame(rows, "coin string, summary_date date, avg_price double, "
                                       "min_price double, max_price double, "
                                       "avg_volatility double, number_of_windows bigint")


def test_compare_statuses_and_duplicate_days(spark):
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    stored = _summary(spark, [
        ("a", d1, 10.0, 9.0, 11.0, None, 5),
        ("a", d1, 10.0, 9.0, 11.0, None, 5),            # identical rerun copy
        ("b", d1, 20.0, 19.0, 21.0, 1.0, 3),
        ("b", d1, 25.0, 19.0, 21.0, 1.0, 4),            # most windows wins
        ("c", d1, 1.0, 1.0, 1.0, None, 1),              # not in the fresh rollup
    ])
    fresh = _summary(spark, [
        ("a", d1, 10.0 * (1 + 1e-12), 9.0, 11.0, None, 5),   # equal within 1e-9
        ("b", d1, 25.0, 19.0, 21.0, 2.0, 4),                 # volatility differs
        ("d", d2, 3.0, 3.0, 3.0, None, 2),                   # not stored
    ])
    got = {(r.coin, r.summary_date): (r.status, r.stored_windows, r.fresh_windows)
           for r in daily.compare_summaries(stored, fresh).collect()}
    assert got == {("a", d1): ("same", 5, 5), ("b", d1): ("differs", 4, 4),
                   ("c", d1): ("extra", 1, None), ("d", d2): ("missing", None, 2)}
    dups = {r.coin: (r.copies, r.distinct_versions, r.agree)
            for r in daily.duplicate_days(stored).collect()}
    assert dups == {"a": (2, 1, True), "b": (2, 2, False)}
