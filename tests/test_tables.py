import datetime as dt
import os

from pyspark.sql import functions as F

from tickwise.operators.revisions import compact
from tickwise.sources.tables import (create_metrics_table, replace_table_content,
                                     reset_metrics_table)

UTC = dt.timezone.utc


def _rows(spark):
    t0 = dt.datetime(2025, 6, 1, 0, 0, tzinfo=UTC)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "a", t0, t0 + m, 1.0, 1.0, 1.0, None, t0 + m),
        (2, "a", t0, t0 + m, 2.0, 1.0, 3.0, 1.4, t0 + 5 * m),      # later revision wins
        (3, "a", t0, t0 + m, 9.0, 9.0, 9.0, None, None),            # no insert time: earliest
        (4, None, t0, t0 + m, 5.0, 5.0, 5.0, None, t0 + m),         # NULL coin is its own group
        (5, "b", None, None, None, None, None, 0.5, t0),            # rolling-layout row, kept
        (6, "b", None, None, None, None, None, 0.5, t0),
    ]
    return spark.createDataFrame(rows, "id bigint, coin string, window_start timestamp, "
                                       "window_end timestamp, avg_price double, min_price double, "
                                       "max_price double, volatility double, inserted_at timestamp")


def test_compaction_swaps_content_and_is_idempotent(spark, tmp_path):
    base = str(tmp_path / "metrics")
    create_metrics_table(spark, "metrics_swap_test", base + "/initial")
    _rows(spark).write.mode("append").parquet(base + "/initial")
    spark.catalog.refreshTable("metrics_swap_test")
    replace_table_content(spark, "metrics_swap_test", compact(spark.table("metrics_swap_test")), base)
    first = sorted(r.id for r in spark.table("metrics_swap_test").collect())
    assert first == [2, 4, 5, 6]
    replace_table_content(spark, "metrics_swap_test", compact(spark.table("metrics_swap_test")), base)
    assert sorted(r.id for r in spark.table("metrics_swap_test").collect()) == first
    # the original version folder is untouched
    assert os.listdir(base + "/initial")


def test_reset_creates_an_empty_table_without_deleting_files(spark, tmp_path):
    base = str(tmp_path / "metrics")
    create_metrics_table(spark, "metrics_reset_test", base + "/initial")
    _rows(spark).write.mode("append").parquet(base + "/initial")
    reset_metrics_table(spark, "metrics_reset_test", base)
    assert spark.table("metrics_reset_test").count() == 0
    assert any(f.endswith(".parquet") for f in os.listdir(base + "/initial"))


def test_scale_conf_sizes_shuffles():
    from tickwise.session import scale_conf
    assert scale_conf(0, 8)["spark.sql.shuffle.partitions"] == "8"
    big = int(scale_conf(6 * 2 ** 40, 4000)["spark.sql.shuffle.partitions"])
    assert big == 6 * 2 ** 40 // (256 * 2 ** 20)


def test_latest_revision_ties_and_revision_span(spark):
    from tickwise.operators.revisions import latest_revisions, revision_counts
    t0 = dt.datetime(2025, 6, 1, 0, 0, tzinfo=UTC)
    m = dt.timedelta(minutes=1)
    rows = [
        (7, "a", t0, t0 + m, 1.0, 1.0, 1.0, None, t0 + 2 * m),
        (8, "a", t0, t0 + m, 2.0, 2.0, 2.0, None, t0 + 2 * m),    # same insert time: larger id wins
        (3, "a", t0, t0 + m, 3.0, 3.0, 3.0, None, None),           # no insert time: earliest
        (9, "b", t0, None, 4.0, 4.0, 4.0, None, t0 + 3 * m),       # a revision without its end
        (10, "b", t0, t0 + m, 5.0, 5.0, 5.0, None, t0 + 90 * dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, coin string, window_start timestamp, "
                                     "window_end timestamp, avg_price double, min_price double, "
                                     "max_price double, volatility double, inserted_at timestamp")
    assert sorted(r.id for r in latest_revisions(df).collect()) == [8, 9]
    counts = {r.coin: r for r in revision_counts(df).collect()}
    assert counts["a"].revisions == 3 and counts["a"].revision_span_s == 60.0
    # the window's known end is used even though the latest revision lacks it
    assert counts["b"].revisions == 2 and counts["b"].revision_span_s == 120.0
