"""Physical plans: filters reach the scan, columns are pruned, Python stays out."""
import datetime as dt

from tickwise.operators import daily
from tickwise.plans import metrics_jobs, tick_jobs
from tickwise.sources.tables import read_metrics_table


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_previous_day_filter_reaches_scan(spark, sf001):
    text = plan_text(metrics_jobs.previous_day_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in text
    assert "LessThan(window_start" in text
    assert "inserted_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_daily_rollup_reads_only_needed_columns(spark, sf001):
    read_schema = plan_text(metrics_jobs.daily_summary(spark, sf001)).split("ReadSchema:")[1].split("\n")[0]
    assert "inserted_at" not in read_schema and "id:" not in read_schema


def test_partitioned_metrics_table_prunes_days(spark, sf001, tmp_path):
    path = str(tmp_path / "metrics")
    table = read_metrics_table(spark, f"{sf001}/metrics_log.parquet")
    table.withColumn("window_date", daily.utc_date("window_start")).write.partitionBy(
        "window_date").parquet(path)
    text = plan_text(daily.previous_day(read_metrics_table(spark, path), dt.date(2025, 6, 15)))
    assert "PartitionFilters: [isnotnull(window_date" in text and "2025-06-14" in text


def test_batch_window_metrics_run_without_python(spark, sf001):
    for df in (tick_jobs.window_metrics_1m(spark, sf001), tick_jobs.rolling_metrics(spark, sf001),
               tick_jobs.tick_quality_report(spark, sf001)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_window_metrics_aggregate_is_partial(spark, sf001):
    text = plan_text(tick_jobs.window_metrics_1m(spark, sf001))
    assert "partial_avg" in text and "partial_stddev_samp" in text
