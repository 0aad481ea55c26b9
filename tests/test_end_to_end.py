"""The whole flow, each stage reading what the previous one wrote:
landed responses -> tick topic -> window updates -> metrics topic -> metrics
table -> daily summary -> health check."""
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickwise.operators import daily, health
from tickwise.plans import topic_jobs
from tickwise.plans.summary_jobs import run_daily_job
from tickwise.sources.tables import read_metrics_table, read_responses_stream
from tickwise.sources.topics import read_topic_stream
from tickwise.streaming import consumers, ticks, windows
from tickwise.streaming.runner import drain

from .oracle import assert_frames_match


def test_responses_to_summary_and_health(spark, sf001):
    work = tempfile.mkdtemp(prefix="flow-")
    responses = read_responses_stream(spark, os.path.join(sf001, "market_responses.parquet"))
    drain(ticks.start_snapshot_ingest(responses, work + "/crypto_prices", work + "/cp1"))

    drain(windows.start_window_updates(read_topic_stream(spark, work + "/crypto_prices"),
                                       work + "/crypto_metrics", work + "/cp2"))
    published = windows.last_published(spark, work + "/crypto_metrics").drop("key")
    assert_frames_match(published, topic_jobs.snapshot_window_metrics(spark, sf001).toPandas())

    drain(consumers.start_metrics_consumer(read_topic_stream(spark, work + "/crypto_metrics"),
                                           work + "/metrics_log", work + "/cp3"))
    table = read_metrics_table(spark, work + "/metrics_log")
    assert table.count() == published.count()

    day = (table.where(F.col("coin").isNotNull()).select(daily.utc_date("window_start").alias("d"))
           .groupBy("d").count().orderBy(F.desc("count")).first().d)
    run_date = day + dt.timedelta(days=1)
    summary = run_daily_job(spark, table, work + "/daily_summaries", run_date)
    expected = daily.daily_rollup(published.where(daily.utc_date("window_start") == F.lit(day)))
    assert_frames_match(summary, expected.toPandas())

    last_insert = table.agg(F.max("inserted_at")).first()[0]
    # collect() gives a naive local time; go through the epoch to get UTC
    as_of = dt.datetime.fromtimestamp(last_insert.timestamp(), dt.timezone.utc)
    table.createOrReplaceTempView("flow_metrics")
    spark.read.parquet(work + "/daily_summaries").createOrReplaceTempView("flow_summaries")
    report = health.gated_report(spark, "flow_summaries", "flow_metrics", table,
                                 as_of + dt.timedelta(seconds=1),
                                 dt.timedelta(minutes=15), dt.timedelta(seconds=30))
    assert {r.check: r.status for r in report.collect()} == {
        "summary_table_exists": "pass", "metrics_table_exists": "pass",
        "metrics_freshness": "pass", "metrics_row_growth": "pass"}
