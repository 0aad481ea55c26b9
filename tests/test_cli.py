import os

import pytest

from tickwise.__main__ import commands, jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "window_metrics_1m" in listed and "daily_summary_job" in listed
    assert "window_metrics_stream" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_summary", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf0001, "metrics_log.parquet")).where(
        "coin is not null and window_start is not null").selectExpr(
        "coin", "to_date(window_start) as d").distinct().count()


def test_daily_job_takes_tables_and_run_date(spark, sf0001, tmp_path):
    metrics, summary = os.path.join(sf0001, "metrics_log.parquet"), str(tmp_path / "summary")
    assert main(["daily-job", metrics, summary, "--run-date", "2025-06-15"]) == 0
    days = {str(row.summary_date) for row in spark.read.parquet(summary).select("summary_date").distinct().collect()}
    assert days == {"2025-06-14"}
    assert main(["daily-job", metrics, summary, "--run-date", "2020-01-01"]) == 1


def test_health_check_takes_a_time_and_tables(spark, sf0001, capsys):
    spark.read.parquet(os.path.join(sf0001, "metrics_log.parquet")).createOrReplaceTempView("cli_metrics")
    last = spark.sql("select date_format(max(inserted_at), \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\") as t from cli_metrics").first().t
    names = ["--metrics-table", "cli_metrics", "--summary-table", "cli_metrics"]
    assert main(["health-check", *names, "--as-of", last]) == 0
    assert main(["health-check", *names, "--as-of", "2020-01-01"]) == 1
    assert "fail" in capsys.readouterr().out


def test_streams_that_write_tables_need_one():
    with pytest.raises(SystemExit):
        main(["stream", "rolling", "--servers", "x:1", "--checkpoint", "/c"])
    assert commands().parse_args(["stream", "windows", "--servers", "x:1", "--checkpoint", "/c"]).app == "windows"
