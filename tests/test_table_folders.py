"""Tables kept as folders of part files, given as URIs, and tables that are missing."""

import os
import tempfile

from pyspark.sql import functions as F

from tickwise.functions.json import decode_into, is_json_object
from tickwise.operators.snapshots import is_json_array
from tickwise.plans import health_jobs, stream_jobs
from tickwise.schemas import TICK


def test_streams_read_every_part_of_a_folder_uri(spark, sf0001):
    folder = "file://" + tempfile.mkdtemp(prefix="table-folder-")
    records = spark.read.parquet(os.path.join(sf0001, "price_messages.parquet"))
    records.repartition(3).write.parquet(f"{folder}/price_messages.parquet")
    archived = stream_jobs.tick_topic_archive(spark, folder)
    assert archived.count() == records.select("partition", "offset").distinct().count()


def test_missing_table_fails_the_check_and_skips_the_rest(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="one-table-")
    spark.read.parquet(os.path.join(sf0001, "metrics_log.parquet")).write.parquet(f"{folder}/metrics_log.parquet")
    found = {row.check: (row.status, row.observed) for row in health_jobs.health_check_job(spark, folder).collect()}
    assert found == {"summary_table_exists": ("fail", 0), "metrics_table_exists": ("pass", 1),
                     "metrics_freshness": ("skipped", None), "metrics_row_growth": ("skipped", None)}


def test_text_behind_a_closing_bracket_is_not_json(spark):
    # Made-up payloads: each closes one bracket too many.
    rows = spark.createDataFrame([('{"coin":"a"}]}',), ('{"coin":"a"}] }',), ('{"coin":"a"}',)], "text string")
    decoded = decode_into(rows, F.col("text"), TICK).select("coin", is_json_object(F.col("text")).alias("ok")).collect()
    assert [(row.coin, row.ok) for row in decoded] == [(None, False), (None, False), ("a", True)]
    arrays = spark.createDataFrame([('[{"id":"a"}] ]',), ("[]",)], "text string")
    assert [row[0] for row in arrays.select(is_json_array(F.col("text"))).collect()] == [False, True]
