"""Finding what a table lacks by comparing contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_rows(expected: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Contents that ``expected`` holds more often than ``stored``, as often as they are missing.

    NULL equals NULL. Both sides are counted in one aggregate that merges per
    task before the shuffle, so one content that makes up much of the topic (such
    as unreadable records) costs no more than any other.
    """
    both = expected.select(*columns, F.lit(1).alias("n")).unionByName(stored.select(*columns, F.lit(-1).alias("n")))
    lacking = both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 0")
    return lacking.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")).drop("copy")
