"""Numbers rows in order without sorting them in one task.

Rows are first written in ranges of about equal row count. Places are counted
within each range, and what lies in earlier ranges is added. A group that holds
most of the rows is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import stored


def in_ranges(rows: DataFrame, order: list[str | Column], path: str, ranges: int | None = None) -> DataFrame:
    """``rows`` stored in ranges of ``order``; adds ``part``, the range's number, which rises with the order.

    Rows equal in ``order`` share a range. Spark samples these columns to place
    the bounds, so keep them short.
    """
    dealt = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    return stored(dealt.withColumn("part", F.spark_partition_id()), path)


def place_in_group(ranged: DataFrame, group: list[str], order: list[str | Column], into: str = "place",
                   ties: bool = False) -> DataFrame:
    """Adds each row's place, from 1, among its group's rows; with ``ties``, equal rows share the first one's place.

    ``ranged`` comes from ``in_ranges`` by the group and then by columns that
    agree with ``order``. Without a group, all rows are numbered. Rows with a
    null group column are numbered only within their range.
    """
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*group, "part").agg(F.count("*").alias("_rows"))
    # A range's first group alone can have rows in earlier ranges, so there is at most one row a range.
    earlier = sizes.select(*group, "part", F.sum("_rows").over(before).alias("_before")).filter("_before is not null")
    within = Window.partitionBy(*group, "part").orderBy(*order)
    place = F.rank() if ties else F.row_number()
    return (ranged.withColumn(into, place.over(within).cast("long"))
            .join(F.broadcast(earlier), [*group, "part"], "left")
            .withColumn(into, F.col(into) + F.coalesce("_before", F.lit(0))).drop("_before"))
