"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (``upward``) or smaller neighbours with the smallest one around it.

    Edges run from the larger node ``a`` to the smaller node ``b``.
    """
    if upward:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        return edges.join(least, "b").select("a", F.col("low").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a")
    return moved.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
        least.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b), the component being its smallest node.

    Alternates between hanging larger and smaller neighbours on the smallest
    node, which ends in a star per component after few rounds also for long
    chains. Each round is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = _to_smallest(_to_smallest(now, True), False).distinct().checkpoint()
        total = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if total == mark:
            break
        mark = total
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
