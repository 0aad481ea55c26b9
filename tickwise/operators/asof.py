"""As-of join: what was known at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.numbering import in_ranges


def latest_before(moments: DataFrame, events: DataFrame, key: str, at: str, event_order: list[str], into: str, work: str,
                  ranges: int | None = None) -> DataFrame:
    """Adds to each row of ``moments`` the latest event of the same ``key`` at or before its time, as struct ``into``.

    Column ``at`` is the time on both sides; among events of equal time the last
    in ``event_order`` counts. A row without such an event gets null, as does one with a null key or time.

    Both sides are laid out together in ranges of key and time, about equal in
    size, so a key that holds most events is spread over many tasks. Each range
    looks back within itself and, for the key it begins with, takes over the last event of the ranges before.
    """
    event = F.struct(*events.columns)
    moment = F.struct(*moments.columns)
    there = F.col(key).isNotNull() & F.col(at).isNotNull()
    both = events.where(there).select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.lit(0).alias("side"), F.struct(*event_order).alias("order"), event.alias("event"),
        F.lit(None).cast(moments.schema).alias("moment")).unionByName(
        moments.where(there).select(
            F.col(key).alias("key"), F.col(at).alias("at"), F.lit(1).alias("side"),
            F.lit(None).cast(events.select(F.struct(*event_order).alias("x")).schema["x"].dataType).alias("order"),
            F.lit(None).cast(events.schema).alias("event"), moment.alias("moment")))
    ranged = in_ranges(both, ["key", "at", "side", "order"], work, ranges)

    parts = ranged.groupBy("key", "part").agg(F.max_by("event", F.when(F.col("side") == 0, F.struct("at", "order"))).alias("event"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A range's first key alone can have events in earlier ranges, so there is at most one row a range.
    earlier = parts.select("key", "part", F.last("event", ignorenulls=True).over(before).alias("earlier")).where("earlier is not null")
    so_far = Window.partitionBy("key", "part").orderBy("at", "side", "order").rowsBetween(Window.unboundedPreceding, 0)
    found = (ranged.withColumn("found", F.last("event", ignorenulls=True).over(so_far)).where("side = 1")
             .join(F.broadcast(earlier), ["key", "part"], "left"))
    rest = moments.where(~there).withColumn(into, F.lit(None).cast(events.schema))
    return found.select("moment.*", F.coalesce("found", "earlier").alias(into)).unionByName(rest)
