"""Window revisions in the stored metrics table.

The metrics table keeps every revision of a window as its own row. These
operators pick the latest revision per (coin, window_start) or describe the
revision history. All are partial aggregates (``max_by`` / ``min`` / ``count``
combine map-side), so a window revised very often does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.times import seconds_between
from tickwise.schemas import METRICS_TABLE_FIELDS


def revision_rank(inserted_at: str = "inserted_at", tie: str = "id") -> Column:
    """Ordering key of revisions: later insert wins, then larger id; NULL insert is earliest."""
    return F.struct(F.col(inserted_at).isNotNull().alias("has_time"),
                    F.col(inserted_at).alias("t"), F.col(tie).alias("tie"))


def latest_revisions(metrics: DataFrame) -> DataFrame:
    """One row per (coin, window_start), the latest revision, all columns unchanged.

    Rows without a window_start (rolling-layout rows) are left out; a NULL
    coin is a group of its own.
    """
    cols = [c for c in METRICS_TABLE_FIELDS if c in metrics.columns]
    latest = F.max_by(F.struct(*cols), revision_rank())
    return (metrics.where(F.col("window_start").isNotNull())
            .groupBy("coin", "window_start").agg(latest.alias("row"))
            .select(*[F.col("row").getField(c).alias(c) for c in cols]))


def compact(metrics: DataFrame) -> DataFrame:
    """Table content keeping only the latest revision of each window.

    Rows without a window stay as they are; running it again changes nothing.
    """
    return (latest_revisions(metrics)
            .unionByName(metrics.where(F.col("window_start").isNull()).select(*metrics.columns)))


def revision_counts(metrics: DataFrame) -> DataFrame:
    """Per stored window: revisions, first and last insert, and how long after
    the window closed the last revision landed (from the window's known end;
    a revision with a missing end does not hide it)."""
    last = F.max("window_end")
    return (metrics.where(F.col("window_start").isNotNull())
            .groupBy("coin", "window_start")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.min("inserted_at").alias("first_inserted_at"),
                 F.max("inserted_at").alias("last_inserted_at"),
                 last.alias("window_end"))
            .select("coin", "window_start", "revisions", "first_inserted_at", "last_inserted_at",
                    seconds_between(F.col("last_inserted_at"), F.col("window_end"))
                    .alias("revision_span_s")))
