"""tickwise: market-tick analytics on Spark.

Raw market snapshots and topic records become typed ticks; ticks become
per-coin window metrics and rolling metrics; stored metrics roll up into
daily summaries; health checks watch the stored tables. Every function is a
DataFrame-to-DataFrame step that works on batch and streaming frames alike,
with reading and writing kept at the edges (``sources`` and ``plans``).
"""

__all__ = ["schemas", "session"]
