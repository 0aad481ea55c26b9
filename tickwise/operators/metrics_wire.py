"""Window metrics on the metrics topic: envelope, lenient decode, layouts, compaction.

Two layouts share the metrics topic: window metrics (keyed by coin, window
bounds as ISO text, NULL fields left out) and rolling records (no key).
Decoding always uses the window-metric layout, so a rolling record keeps only
``coin`` and ``volatility``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import as_text, decode_into, is_json_object
from tickwise.schemas import WINDOW_METRIC_FIELDS, WINDOW_METRIC_WIRE

# Millisecond ISO times with zone, the metrics topic's time format.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def encode_window_metrics(metrics: DataFrame) -> DataFrame:
    """Window metrics as producer messages: key = coin, value = JSON of the seven
    fields with window bounds flattened and NULL fields left out."""
    value = F.to_json(F.struct(*[F.col(c) for c in WINDOW_METRIC_FIELDS]),
                      {"timestampFormat": WIRE_TIME_FORMAT, "ignoreNullFields": "true"})
    return metrics.select(F.col("coin").alias("key_text"), value.alias("value_text"))


def decode_window_metrics(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Metrics-topic records decoded with the window-metric layout.

    Output: ``keep`` columns, ``key`` as text, then the seven metric fields.
    """
    base = records.select(*keep, as_text(F.col("key")).alias("key"), "value")
    wire = decode_into(base, as_text(F.col("value")), WINDOW_METRIC_WIRE, prefix="w_")
    fields = []
    for name in WINDOW_METRIC_FIELDS:
        c = F.col("w_" + name)
        if name in ("window_start", "window_end"):
            c = c.try_cast("timestamp")
        fields.append(c.alias(name))
    return wire.select(*keep, "key", *fields)


def layout(value: Column) -> Column:
    """``window``, ``rolling``, ``other`` (another JSON object) or ``junk``."""
    text = as_text(value)
    keys = F.call_function("json_object_keys", text)
    is_obj = is_json_object(text)
    return (F.when(~is_obj, F.lit("junk"))
            .when(F.array_contains(keys, "window_start"), F.lit("window"))
            .when(F.array_contains(keys, "price"), F.lit("rolling"))
            .otherwise(F.lit("other")))


def latest_published(decoded: DataFrame) -> DataFrame:
    """Last published revision of each (coin, window_start) in arrival order.

    Expects decoded metrics with ``broker_ts, partition, offset``; a partial
    ``max_by`` aggregate, so a window revised many times reduces map-side.
    """
    rank = F.struct("broker_ts", "partition", "offset")
    best = F.max_by(F.struct(*[F.col(c) for c in WINDOW_METRIC_FIELDS]), rank)
    return (decoded.where(F.col("coin").isNotNull() & F.col("window_start").isNotNull())
            .groupBy("coin", "window_start").agg(best.alias("m"))
            .select(*[F.col("m").getField(c).alias(c) for c in WINDOW_METRIC_FIELDS]))
