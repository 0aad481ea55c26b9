"""Ticks: decode tick-topic records, encode ticks as messages, set bad ones aside.

Decoding is a narrow, per-row projection on the JVM, so it runs before any
shuffle; callers filter the decoded rows and only then collapse re-delivered
copies with :func:`tickwise.sources.topics.unique_records`, which keeps the
shuffle as narrow as the query allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import as_text, decode_into
from tickwise.functions.times import parse_tick_time
from tickwise.schemas import TICK, TICK_FIELDS

# What is kept of a payload's first record; the first three order the records.
_FIRST = ["broker_ts", "partition", "offset", "coin", "price_usd", "ts"]


def decode_ticks(records: DataFrame) -> DataFrame:
    """Tick-topic records as typed ticks, keeping the record's position.

    Output: ``partition, offset, broker_ts, coin, price_usd, market_cap,
    volume, change_24h, timestamp, ts``. A payload that is not one JSON object
    gives NULL in every tick field; a field of the wrong JSON type is NULL on
    its own; ``ts`` is the payload time read as UTC, NULL for any other text.
    """
    base = records.select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value")
    out = decode_into(base, as_text(F.col("value")), TICK).drop("value")
    return out.withColumn("ts", parse_tick_time(F.col("timestamp")))


def decode_ticks_with_key(records: DataFrame) -> DataFrame:
    """As :func:`decode_ticks`, also keeping the raw key and value, and
    ``is_object``: whether the value was one complete JSON object."""
    base = records.select("partition", "offset", F.col("timestamp").alias("broker_ts"), "key", "value")
    out = decode_into(base, as_text(F.col("value")), TICK, flag="is_object")
    return out.withColumn("ts", parse_tick_time(F.col("timestamp")))


def payload_digest() -> Column:
    """32 bytes that stand for a record's key and value, so that comparing payloads moves none of them."""
    both = F.concat_ws("|", F.coalesce(F.sha2("key", 256), F.lit("none")), F.sha2("value", 256))
    return F.when(F.col("value").isNotNull(), F.unhex(F.sha2(both, 256)))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks as JSON message text with explicit nulls (the producer's wire form)."""
    payload = F.to_json(F.struct(*[F.col(n) for n in TICK_FIELDS]),
                        {"ignoreNullFields": "false"})
    return ticks.select(payload.alias("value"))


def decode_tick_messages(messages: DataFrame) -> DataFrame:
    """Decode the ``value`` of tick messages back into the six tick fields."""
    return decode_into(messages.select("value"), as_text(F.col("value")), TICK).drop("value")


def quarantine_reason(decoded: DataFrame) -> Column:
    """The first reason a decoded tick is unusable, or NULL when it is usable.

    Expects ``decode_ticks_with_key`` columns (the raw value is needed to tell
    a non-object payload from an object with every field missing).
    """
    return (F.when(~F.col("is_object"), F.lit("not_json"))
            .when(F.col("timestamp").isNull(), F.lit("no_time"))
            .when(F.col("ts").isNull(), F.lit("bad_time"))
            .when(F.col("coin").isNull(), F.lit("no_coin"))
            .when(F.col("price_usd").isNull(), F.lit("no_price")))


def quarantine(records: DataFrame) -> DataFrame:
    """Records the metric jobs cannot use, one row each with its first reason.

    Output: ``partition, offset, reason, raw`` where raw is the value as text.
    Works on batch and streaming frames; callers dedup records as needed.
    """
    decoded = decode_ticks_with_key(records)
    return (decoded.select("partition", "offset", quarantine_reason(decoded).alias("reason"),
                           as_text(F.col("value")).alias("raw"))
            .where(F.col("reason").isNotNull()))


def retry_groups(records: DataFrame) -> DataFrame:
    """Collapse producer retries: records with byte-equal key and value.

    One row per payload: the first record in arrival order, how many distinct
    records carried it, and its decoded coin, price and time. Records are decoded
    where they are read and grouped by a digest of their payload. The grouping is a
    partial (map-side) aggregate, so even a payload repeated across a third of
    the topic reduces before the shuffle.
    """
    from tickwise.sources.topics import unique_records
    decoded = decode_ticks_with_key(records.where(F.col("value").isNotNull()))
    recs = unique_records(decoded.select(payload_digest().alias("payload"), *_FIRST))
    grouped = recs.groupBy("payload").agg(F.min(F.struct(*_FIRST)).alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("first.partition", "first.offset", "first.broker_ts", "copies",
                          "first.coin", "first.price_usd", "first.ts")
