"""Market snapshots: landed poll responses become ticks.

A successful response body is one JSON array of coin objects; each element
becomes one tick. Elements are split out as raw JSON text and decoded with
the same strict rules as topic payloads, so a quoted price or a volume with
a fraction is NULL in that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.json import JSON_OPTIONS, decode_into, decode_object, is_one_value
from tickwise.functions.times import format_tick_time
from tickwise.schemas import QUOTE

# Renaming from the market API's field names to tick fields.
QUOTE_TO_TICK = {"id": "coin", "current_price": "price_usd", "market_cap": "market_cap",
                 "total_volume": "volume", "price_change_percentage_24h": "change_24h"}

_PRICE_ONLY = T.StructType([T.StructField("current_price", T.DoubleType())])


def is_json_array(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON array."""
    starts = text.rlike(r"^[\t\n\r ]*\[")
    ends = text.rlike(r"\][\t\n\r ]*$")
    return F.coalesce(starts & ends & is_one_value(text), F.lit(False))


def array_elements(text: Column) -> Column:
    """The elements of a complete JSON array as raw JSON texts (NULL otherwise)."""
    return F.when(is_json_array(text),
                  F.from_json(text, T.ArrayType(T.StringType()), JSON_OPTIONS))


def holds_only_objects(text: Column) -> Column:
    """True when every element of a JSON array is an object; a string that looks like one is not."""
    objects = F.from_json(text, T.ArrayType(T.MapType(T.StringType(), T.StringType())), JSON_OPTIONS)
    return F.coalesce(F.forall(objects, lambda x: x.isNotNull()), F.lit(False))


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per landed response: a re-landed copy shares its response_id."""
    return responses.dropDuplicates(["response_id"])


def snapshot_ticks(responses: DataFrame) -> DataFrame:
    """Ticks of successful responses: one row per element of the body array.

    Only status 200 counts, and only a body that is one complete JSON array of
    objects; ``[]``, NULL and any other text give no ticks. ``timestamp`` is
    the poll time as UTC text with six fraction digits; ``fetched_at`` is kept
    as the tick's time.
    """
    elements = array_elements(F.col("body"))
    ok = (F.col("status_code") == 200) & holds_only_objects(F.col("body"))
    exploded = (responses.where(ok)
                .select("response_id", "fetched_at", F.posexplode(elements).alias("position", "element")))
    quote = decode_into(exploded, F.col("element"), QUOTE, prefix="q_")
    return quote.select(
        "response_id", F.col("position").cast("int").alias("position"),
        *[F.col("q_" + src).alias(dst) for src, dst in QUOTE_TO_TICK.items()],
        format_tick_time(F.col("fetched_at")).alias("timestamp"), "fetched_at")


def status_counts(responses: DataFrame) -> DataFrame:
    """Per poller, UTC day and HTTP status: responses, quotes carried, priced quotes
    (current_price a JSON number) and unreadable bodies (not one JSON array)."""
    from tickwise.operators.daily import utc_date
    elements = array_elements(F.col("body"))
    priced = F.size(F.filter(
        elements, lambda e: decode_object(e, _PRICE_ONLY).getField("current_price").isNotNull()))
    per_response = responses.select(
        "poller", utc_date("fetched_at").alias("fetch_date"), "status_code",
        F.when(elements.isNotNull(), F.size(elements)).otherwise(F.lit(0)).alias("quotes"),
        F.when(elements.isNotNull(), priced).otherwise(F.lit(0)).alias("priced_quotes"),
        elements.isNull().alias("unreadable"))
    return (per_response.groupBy("poller", "fetch_date", "status_code")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum("quotes").cast("long").alias("quotes"),
                 F.sum("priced_quotes").cast("long").alias("priced_quotes"),
                 F.count_if("unreadable").alias("unreadable")))
