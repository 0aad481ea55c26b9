"""Record layouts used across the library, one StructType per record kind."""

from pyspark.sql import types as T

# Broker record as landed from a topic (the Kafka source columns).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One tick as published on the tick topic.
TICK = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("change_24h", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])
TICK_FIELDS = [f.name for f in TICK.fields]

# Window metric as published on the metrics topic (times as ISO text).
WINDOW_METRIC_WIRE = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])

# Window metric with typed times.
WINDOW_METRIC = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])
WINDOW_METRIC_FIELDS = [f.name for f in WINDOW_METRIC.fields]

# The stored metrics table: a window metric plus surrogate id and insert time.
METRICS_TABLE = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + list(WINDOW_METRIC.fields)
    + [T.StructField("inserted_at", T.TimestampType())])
METRICS_TABLE_FIELDS = [f.name for f in METRICS_TABLE.fields]

# Rolling record (legacy processor layout).
ROLLING_METRIC = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("rolling_avg", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])

# The stored daily summary table.
DAILY_SUMMARY = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("summary_date", T.DateType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("avg_volatility", T.DoubleType()),
    T.StructField("number_of_windows", T.LongType()),
])
DAILY_SUMMARY_FIELDS = [f.name for f in DAILY_SUMMARY.fields]

# Landed poll responses of the market API.
MARKET_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poller", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# One coin quote inside a successful response body (only the fields read).
QUOTE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
])

# A check result row.
CHECK = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.LongType()),
])
