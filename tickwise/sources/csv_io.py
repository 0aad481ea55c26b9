"""CSV export and import that keep values unchanged.

Timestamps are written with six fraction digits and an explicit zone, white
space in text is kept, and an empty text is quoted so that only a missing
value reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Microsecond timestamps with zone; the default CSV format cuts to milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with one header row per file and no index column."""
    df.write.mode("errorifexists").options(**_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with an explicit schema; an empty field is NULL."""
    return (spark.read.schema(schema).options(**_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
