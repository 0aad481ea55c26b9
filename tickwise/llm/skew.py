"""Joins and groupings that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salt_of(*columns: str, salts: int = SALTS) -> Column:
    """A slice number from 0 to ``salts`` - 1, fixed by the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def salted_lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = SALTS) -> DataFrame:
    """Left join ``rows`` with ``table`` (one row a key), dealing each key's rows to ``salts`` tasks.

    The table is repeated once per slice, so it should be the small side. Null keys match nothing.
    """
    spread = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt_of(spread_by, salts=salts)).join(spread, [key, "_salt"], "left").drop("_salt")
