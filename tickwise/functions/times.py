"""Tick time text: parse and format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted tick time text: date, a space or T, time with an optional fraction
# of up to six digits, and an optional trailing Z. Anything else is no time.
TICK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"

# Output format of tick times: UTC with six fraction digits.
TICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_tick_time(text: Column) -> Column:
    """Tick time text read as a UTC timestamp; NULL for any other text.

    The text is normalised to an explicit ``Z`` zone so the result does not
    depend on the session time zone; impossible dates give NULL via try_cast.
    """
    normalised = F.concat(
        F.translate(F.regexp_replace(text, "Z$", ""), "T", " "), F.lit("Z"))
    return F.when(text.rlike(TICK_TIME_PATTERN), normalised.try_cast("timestamp"))


def format_tick_time(ts: Column) -> Column:
    """Timestamp as UTC text with six fraction digits."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TICK_TIME_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
