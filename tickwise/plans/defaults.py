"""Default clocks of the batch jobs.

Jobs take ``run_date`` and ``as_of`` as parameters so any day can be
(re)computed; these are the values used when a job is started without them,
matching the stored month of data (June 2025, UTC).
"""

import datetime as dt

# Daily job: summarise the day before this date.
RUN_DATE = dt.date(2025, 6, 15)

# Scheduled runs of the daily job over the stored month: first and last run date.
FIRST_RUN = dt.date(2025, 6, 2)
LAST_RUN = dt.date(2025, 7, 1)

# Health checks: the moment the checks look back from.
AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Health history: first and last check time, and the step between checks.
HISTORY_FIRST = dt.datetime(2025, 6, 1, 0, 15, tzinfo=dt.timezone.utc)
HISTORY_LAST = dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
HISTORY_STEP = dt.timedelta(minutes=15)

# Look-back of the freshness check and the growth check.
FRESHNESS_LOOKBACK = dt.timedelta(minutes=15)
GROWTH_LOOKBACK = dt.timedelta(seconds=30)

# A coin feed is stale after this long without a tick.
STALE_AFTER = dt.timedelta(minutes=15)

# Price charts: the hours they cover.
CHART_BEGIN = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
CHART_END = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
