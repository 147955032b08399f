"""UTC calendar parts of timestamps, whatever the session time zone.

Spark renders a timestamp in the session time zone, so ``to_date`` and
``date_trunc`` give local days and hours. These expressions work on the
instant itself (microseconds since the epoch), so a job returns the same
UTC days and hours in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
                              * F.lit(MICROS_PER_HOUR))


def next_utc_hour(ts: Column) -> Column:
    """The first full UTC hour at or after the instant."""
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
