"""Event-time helpers.

Months are calendar months of a chosen zone, UTC unless said otherwise. They are computed from
the epoch seconds themselves, so the session time zone never shifts a review across a month end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp instant; null stays null.

    A plain cast saturates on values beyond the timestamp range instead of failing the job.
    """
    return _col(epoch_seconds).cast("timestamp")


#: Seconds that a timestamp can hold, less two days so that a zone's offset still fits.
LAST_SECOND = (1 << 63) // 1_000_000 - 2 * SECONDS_PER_DAY


def civil_date(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """The calendar date of an epoch instant in ``zone`` (daylight saving included).

    Values beyond the timestamp range, such as microseconds, count as its first or last days.
    """
    e = _col(epoch_seconds)
    e = F.when(e.isNotNull(), F.least(F.greatest(e, F.lit(-LAST_SECOND)), F.lit(LAST_SECOND)))
    if zone.upper() != "UTC":
        e = F.unix_seconds(F.from_utc_timestamp(e.cast("timestamp"), zone))
    days = F.floor(e / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def review_year(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """Calendar year of the review time; null time gives null."""
    return F.year(civil_date(epoch_seconds, zone))


def review_month(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """Calendar month 1-12 of the review time; null time gives null."""
    return F.month(civil_date(epoch_seconds, zone))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)
