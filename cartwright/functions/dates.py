"""Calendar arithmetic in UTC.

Spark's built-in ``year``, ``to_date`` and ``date_trunc`` use the session time zone. These
helpers work from the Unix epoch instead, so a report returns the same result in every session.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(value: date | str) -> datetime:
    """Convert a date, datetime or ISO string to a UTC datetime, treating naive values as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def epoch_micros(value: date | str) -> int:
    """Return the number of microseconds since the Unix epoch."""
    return (as_utc(value) - _EPOCH) // timedelta(microseconds=1)


def instant(value: date | str) -> Column:
    """Return a timestamp literal that Spark can push down to a Parquet scan."""
    return timestamp_micros(lit(epoch_micros(value)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC."""
    second_of_hour = pmod(unix_seconds(timestamp), lit(3600))
    time_of_day = format_string(
        " %02d:%02d:%02d.%06d",
        utc_hour(timestamp),
        floor(second_of_hour / 60),
        second_of_hour % 60,
        pmod(unix_micros(timestamp), lit(1_000_000)),
    )
    return concat(utc_day(timestamp).cast("string"), time_of_day)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


@dataclass(frozen=True)
class Period:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive).

    Its predicates compare the column directly with literals, so scans can skip row groups.
    """

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, month: str) -> "Period":
        """Return the period for a month given as ``YYYY-MM``."""
        start = date.fromisoformat(f"{month}-01")
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def day(cls, day: str) -> "Period":
        """Return the period for a day given as ``YYYY-MM-DD``."""
        start = date.fromisoformat(day)
        return cls(start, start + timedelta(days=1))

    def holds_date(self, column: str) -> Column:
        return (col(column) >= self.start) & (col(column) < self.end)

    def holds_instant(self, column: str) -> Column:
        return (col(column) >= instant(self.start)) & (col(column) < instant(self.end))

    def months(self) -> list[str]:
        """Return every month that overlaps the period, as ``YYYY-MM``."""
        months, day = [], self.start
        while day < self.end:
            months.append(day.isoformat()[:7])
            day = Period.month(months[-1]).end
        return months
