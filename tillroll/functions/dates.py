"""Parsing and arithmetic for point-of-sale dates and timestamps."""

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import pmod, substring, timestamp_micros, unix_micros, when

DateLike = str | dt.date

# yyyy-MM-dd and its optional time suffix, e.g. 2016-03-01T23:30:00.000-0500.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}"

_MICROSECOND = dt.timedelta(microseconds=1)


def strict_date(text: Column) -> Column:
    """Parse ``text`` strictly as a yyyy-MM-dd date, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def written_day(date_raw: Column) -> Column:
    """Extract a ticket's local date. Converting to UTC would move evening sales to the next day."""
    return strict_date(substring(date_raw, 1, 10))


def parse_sale_timestamp(date_raw: Column) -> Column:
    """Parse a sale timestamp, returning null if the date, time or offset is missing or invalid."""
    return when(
        date_raw.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
        date_raw.try_cast("timestamp"),
    )


def floor_timestamp(timestamp: Column, interval: dt.timedelta) -> Column:
    """Floor ``timestamp`` to a UTC-aligned ``interval``, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval // _MICROSECOND))


def add_duration(timestamp: Column, duration: dt.timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration // _MICROSECOND)


def elapsed_exceeds(start: Column, end: Column, threshold: dt.timedelta) -> Column:
    """Return whether the time from ``start`` to ``end`` exceeds ``threshold``, unaffected by DST."""
    return unix_micros(end) - unix_micros(start) > threshold // _MICROSECOND


def parse_day(day: DateLike) -> dt.date:
    """Parse a date argument. Raises ``ValueError`` unless it is a valid yyyy-MM-dd date."""
    text = str(day)
    try:
        if re.fullmatch(_DATE_PATTERN, text):
            return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a calendar day: {error}") from None
    raise ValueError(f"{text!r} is not a yyyy-MM-dd date")


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range from ``start`` to ``end``."""

    start: dt.date
    end: dt.date

    @classmethod
    def ending(cls, end: DateLike, days: int) -> "DayWindow":
        """Create a window of ``days`` days ending on ``end``. Raises ``ValueError`` on bad input."""
        end_date = parse_day(end)
        if not isinstance(days, int) or days < 1:
            raise ValueError(f"a window needs at least one day, not {days!r}")
        return cls(
            dt.date.fromordinal(max(1, end_date.toordinal() - days + 1)), end_date
        )

    @property
    def days(self) -> int:
        """The window length in days."""
        return (self.end - self.start).days + 1

    def previous(self) -> "DayWindow":
        """Return the immediately preceding window of the same length."""
        return DayWindow.ending(self.start - dt.timedelta(days=1), self.days)

    def contains(self, day: Column) -> Column:
        """Return whether a date column falls within the window."""
        return day.between(self.start, self.end)
