"""Dates, periods and 15-minute slots. Timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOT = timedelta(minutes=SLOT_MINUTES)
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES
DAY = timedelta(days=1)
WEEK_DAYS = 7
EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot start on {self.first} and end on {self.last}."
            )

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Return the period of `days` days ending on `last`, inclusive."""
        return cls(last - (days - 1) * DAY, last)

    @classmethod
    def before(cls, day: date, days: int) -> Period:
        """Return the period of `days` days immediately before `day`."""
        return cls.ending(day - DAY, days)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + offset * DAY for offset in range(self.days)]

    def earlier(self, days: int) -> Period:
        """Return this period shifted back by `days` days."""
        return Period(self.first - days * DAY, self.last - days * DAY)

    def holds(self, date_col: str = "dt") -> Column:
        """Return a filter for dates within the period. Supports predicate pushdown."""
        return F.col(date_col).between(self.first, self.last)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain literal would be shifted by the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(
            f"The logs carry no time zone, so {value} must not have one either."
        )
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`. Avoids `timestamp_diff`, which applies the session time zone."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def slot_window(time_col: Column | str = "time") -> Column:
    """Return the 15-minute tumbling window (start, end) containing the timestamp."""
    return F.window(time_col, f"{SLOT_MINUTES} minutes")


def slot_start(time_col: Column | str = "time") -> Column:
    """Floor the timestamp to the start of its 15-minute slot."""
    return slot_window(time_col)["start"]


def slot_of_day(time_col: Column | str = "time") -> Column:
    """Return the zero-based index of the timestamp's 15-minute slot within its day."""
    return ((F.hour(time_col) * 60 + F.minute(time_col)) / SLOT_MINUTES).cast("int")


def slot_at(day: Column, slot_index: Column) -> Column:
    """Return the start timestamp of slot `slot_index` on `day`."""
    return day.cast("timestamp_ntz") + slot_index * F.lit(SLOT)


def last_complete_slot(now: datetime) -> datetime:
    """Return the start of the latest 15-minute slot that ended at or before `now`."""
    return now - (now - EPOCH) % SLOT - SLOT


def period_start(grain: str, date_col: str = "dt") -> Column:
    """Truncate the date to the start of its 'day', 'week' (Monday) or 'month'."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"The grain must be 'day', 'week' or 'month', not {grain!r}.")
    return F.col(date_col) if grain == "day" else F.trunc(date_col, grain)


def next_period_start(grain: str, start: Column) -> Column:
    """Return the first date of the day, week or month after the one that begins on `start`."""
    return (
        F.add_months(start, 1)
        if grain == "month"
        else F.date_add(start, WEEK_DAYS if grain == "week" else 1)
    )
