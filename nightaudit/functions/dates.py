"""Strict date parsing, UTC calendar arithmetic and reporting periods."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    floor,
    lit,
    lpad,
    month,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    year,
)

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid. A plain cast would accept ``2024-3`` or padded text."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a date."""
    parts = {
        "year": (year(date_col), 4),
        "month": (month(date_col), 2),
        "day": (dayofmonth(date_col), 2),
    }
    return {
        name: lpad(value.cast("string"), width, "0")
        for name, (value, width) in parts.items()
    }


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def is_in_epoch_days(date_col: str, epoch_days: Iterable[int | None]) -> Column:
    """Check whether a date is in ``epoch_days``, where ``None`` matches null. Literals enable partition pruning.

    Compares integers because a date filter pushed down to Parquet would go through the hybrid Julian/Gregorian
    calendar, which skips ten days in 1582.
    """
    epoch_days = set(epoch_days)
    in_list = ", ".join(map(str, sorted(epoch_days - {None})))
    return expr(
        f"unix_date({date_col}) IN ({in_list or 'NULL'}) OR ({date_col} IS NULL AND {None in epoch_days})"
    )


def get_week_starts(epoch_days: Iterable[int | None]) -> set[int | None]:
    """Return the Monday of each day's week, in days since the epoch (1970-01-01, a Thursday)."""
    return {None if day is None else day - (day + 3) % 7 for day in epoch_days}


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def days_before(cls, as_of: date, days: int) -> Period:
        """Return the period of the given length that ends the day before ``as_of``."""
        if days < 1:
            raise ValueError(f"A period needs at least one day, not {days}.")
        return cls(as_of - timedelta(days), as_of - timedelta(1))

    @classmethod
    def week_to_date(cls, as_of: date) -> Period:
        """Return the period from Monday through ``as_of``, inclusive."""
        return cls(as_of - timedelta(as_of.weekday()), as_of)

    @classmethod
    def month_before(cls, as_of: date) -> Period:
        """Return the last complete calendar month before ``as_of``."""
        end_date = as_of.replace(day=1) - timedelta(1)
        return cls(end_date.replace(day=1), end_date)

    @classmethod
    def quarter_before(cls, as_of: date) -> Period:
        """Return the last complete calendar quarter before ``as_of``."""
        end_date = date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1) - timedelta(
            1
        )
        return cls(date(end_date.year, end_date.month - 2, 1), end_date)

    def contains(self, date_col: str) -> Column:
        """Check whether a date column falls within the period."""
        return col(date_col).between(self.first, self.last)

    def day_numbers(self) -> range:
        """Return the period's dates as days since the Unix epoch."""
        return range(
            (self.first - date(1970, 1, 1)).days,
            (self.last - date(1970, 1, 1)).days + 1,
        )

    def each_day(self) -> Column:
        """Return an expression that explodes a row into one row per date in the period."""
        return explode(sequence(lit(self.first), lit(self.last)))
