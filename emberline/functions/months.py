"""Helpers for `yyyy-MM` month labels, sequential month numbers and UTC dates."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    rlike,
    substring,
    unix_seconds,
    when,
)

_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def month_number(label: Column | str) -> Column:
    """Return months since January of year 0, or null unless `label` is exactly `yyyy-MM`."""
    year = substring(label, 1, 4).try_cast("int")
    month = substring(label, 6, 2).try_cast("int")
    return when(rlike(label, lit(rf"\A{_MONTH_PATTERN}\z")), year * 12 + month - 1)


def month_label(number: Column) -> Column:
    """Format a month number as a `yyyy-MM` label."""
    year = floor(number / 12).cast("string")
    month = (number % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))


def _parse_month(label: str) -> int:
    if not re.fullmatch(_MONTH_PATTERN, label):
        raise ValueError(f"{label!r} is not a yyyy-MM month")
    return int(label[:4]) * 12 + int(label[5:]) - 1


@dataclass(frozen=True)
class Calendar:
    """A contiguous, inclusive range of months, stored as month numbers."""

    first: int
    last: int

    @classmethod
    def between(cls, first: str, last: str) -> "Calendar":
        """Create a calendar from its first and last `yyyy-MM` labels."""
        calendar = cls(_parse_month(first), _parse_month(last))
        if calendar.last < calendar.first:
            raise ValueError(
                f"the calendar ends in {last}, before it starts in {first}"
            )
        return calendar


PLANNING_YEAR = Calendar.between("2025-07", "2026-06")
