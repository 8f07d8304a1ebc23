"""Calendar expressions that are independent of the session time zone and locale."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    format_string,
    get,
    lit,
    make_date,
    month,
    quarter,
    trunc,
    unix_seconds,
    weekday,
    when,
)

from tallyhouse.functions.literals import complex_literal

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_DATETIME_PATTERN = r"\A\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string with an optional time as a date, or return null if invalid.

    The regex is needed because the cast alone would accept ``2024-3-7`` and ``2024``. Year 0 is
    rejected.
    """
    return when(
        text.rlike(_ISO_DATETIME_PATTERN) & (text >= "0001"), text.try_cast("date")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def monday_week(day: Column | str) -> Column:
    """Return the week of the year (0-53). Unlike ISO weeks, week 1 starts on the first Monday."""
    return floor((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")


def month_name(month_number: Column) -> Column:
    """Return the English name for a month number (1-12)."""
    return get(complex_literal(list(MONTH_NAMES), "array<string>"), month_number - 1)


def month_id(day: Column | str) -> Column:
    """Return a date's month as a ``YYYYMM`` integer, the partition key for stored tables."""
    return F.year(day) * 100 + month(day)


def month_label(year: Column | str, month_number: Column | str) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return format_string("%04d-%02d", year, month_number)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(day) * 12 + month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def months_before(day: Column, months: int) -> Column:
    """Subtract ``months`` from a date, rolling days past the month end into the next month.

    Six months before 31 August 2025 is 3 March, whereas ``add_months`` would give 28 February.
    """
    return date_add(add_months(trunc(day, "month"), -months), dayofmonth(day) - 1)


# Maps each calendar dimension column to a function that derives it from a date column name.
CALENDAR_ATTRIBUTES: dict[str, Callable[[str], Column]] = {
    "full_date": col,
    "week_number": monday_week,
    "month_name": lambda day: month_name(month(day)),
    "month_number": month,
    "quarter": quarter,
    "year": F.year,
    "is_weekend": lambda day: (weekday(day) >= 5).cast("int"),
}


def calendar_columns(
    day: str, names: Iterable[str] = CALENDAR_ATTRIBUTES
) -> dict[str, Column]:
    """Derive the requested calendar dimension columns from the date column ``day``."""
    return {name: CALENDAR_ATTRIBUTES[name](day) for name in names}
