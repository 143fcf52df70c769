"""Date parsing and week arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    lit,
    month,
    next_day,
    replace,
    substring_index,
    when,
    year,
)

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)
MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_us_date(text: Column) -> Column:
    """Parse a strict month/day/year string as a date, returning null for any other input.

    Rearranging the parts and casting is about twice as fast as parsing with a format pattern, and does not
    depend on the session's time parser policy. Year 0 is rejected because it is not a valid calendar year.
    """
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_text = concat_ws("-", substring_index(text, "/", -1), month_day)
    return when(
        text.rlike(MONTH_DAY_YEAR_PATTERN) & ~text.endswith("0000"),
        iso_text.try_cast("date"),
    )


def parse_iso_date(value: Column) -> Column:
    """Cast an ISO string, timestamp or date to a date, returning null for invalid strings."""
    return value.try_cast("date")


def timestamp(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. A plain literal would be converted via the system and session time zones."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_week(date_col: Column, week_start: str = "sunday") -> Column:
    """Return the first day of the week containing `date_col`."""
    if week_start.lower() not in WEEKDAYS:
        raise ValueError(
            f"week_start must be one of {', '.join(WEEKDAYS)}, not {week_start!r}"
        )
    return next_day(date_sub(date_col, 7), week_start)


def add_weeks(date_col: Column | str, weeks: Column | int) -> Column:
    """Add the given number of weeks to a date."""
    return date_add(date_col, weeks * 7)


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of weeks from `start_date` to `end_date`, rounded down."""
    return floor(datediff(end_date, start_date) / 7).cast("int")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return day-of-month, month and year expressions, keyed by column name."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
    }
