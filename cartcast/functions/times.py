"""Event-time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24

# Matches exactly 'yyyy-MM-dd HH' in ASCII digits. Year 0000 is rejected because it is not a valid calendar year.
HOUR_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3])\z"


def event_day(text: Column) -> Column:
    """Parse the date from a 'yyyy-MM-dd HH' string, returning null if it is malformed."""
    return F.when(text.rlike(HOUR_PATTERN), text.try_cast("date"))


def is_valid_hour_string(text: Column) -> Column:
    """Check whether `text` is a valid date and hour in the exact format 'yyyy-MM-dd HH'. Never returns null."""
    return event_day(text).isNotNull()


def is_hour_in_days(col_name: str, days: Iterable[date]) -> Column:
    """Check whether the column holds a valid hour string on one of `days`.

    An IN list validates without parsing and lets Parquet skip row groups through dictionary filtering.
    A range predicate would not: one malformed timestamp distorts its row group's min/max statistics.
    """
    return _is_in_literals(
        col_name,
        [
            f"'{day.isoformat()} {hour:02}'"
            for day in days
            for hour in range(HOURS_PER_DAY)
        ],
    )


def is_date_in_days(col_name: str, days: Iterable[date]) -> Column:
    """Check whether the date column holds one of `days`."""
    return _is_in_literals(col_name, [f"DATE '{day.isoformat()}'" for day in days])


def _is_in_literals(col_name: str, literals: list[str]) -> Column:
    """Build an IN predicate as a SQL string, so a long list takes one JVM call rather than one per value."""
    return (
        F.expr(f"`{col_name}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def day_prefix(text: Column) -> Column:
    """Return the first ten characters of a timestamp string without validating them as a date."""
    return F.substring(text, 1, 10)


def hours_since_epoch(timestamp: Column) -> Column:
    """Return the number of whole hours from the Unix epoch to `timestamp`."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))
