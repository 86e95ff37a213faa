"""Numeric parsing for string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_DIGITS = "[0-9]{1,18}"
COUNT_PATTERN = r"\A *[0-9]{1,9}(?:\.0)? *\z"


def readable_id(text: Column) -> Column:
    """Parse an ID consisting solely of 1 to 18 ASCII digits."""
    return F.when(text.rlike(rf"\A{ID_DIGITS}\z"), text.try_cast("bigint"))


def readable_count(text: Column) -> Column:
    """Parse a count of 1 to 9 ASCII digits, allowing the '.0' suffix and surrounding spaces of spreadsheet exports."""
    return F.when(
        text.rlike(COUNT_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def readable_label(text: Column) -> Column:
    """Parse a binary label as 0.0 or 1.0, accepting the same formats as `readable_count`."""
    value = readable_count(text)
    return F.when(value <= 1, value.cast("double"))
