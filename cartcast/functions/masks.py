"""Hour bitmasks: 24 bits marking the hours of a day in which a user-item pair had a given behaviour type.

An event is keyed by pair, behaviour type and hour, so duplicates set the same bit. Bitmasks therefore
deduplicate and count in a single aggregation with partial aggregation before the shuffle, and
late-arriving or redelivered actions merge into a stored mask with a bitwise OR.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.times import HOURS_PER_DAY
from cartcast.schema import CODES, COUNT_COLUMNS, MASK_COLUMNS


def hour_mask(condition: Column) -> Column:
    """Aggregate the `event_hour` values of rows matching `condition` into a bitmask."""
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("event_hour"))
    return F.bit_or(F.when(condition, hour_bit).otherwise(0))


def behavior_masks(condition: Column | bool = True) -> list[Column]:
    """Return the aggregate expressions hours_1..hours_4 for a single day's events."""
    return [
        hour_mask((F.col("behavior_type") == behavior_type) & condition).alias(mask_col)
        for behavior_type, mask_col in zip(CODES, MASK_COLUMNS)
    ]


def mask_counts() -> dict[str, Column]:
    """Derive type_1..type_4 by counting the set bits in hours_1..hours_4."""
    return {
        name: F.bit_count(mask).cast("bigint")
        for name, mask in zip(COUNT_COLUMNS, MASK_COLUMNS)
    }


def distinct_hours(behavior_type: int, day_conditions: list[Column]) -> Column:
    """Return an aggregate counting distinct event hours for `behavior_type`. Each condition selects one day."""
    is_behavior = F.col("behavior_type") == behavior_type
    return sum(
        F.bit_count(hour_mask(is_day & is_behavior)) for is_day in day_conditions
    ).cast("bigint")


def mask_hours(mask: Column) -> Column:
    """Return the hours set in `mask` in ascending order."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.getbit(mask, hour) == 1,
    )
