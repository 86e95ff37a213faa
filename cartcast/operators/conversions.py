"""Action-level conversion labels: whether an action's user-item pair was purchased on a later day.

These operators read unvalidated actions. Dates are compared as strings, using the prefix of `event_time`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import shift_date
from cartcast.functions.times import day_prefix
from cartcast.operators.ordering import repeat_rows
from cartcast.schema import PAIR_KEY, PURCHASE
from cartcast.session import materialize

EVENT_LOOKBACK = 6


def _is_between(start_day: date, end_day: date) -> Column:
    event_time = F.col("event_time")
    # The range filter is implied by the prefix check, but only the range can be pushed down to the file scan.
    in_range = event_time.between(
        start_day.isoformat(), shift_date(end_day, 1).isoformat()
    )
    return in_range & day_prefix(event_time).between(
        start_day.isoformat(), end_day.isoformat()
    )


def _is_purchase_on(day: date) -> Column:
    return _is_between(day, day) & (F.col("behavior_type") == PURCHASE)


def events_between(actions: DataFrame, start_day: date, end_day: date) -> DataFrame:
    """Return the actions from `start_day` to `end_day`, inclusive."""
    return actions.filter(_is_between(start_day, end_day))


def purchases_on(actions: DataFrame, day: date) -> DataFrame:
    """Return the purchase actions on `day`."""
    return actions.filter(_is_purchase_on(day))


def flag_events(
    actions: DataFrame,
    label_day: date,
    lookback: int = EVENT_LOOKBACK,
    fan_out: bool = True,
) -> DataFrame:
    """(user_id, item_id, flag) per action of the window: 1 if its pair is bought on `label_day`, else 0.

    With `fan_out`, an action appears once per such purchase, which weighs repeat buyers higher. Actions and
    purchases are counted per pair instead of joined row by row. A null id matches no purchase.
    """
    has_pair_key = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    purchase_count = F.count_if(has_pair_key & _is_purchase_on(label_day))
    action_count = F.count_if(
        _is_between(shift_date(label_day, -lookback), shift_date(label_day, -1))
    )
    copies = (
        action_count * F.greatest(purchase_count, F.lit(1)) if fan_out else action_count
    )
    pairs = actions.groupBy(PAIR_KEY).agg(
        (purchase_count > 0).cast("int").alias("flag"), copies.alias("copies")
    )
    return repeat_rows(materialize(pairs), "copies", "copy").drop("copy")


def converted_events(flagged: DataFrame) -> DataFrame:
    """Return the user-item pair of each action flagged as converted."""
    return flagged.filter(F.col("flag") == 1).select(PAIR_KEY)


def unconverted_events(flagged: DataFrame) -> DataFrame:
    """Return the user-item pair of each action flagged as not converted."""
    return flagged.filter(F.col("flag") == 0).select(PAIR_KEY)
