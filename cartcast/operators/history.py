"""Historical features that supplement window totals: pair recency and user and item conversion rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.features import event_total
from cartcast.functions.times import HOURS_PER_DAY
from cartcast.operators.joins import lookup
from cartcast.operators.windows import labelled_totals
from cartcast.schema import COUNT_COLUMNS, MASK_COLUMNS, PAIR_KEY
from cartcast.session import materialize
from cartcast.settings import LOOKBACK_DAYS

HISTORY_COLUMNS = ["idle_hours", "user_buy_share", "item_buy_share"]


def examples_with_history(
    daily_masks: DataFrame, label_day: date, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return labelled totals for `label_day` with `HISTORY_COLUMNS` computed from earlier days only.

    `idle_hours` is the time from the pair's latest event to the start of the day. The buy shares are purchases
    divided by all events, per user and per item. `daily_masks` is read three times, so materialize it first.
    """
    is_earlier = F.col("time_day") < label_day
    last_hour = F.length(F.bin(F.greatest(*MASK_COLUMNS))) - 1
    hours_ago = (
        F.datediff(F.lit(label_day), "time_day").cast("bigint") * HOURS_PER_DAY
        - last_hour
    )
    idle_hours = F.min(F.when(is_earlier, hours_ago)).alias("idle_hours")
    examples = materialize(
        labelled_totals(daily_masks, label_day, lookback, idle_hours)
    )
    for entity in ("user", "item"):
        conversion_rate = (F.sum("type_4") / F.sum(event_total())).alias(
            f"{entity}_buy_share"
        )
        rates = materialize(
            daily_masks.filter(is_earlier).groupBy(f"{entity}_id").agg(conversion_rate)
        )
        examples = lookup(examples, rates, [f"{entity}_id"])
    return examples.select(*PAIR_KEY, *COUNT_COLUMNS, *HISTORY_COLUMNS, "label")
