"""Event aggregations for the streaming jobs.

All are based on hourly bitmasks, maxima and sets, which are unaffected by duplicate or out-of-order events. No
deduplication step is needed, and the rows of a hot key are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.masks import mask_hours
from cartcast.functions.times import at_hour
from cartcast.operators.windows import compute_rolling_activity
from cartcast.schema import CART, CODES, COUNT_COLUMNS, MASK_COLUMNS, PAIR_KEY, PURCHASE


def compute_sliding_totals(daily_df: DataFrame, lookback: int) -> DataFrame:
    """Sum type_1..type_4 per `target_day` and pair over the preceding `lookback` days."""
    candidates_df = compute_rolling_activity(daily_df, lookback).filter("is_candidate")
    return candidates_df.select(
        F.col("label_day").alias("target_day"), *PAIR_KEY, *COUNT_COLUMNS
    )


def event_labels(daily_masks_df: DataFrame, horizon: int) -> DataFrame:
    """Label each event with its pair's first purchase day from 1 to `horizon` days after the event, if any."""
    horizon_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(F.unix_date("time_day"))
        .rangeBetween(1, horizon)
    )
    purchase_day = F.min(F.when(F.col("type_4") > 0, F.col("time_day"))).over(
        horizon_window
    )
    mask_by_code = F.map_from_arrays(F.lit(list(CODES)), F.array(*MASK_COLUMNS))
    return (
        daily_masks_df.withColumn("purchase_day", purchase_day)
        .select("*", F.explode(mask_by_code).alias("behavior_type", "mask"))
        .filter(F.col("mask") != 0)
        .withColumn("hour", F.explode(mask_hours(F.col("mask"))))
        .withColumn("event_hour", at_hour(F.col("time_day"), F.col("hour")))
        .withColumn("flag", F.col("purchase_day").isNotNull().cast("int"))
    )


def track_open_carts(events_df: DataFrame) -> DataFrame:
    """Aggregate each pair's cart events after its last purchase. The count may be 0.

    The state for each pair is its last purchase time and the distinct hours of its cart events.
    """
    behavior_type = F.col("behavior_type")
    event_hour = F.col("event_hour")
    state_df = (
        events_df.filter(behavior_type.isin(CART, PURCHASE))
        .groupBy(PAIR_KEY)
        .agg(
            F.collect_set(F.when(behavior_type == CART, event_hour)).alias("carts"),
            F.max(F.when(behavior_type == PURCHASE, event_hour)).alias("last_purchase"),
        )
    )
    last_purchase = F.col("last_purchase")
    open_cart_hours = F.filter(
        "carts", lambda cart_hour: last_purchase.isNull() | (cart_hour > last_purchase)
    )
    return state_df.withColumn("carts", open_cart_hours).select(
        *PAIR_KEY,
        F.array_size("carts").alias("open_carts"),
        F.array_min("carts").alias("first_cart_hour"),
        F.array_max("carts").alias("last_cart_hour"),
    )
