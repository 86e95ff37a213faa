"""User and item behaviour reports. Input events may contain duplicates.

Each report first aggregates events per user-item pair. The data retained per pair is bounded by the number
of hours in the log, regardless of user or item skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.features import event_total, intent_score
from cartcast.functions.times import hours_since_epoch
from cartcast.operators.catalog import dedupe_catalog
from cartcast.operators.counts import timestamp_counts
from cartcast.operators.events import listed_items
from cartcast.operators.examples import filter_repeat_buyers
from cartcast.operators.joins import lookup
from cartcast.operators.windows import window_totals
from cartcast.schema import CART, FAVORITE, PAIR_KEY, PURCHASE, VIEW
from cartcast.session import materialize
from cartcast.settings import LOOKBACK_DAYS, SCORING_PURCHASE_CAP


def _event_hour_for_behavior(behavior_type: int) -> Column:
    return F.when(F.col("behavior_type") == behavior_type, F.col("event_hour"))


def build_user_item_context(
    events: DataFrame, target_day: date, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Enrich each pair in the lookback window with user-level and item-level totals for the same window."""
    totals_df = window_totals(events, target_day, lookback)
    pairs_df = materialize(
        totals_df.select(*PAIR_KEY, event_total().alias("pair_events"), "type_4")
    )
    user_stats_df = pairs_df.groupBy("user_id").agg(
        F.sum("pair_events").alias("user_events"),
        F.count("*").alias("user_items"),
        F.sum("type_4").alias("user_purchases"),
    )
    item_stats_df = pairs_df.groupBy("item_id").agg(
        F.sum("pair_events").alias("item_events"),
        F.count("*").alias("item_users"),
        F.count_if(F.col("type_4") > 0).alias("item_buyers"),
    )
    attention_share = (F.col("pair_events") / F.col("user_events")).alias(
        "attention_share"
    )
    enriched_df = lookup(
        lookup(pairs_df, user_stats_df, ["user_id"]), item_stats_df, ["item_id"]
    )
    return enriched_df.select(
        *PAIR_KEY,
        "pair_events",
        *user_stats_df.columns[1:],
        *item_stats_df.columns[1:],
        attention_share,
    )


def get_top_candidates_per_user(
    events: DataFrame,
    target_day: date,
    top_n: int = 3,
    lookback: int = LOOKBACK_DAYS,
    cap: int = SCORING_PURCHASE_CAP,
) -> DataFrame:
    """Return each user's `top_n` candidates by intent score, breaking ties by latest event and then item ID.

    Spark also applies the limit on `place` before the shuffle, so a crawler's pairs never all land in one task.
    """
    totals_df = window_totals(
        events, target_day, lookback, F.max("event_hour").alias("last_event_hour")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("intent_score"), F.desc("last_event_hour"), "item_id"
    )
    return (
        filter_repeat_buyers(totals_df, cap)
        .withColumn("intent_score", intent_score())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("user_id", "place", "item_id", "intent_score", "last_event_hour")
    )


def purchase_lag(events: DataFrame) -> DataFrame:
    """Return each purchase with the hours since the pair's last view, favourite and add-to-cart events."""
    hour = F.col("hour")
    cumulative_window = (
        Window.partitionBy(PAIR_KEY)
        .orderBy(hour)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lag_columns = {
        f"hours_since_{name}": hour
        - F.max(F.when(F.col(f"type_{code}") == 1, hour)).over(cumulative_window)
        for name, code in {"view": VIEW, "favorite": FAVORITE, "cart": CART}.items()
    }
    return (
        timestamp_counts(events)
        .withColumn("hour", hours_since_epoch(F.col("event_hour")))
        .withColumns(lag_columns)
        .filter(F.col("type_4") == 1)
        .select(*PAIR_KEY, F.col("event_hour").alias("purchase_hour"), *lag_columns)
    )


def compute_item_funnel(events: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count users at each step of the view -> cart -> purchase funnel per catalog item. Steps may share an hour.

    Events may include non-catalog items. Most are filtered at the scan, and the catalog join processes one row per item.
    """
    pairs_df = (
        listed_items(catalog_df)
        .prefilter(events)
        .groupBy(PAIR_KEY)
        .agg(
            F.min(_event_hour_for_behavior(VIEW)).alias("first_view"),
            F.collect_set(_event_hour_for_behavior(CART)).alias("cart_hours"),
            F.max(_event_hour_for_behavior(PURCHASE)).alias("last_purchase"),
        )
    )
    first_cart = F.array_min(
        F.filter("cart_hours", lambda hour: hour >= F.col("first_view"))
    )
    funnel_df = (
        pairs_df.withColumn("first_cart", first_cart)
        .groupBy("item_id")
        .agg(
            F.count("first_view").alias("viewers"),
            F.count("first_cart").alias("carters"),
            F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias(
                "funnel_buyers"
            ),
            F.count("last_purchase").alias("all_buyers"),
        )
    )
    return dedupe_catalog(catalog_df).join(funnel_df, "item_id", "left").fillna(0)


def _compute_exact_median(df: DataFrame, count_column: str) -> float | None:
    """Compute the exact median of `count_column` from its histogram.

    The histogram stays small because counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram_df = df.groupBy(count_column).agg(F.count("*").alias("rows"))
    cumulative_df = histogram_df.select(
        count_column,
        (
            2 * F.sum("rows").over(Window.orderBy(count_column))
            - F.sum("rows").over(Window.partitionBy())
        ).alias("past_middle"),
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, F.col(count_column)))
    upper_median = F.min(F.when(F.col("past_middle") > 0, F.col(count_column)))
    return cumulative_df.agg((lower_median + upper_median) / 2).first()[0]


def find_heavy_non_buyers(events: DataFrame) -> DataFrame:
    """Return users with no purchases whose event count exceeds the median across all users."""
    hourly_df = events.groupBy("user_id", "event_hour").agg(
        F.count_distinct("item_id", "behavior_type").alias("events"),
        F.bool_or(F.col("behavior_type") == PURCHASE).alias("buys"),
    )
    user_stats_df = materialize(
        hourly_df.groupBy("user_id").agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("active_hours"),
            F.max("events").alias("peak_hour_events"),
            F.bool_or("buys").alias("buys"),
        )
    )
    heavy_non_buyers_df = user_stats_df.filter(
        ~F.col("buys")
        & (F.col("event_count") > _compute_exact_median(user_stats_df, "event_count"))
    )
    non_buyer_events_df = lookup(events, heavy_non_buyers_df, ["user_id"], "left_semi")
    item_counts_df = non_buyer_events_df.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("item_count")
    )
    enriched_df = heavy_non_buyers_df.join(item_counts_df, "user_id")
    return enriched_df.select(
        "user_id", "event_count", "item_count", "active_hours", "peak_hour_events"
    )
