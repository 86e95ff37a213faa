"""Daily backtests of lookback windows, purchase caps and rule-based baselines, covering every day with events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.features import intent_score
from cartcast.functions.scores import purchase_metrics
from cartcast.operators.layout import keys_with_shard
from cartcast.operators.windows import compute_rolling_activity
from cartcast.schema import CART, PAIR_KEY, PURCHASE
from cartcast.settings import LOOKBACK_DAYS, SCORING_PURCHASE_CAP, TRAINING_PURCHASE_CAP


def _sum_pairs_where(condition: Column) -> Column:
    """Build an aggregate expression that sums `pairs` over the rows matching `condition`."""
    return F.sum(F.when(condition, F.col("pairs")).otherwise(0))


def compute_lookback_coverage(
    daily_df: DataFrame, lookbacks: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Count the candidates and the purchased pairs they cover, per label day and lookback.

    Each active day makes a pair a candidate until its next active day or the end of the lookback. Daily rows
    can therefore be pre-aggregated by their gaps to the adjacent active days, leaving few rows to explode.
    """
    day = F.col("time_day")
    pair_window = Window.partitionBy(keys_with_shard(daily_df, PAIR_KEY)).orderBy(day)
    max_lookback = max(lookbacks)
    gaps_df = daily_df.select(
        day,
        (F.col("type_4") > 0).alias("is_bought"),
        F.least(
            F.datediff(day, F.lag(day).over(pair_window)), F.lit(max_lookback + 1)
        ).alias("since_last"),
        F.least(
            F.datediff(F.lead(day).over(pair_window), day), F.lit(max_lookback)
        ).alias("until_next"),
    )
    lookback = F.col("lookback")
    day_offset = F.col("age")
    is_label_day_purchase = (day_offset == 0) & F.col("is_bought")
    return (
        gaps_df.groupBy(gaps_df.columns)
        .agg(F.count("*").alias("pairs"))
        .withColumn("lookback", F.explode(F.lit(list(lookbacks))))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.least("until_next", lookback)))
        )
        .groupBy(F.date_add(day, day_offset).alias("label_day"), lookback)
        .agg(
            _sum_pairs_where(day_offset > 0).alias("candidates"),
            _sum_pairs_where(is_label_day_purchase).alias("bought"),
            _sum_pairs_where(
                is_label_day_purchase & (F.col("since_last") <= lookback)
            ).alias("positives"),
            F.bool_or(day_offset == 0).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
        .withColumn("cold_pairs", F.col("bought") - F.col("positives"))
        .withColumn("recall_ceiling", F.try_divide("positives", "bought"))
    )


def compute_repeat_cap_impact(
    daily_df: DataFrame,
    caps: Sequence[int] = (SCORING_PURCHASE_CAP, TRAINING_PURCHASE_CAP),
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count the candidates and positives per label day, and how many of them each purchase cap drops."""
    is_candidate = F.col("is_candidate")
    is_positive = is_candidate & (F.col("label") == 1)
    is_dropped = F.col("type_4") >= F.col("purchase_cap")
    return (
        compute_rolling_activity(daily_df, lookback)
        .groupBy("label_day", "is_candidate", "is_active", "type_4", "label")
        .agg(F.count("*").alias("pairs"))
        .withColumn("purchase_cap", F.explode(F.lit(list(caps))))
        .groupBy("label_day", "purchase_cap")
        .agg(
            _sum_pairs_where(is_candidate).alias("candidates"),
            _sum_pairs_where(is_positive).alias("positives"),
            _sum_pairs_where(is_candidate & is_dropped).alias("dropped_candidates"),
            _sum_pairs_where(is_positive & is_dropped).alias("dropped_positives"),
            F.bool_or("is_active").alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def sweep_intent_thresholds(
    daily_df: DataFrame, lookback: int = LOOKBACK_DAYS, cap: int = SCORING_PURCHASE_CAP
) -> DataFrame:
    """Compute precision, recall and F1 across all label days, using each intent score as an inclusive threshold.

    The window functions process at most one row per day and score. Counts cannot exceed 24 per day, so scores
    have low cardinality.
    """
    score = F.when(
        F.col("is_candidate") & (F.col("type_4") < cap), intent_score()
    ).alias("intent_score")
    daily_score_counts_df = (
        compute_rolling_activity(daily_df, lookback)
        .groupBy("label_day", score)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("label") == 1).alias("positives"),
            F.bool_or("is_active").alias("is_active"),
        )
    )
    score_counts_df = (
        daily_score_counts_df.withColumn(
            "has_events", F.bool_or("is_active").over(Window.partitionBy("label_day"))
        )
        .filter(F.col("has_events") & F.col("intent_score").isNotNull())
        .groupBy("intent_score")
        .agg(F.sum("examples").alias("examples"), F.sum("positives").alias("positives"))
    )
    cumulative_window = Window.orderBy(F.desc("intent_score"))
    thresholds_df = score_counts_df.select(
        "intent_score",
        F.sum("examples").over(cumulative_window).alias("predicted"),
        F.sum("positives").over(cumulative_window).alias("hits"),
        F.sum("positives").over(Window.partitionBy()).alias("positives"),
    )
    return thresholds_df.withColumns(
        purchase_metrics(F.col("hits"), F.col("predicted"), F.col("positives"))
    ).drop("positives")


def backtest_cart_rule(events: DataFrame) -> DataFrame:
    """Compute daily metrics for the rule that predicts a purchase for items left in the cart the previous day."""
    behavior_type = F.col("behavior_type")
    hour = F.hour("event_hour")
    is_cart = behavior_type == CART
    is_purchase = behavior_type == PURCHASE
    is_previous_day = F.col("age") == 1
    # Views and favourites are only needed to mark a day as active, so group them under a null key.
    pair_columns = [
        F.when(is_cart | is_purchase, F.col(name)).alias(name) for name in PAIR_KEY
    ]
    day_offsets = F.sequence(F.lit(0), (is_cart | is_purchase).cast("int"))

    def max_previous_day_hour(condition: Column) -> Column:
        return F.max(F.when(is_previous_day & condition, hour).otherwise(-1))

    pair_flags_df = (
        events.withColumn("age", F.explode(day_offsets))
        .groupBy(
            F.date_add("time_day", F.col("age")).alias("target_day"), *pair_columns
        )
        .agg(
            (max_previous_day_hour(is_cart) > max_previous_day_hour(is_purchase)).alias(
                "is_picked"
            ),
            F.bool_or(~is_previous_day & is_purchase).alias("is_bought"),
            F.bool_or(~is_previous_day).alias("is_active"),
        )
    )
    daily_totals_df = pair_flags_df.groupBy("target_day").agg(
        F.count_if("is_picked").alias("predicted"),
        F.count_if("is_bought").alias("bought"),
        F.count_if(F.col("is_picked") & F.col("is_bought")).alias("hits"),
        F.bool_or("is_active").alias("has_events"),
    )
    metric_columns = purchase_metrics(
        F.col("hits"), F.col("predicted"), F.col("bought")
    )
    return (
        daily_totals_df.filter("has_events")
        .drop("has_events")
        .withColumns(metric_columns)
    )
