"""Lookback window totals per pair, labelled from the day after the window.

`activity` is either events (duplicates allowed) or daily counts. Both give the same totals in one shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import days_before, example_days, window_days
from cartcast.functions.features import event_total, purchase_label
from cartcast.functions.masks import distinct_hours
from cartcast.operators.counts import select_days
from cartcast.operators.layout import keys_with_shard
from cartcast.schema import CODES, COUNT_COLUMNS, DAY_PAIR_KEY, PAIR_KEY, PURCHASE
from cartcast.settings import LOOKBACK_DAYS


def _sum_event_count(activity: DataFrame, code: int, days: Sequence[date]) -> Column:
    """Build an aggregate expression that counts a pair's events of type `code` on `days`."""
    event_day = F.col("time_day")
    if "event_hour" in activity.columns:
        return distinct_hours(code, [event_day == day for day in days])
    return F.sum(F.when(event_day.isin(list(days)), F.col(f"type_{code}")).otherwise(0))


def _sum_event_counts(
    activity: DataFrame, days: Sequence[date], prefix: str = ""
) -> list[Column]:
    return [
        _sum_event_count(activity, code, days).alias(prefix + name)
        for code, name in zip(CODES, COUNT_COLUMNS)
    ]


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", purchase_label(F.col("label_purchases")))


def window_totals(
    activity: DataFrame, target_day: date, lookback: int = LOOKBACK_DAYS, *extra: Column
) -> DataFrame:
    """Compute type_1..type_4 and any `extra` aggregates per pair over the lookback window before `target_day`."""
    days = days_before(target_day, lookback)
    return (
        select_days(activity, days)
        .groupBy(PAIR_KEY)
        .agg(*_sum_event_counts(activity, days), *extra)
    )


def multi_window_totals(
    activity: DataFrame, target_day: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute totals for several lookback windows, in columns named d<lookback>_type_<code>."""
    totals = [
        total
        for lookback in lookbacks
        for total in _sum_event_counts(
            activity, days_before(target_day, lookback), f"d{lookback}_"
        )
    ]
    return (
        select_days(activity, days_before(target_day, max(lookbacks)))
        .groupBy(PAIR_KEY)
        .agg(*totals)
    )


def label_day_purchases(activity: DataFrame, label_day: date) -> DataFrame:
    """Return the purchase count (possibly zero) and label of each pair active on `label_day`."""
    purchases = _sum_event_count(activity, PURCHASE, [label_day]).alias(
        "label_purchases"
    )
    return _with_label(
        select_days(activity, [label_day]).groupBy(PAIR_KEY).agg(purchases)
    )


def labelled_totals(
    activity: DataFrame, label_day: date, lookback: int = LOOKBACK_DAYS, *extra: Column
) -> DataFrame:
    """Compute window totals, any `extra` aggregates and the label for `label_day` in one aggregation, avoiding a join.

    Pairs first seen on the label day could not have been predicted and are excluded.
    """
    days = days_before(label_day, lookback)
    purchases = _sum_event_count(activity, PURCHASE, [label_day]).alias(
        "label_purchases"
    )
    totals = (
        select_days(activity, [*days, label_day])
        .groupBy(PAIR_KEY)
        .agg(*_sum_event_counts(activity, days), *extra, purchases)
    )
    return _with_label(totals.filter(event_total() > 0))


def fill_missing_counts(df: DataFrame) -> DataFrame:
    """Replace the null counts left by an outer join with 0."""
    return df.fillna(
        0, [name for name in (*COUNT_COLUMNS, "label_purchases") if name in df.columns]
    )


def label_pairs(
    totals: DataFrame, purchases: DataFrame, keys: list[str] = PAIR_KEY
) -> DataFrame:
    """Label precomputed totals by joining `purchases`, which must have one `label_purchases` value per key."""
    purchased_pairs = purchases.filter(F.col("label_purchases") > 0).select(
        *keys, "label_purchases"
    )
    joined = totals.join(purchased_pairs, keys, "left").select(
        *totals.columns, "label_purchases"
    )
    return _with_label(fill_missing_counts(joined))


def get_label_day_purchases(daily: DataFrame, label_days: Sequence[date]) -> DataFrame:
    """Return the purchase count (possibly zero) of each pair active on each label day."""
    return select_days(daily, label_days).select(
        F.col("time_day").alias("label_day"),
        *PAIR_KEY,
        F.col("type_4").alias("label_purchases"),
    )


def _explode_label_days(min_offset: int, max_offset: int) -> Column:
    label_days = F.array(
        *[
            F.date_add("time_day", offset)
            for offset in range(min_offset, max_offset + 1)
        ]
    )
    return F.explode(label_days).alias("label_day")


def explode_lookback_windows(
    daily: DataFrame, label_days: Sequence[date], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode each daily row into one row per label day whose lookback window contains it."""
    window_rows = select_days(daily, window_days(label_days, lookback))
    return select_days(
        window_rows.select(
            _explode_label_days(1, lookback), *DAY_PAIR_KEY, *COUNT_COLUMNS
        ),
        label_days,
        "label_day",
    )


def build_labelled_daily_rows(
    daily: DataFrame, label_days: Sequence[date], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the unaggregated daily rows of every window, each labelled only from its own label day."""
    window_rows = explode_lookback_windows(daily, label_days, lookback)
    return label_pairs(
        window_rows,
        get_label_day_purchases(daily, label_days),
        ["label_day", *PAIR_KEY],
    )


def compute_rolling_activity(
    daily: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute labelled window totals for all label days in one pass.

    A pair has a row for each day on which it is active (`is_active`) or has events in the lookback window
    (`is_candidate`). Rolling sums are computed per pair, then each daily row is exploded into the label days before
    the pair's next active day. Only daily rows are shuffled and held in memory, and a pair has at most one per day,
    so there are no hot keys.
    """
    day, age = F.col("time_day"), F.col("age")
    pair_window = Window.partitionBy(keys_with_shard(daily, PAIR_KEY)).orderBy(
        "day_number"
    )
    # The window of a label day `offset` days ahead starts `lookback - offset` days back, so the last frame covers
    # only the current day.
    frames = [
        pair_window.rangeBetween(offset - lookback, 0) for offset in range(lookback + 1)
    ]
    rolling_sums = daily.withColumn("day_number", F.unix_date(day)).select(
        *DAY_PAIR_KEY,
        F.lead(day).over(pair_window).alias("next_day"),
        F.min(day).over(frames[0]).alias("first_day"),
        *[
            F.sum(name).over(frame).alias(f"{name}_{offset}")
            for offset, frame in enumerate(frames)
            for name in COUNT_COLUMNS
        ],
    )

    def get_label_day_count(name: str) -> Column:
        return F.when(age == 0, F.col(f"{name}_{lookback}")).otherwise(0)

    def get_window_count(name: str) -> Column:
        frame_sum = F.coalesce(
            *[
                F.when(age == offset, F.col(f"{name}_{offset}"))
                for offset in range(lookback + 1)
            ]
        )
        return frame_sum - get_label_day_count(name)

    totals = (
        rolling_sums.withColumn("age", F.explode(F.lit(list(range(lookback + 1)))))
        .filter(F.coalesce(age < F.datediff("next_day", day), day.isNotNull()))
        .select(
            F.date_add(day, age).alias("label_day"),
            *PAIR_KEY,
            *[get_window_count(name).alias(name) for name in COUNT_COLUMNS],
            get_label_day_count("type_4").alias("label_purchases"),
            ((age > 0) | (F.col("first_day") < day)).alias("is_candidate"),
            (age == 0).alias("is_active"),
        )
    )
    return _with_label(totals)


def compute_rolling_totals(
    daily: DataFrame, label_days: list[date], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute `labelled_totals` for several days in one pass, keyed by `label_day` and pair."""
    activity = compute_rolling_activity(
        select_days(daily, example_days(label_days, lookback)), lookback
    )
    candidates = select_days(activity, label_days, "label_day").filter("is_candidate")
    return candidates.drop("is_candidate", "is_active")
