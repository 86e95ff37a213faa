"""Hourly and daily behaviour counts per user-item pair. Events are deduplicated by default."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.masks import behavior_masks, mask_counts
from cartcast.functions.times import is_date_in_days, is_hour_in_days
from cartcast.operators.events import behavior_indicators, summarize_events
from cartcast.operators.layout import (
    COPIES_COLUMN,
    SHARD_COLUMN,
    PairLayout,
    keys_with_shard,
)
from cartcast.schema import DAY_PAIR_KEY, MASK_COLUMNS, PAIR_KEY


def timestamp_counts(events: DataFrame) -> DataFrame:
    """Aggregate events per pair and hour into a 0/1 indicator for each behaviour."""
    indicators = [
        F.max(indicator).alias(name)
        for name, indicator in behavior_indicators().items()
    ]
    return events.groupBy(*PAIR_KEY, "event_hour", "time_day").agg(*indicators)


def daily_masks(events: DataFrame, *carried: str) -> DataFrame:
    """Aggregate events per day and pair into hour bitmasks and the counts derived from them."""
    return (
        events.groupBy(*keys_with_shard(events, DAY_PAIR_KEY), *carried)
        .agg(*behavior_masks())
        .withColumns(mask_counts())
    )


def merge_masks(daily: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the bitmasks of each day and pair with bitwise OR and recompute the counts."""
    masks = [F.bit_or(name).alias(name) for name in MASK_COLUMNS]
    return (
        daily.groupBy(DAY_PAIR_KEY).agg(*masks, *extra_aggs).withColumns(mask_counts())
    )


def daily_counts(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Compute type_1..type_4 counts per day and pair. Duplicates are counted if `dedupe` is false."""
    if dedupe:
        return daily_masks(events).drop(*MASK_COLUMNS)
    copies = F.col(COPIES_COLUMN) if COPIES_COLUMN in events.columns else F.lit(1)
    sums = [
        F.sum(indicator * copies).alias(name)
        for name, indicator in behavior_indicators().items()
    ]
    return events.groupBy(keys_with_shard(events, DAY_PAIR_KEY)).agg(*sums)


def count_log_events(
    log: DataFrame,
    catalog: DataFrame,
    days: Sequence[date] | None = None,
    dedupe: bool = True,
    sharded: bool = False,
) -> DataFrame:
    """Compute `daily_counts` for the log's events on catalogue items, optionally filtered to `days`.

    The aggregation and its output are partitioned by a `PairLayout`, built by first counting and sampling the log.
    If `sharded`, the shard column is kept so that windows over a pair's days need no further shuffle.
    """
    layout = PairLayout.of(
        log if days is None else log.filter(is_hour_in_days("event_time", days))
    )
    # Cast the join key to the log's type: equal ids only hash the same if their types match.
    items = catalog.select(
        F.col("item_id").try_cast(log.select("item_id").schema[0].dataType)
    )
    daily = summarize_events(
        log,
        items,
        lambda df: daily_counts(layout.gather_events(df), dedupe),
        days,
        layout,
    )
    return daily if sharded else daily.drop(SHARD_COLUMN)


def select_days(
    df: DataFrame, days: Sequence[date], date_col: str = "time_day"
) -> DataFrame:
    """Filter rows to `days`. Partition pruning applies if the table is partitioned by day."""
    return df.filter(is_date_in_days(date_col, days))


def distinct_days(df: DataFrame, date_col: str = "time_day") -> list[date]:
    """Collect the distinct days in ascending order. The result grows with the date range, not the row count."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())
