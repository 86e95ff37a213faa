"""Joins between a small micro-batch and large tables: the catalogue and the event history.

Events can arrive or be redelivered arbitrarily late. A watermark would eventually drop them, so history is stored
in tables partitioned by day instead of in expiring state. Each micro-batch reads only the relevant days and
filters them to its own keys before any shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.counts import merge_masks
from cartcast.operators.joins import Dimension, lookup
from cartcast.schema import (
    DAY_PAIR_KEY,
    EVENT_COLUMNS,
    MASK_COLUMNS,
    MASKS_DDL,
    PAIR_KEY,
    PAIR_DDL,
)
from cartcast.session import materialize
from cartcast.sources.day_table import DayTable


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: list[str], may_be_hot: bool = True
) -> DataFrame:
    """Return the rows of `df` whose join key occurs in the batch."""
    return lookup(
        df, batch_df, keys, "left_semi", few_match=True, may_be_hot=may_be_hot
    )


def filter_batch_to_catalog(
    batch_df: DataFrame,
    catalog: Dimension,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Filter the batch to catalogue items and apply `aggregate`, which must process each item independently.

    The batch is read once. A catalogue larger than the aggregated batch is scanned for matching items, not shuffled.
    """
    if catalog.is_small:
        return aggregate(catalog.join(batch_df, "left_semi"))
    agg_df = materialize(aggregate(batch_df))
    if agg_df.count() >= catalog.n_rows:
        return catalog.join(agg_df, "left_semi")
    return lookup(
        agg_df,
        materialize(filter_by_batch_keys(catalog.table, agg_df, catalog.keys)),
        catalog.keys,
        "left_semi",
    )


def filter_new_events(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the batch's events that are not in `seen_df`.

    `seen_df` is deduplicated, so a pair has at most 96 events per day and no skew handling is needed.
    """
    return batch_df.join(
        filter_by_batch_keys(seen_df, batch_df, PAIR_KEY, may_be_hot=False),
        EVENT_COLUMNS,
        "left_anti",
    )


def expand_days_by_offsets(days: Iterable[date], offsets: range) -> list[date]:
    """Add each offset to each day and return the sorted distinct dates, omitting any outside the supported range."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


class MaskHistory:
    """Stores the hourly bitmasks per day and pair from each micro-batch of a stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DayTable(
            spark, path, f"time_day date, {PAIR_DDL}, {MASKS_DDL}, batch_id bigint"
        )

    def merged_with(
        self, masks_df: DataFrame, batch_id: int, days: Sequence[date]
    ) -> DataFrame:
        """Return the masks and counts of the batch's pairs on `days`, merged across this and all previous batches."""
        history_df = filter_by_batch_keys(
            self.table.read(days).filter(F.col("batch_id") < batch_id),
            masks_df,
            PAIR_KEY,
        )
        # Repartition by pair so this merge and any downstream window over a pair's days share one shuffle.
        return merge_masks(
            history_df.select(*DAY_PAIR_KEY, *MASK_COLUMNS)
            .union(masks_df.select(*DAY_PAIR_KEY, *MASK_COLUMNS))
            .repartition(*PAIR_KEY)
        )
