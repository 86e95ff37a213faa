"""Isotonic calibration of raw scores to purchase rates.

The pool adjacent violators algorithm (PAVA) gives the same result in any pooling order. Each range slice
of a group's scores is therefore pooled independently, and adjacent slices are then merged in a tree
reduction. Only pooled blocks are passed to the next level. Their rates are distinct fractions, so n examples
produce O(n^(2/3)) blocks at worst and about n^(1/3) in practice.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.metrics import score_histogram
from cartcast.operators.ordering import slice_by_range
from cartcast.session import get_shuffle_partitions

SLICES_PER_MERGE = 32


def _pool_adjacent_violators() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the PAVA step as a closure, so Spark can serialize it to executors without this package installed."""

    def pool_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("probability", ignore_index=True)
        stack: list[tuple[int, int, int]] = []
        counts = zip(blocks["examples"].tolist(), blocks["positives"].tolist())
        for start, (examples, positives) in enumerate(counts):
            while stack and stack[-1][2] * examples >= positives * stack[-1][1]:
                start, prev_examples, prev_positives = stack.pop()
                examples = examples + prev_examples
                positives = positives + prev_positives
            stack.append((start, examples, positives))
        starts, examples, positives = map(list, zip(*stack))
        last_slices = (
            blocks["last_slice"]
            .iloc[[end - 1 for end in [*starts[1:], len(blocks)]]]
            .tolist()
        )
        return blocks.iloc[starts].assign(
            examples=examples, positives=positives, last_slice=last_slices
        )

    return pool_blocks


def _pooled_blocks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per pooled block, with its lowest score and its range from `_slice` to `last_slice`."""

    def pool_by_group(blocks: DataFrame, merge_group: Column) -> DataFrame:
        grouped = blocks.withColumn("neighbours", merge_group)
        return grouped.groupBy(*keys, "neighbours").applyInPandas(
            _pool_adjacent_violators(), grouped.schema
        )

    blocks, slices_per_group = histogram.withColumn("last_slice", F.col("_slice")), 1
    while slices_per_group < get_shuffle_partitions(histogram):
        blocks = pool_by_group(blocks, F.floor(F.col("_slice") / slices_per_group))
        slices_per_group *= SLICES_PER_MERGE
    return pool_by_group(blocks, F.lit(0))


def calibrate_probabilities(scored: DataFrame, *keys: str) -> DataFrame:
    """Return the example count, positive count and `calibrated` rate of each distinct probability, per `keys`."""
    histogram = slice_by_range(score_histogram(scored, *keys), keys, ["probability"])
    block_starts = _pooled_blocks(histogram, keys).select(
        *keys,
        "probability",
        F.explode(F.sequence("_slice", "last_slice")).alias("_slice"),
        (F.col("positives") / F.col("examples")).alias("calibrated"),
    )
    cumulative_window = Window.partitionBy(*keys, "_slice").orderBy("probability")
    return (
        histogram.unionByName(block_starts, allowMissingColumns=True)
        .withColumn("calibrated", F.max("calibrated").over(cumulative_window))
        .where(F.col("examples").isNotNull())
        .drop("_slice")
    )
