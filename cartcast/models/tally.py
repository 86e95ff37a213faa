"""Training data as weighted examples: one row per combination of counts and label, weighted by its frequency.

Every model input is a function of four small counts, so billions of examples contain only thousands of
distinct rows. Fitting on the weighted rows minimises the same loss as fitting on the raw examples, but
the raw examples are scanned once instead of once per tree level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.schema import COUNT_COLUMNS
from cartcast.session import materialize

ROWS_PER_TASK = 20_000

# MLlib requires at least as many rows as a feature has bins or categories.
MIN_ROWS = 64


class SingleClassError(ValueError):
    """The training data lacks buyers, non-buyers or both."""


def aggregate_examples(examples: DataFrame, *keys: str) -> DataFrame:
    """Group examples by `keys`, counts and label, with each group's row count as its `weight`."""
    return examples.groupBy(*keys, *COUNT_COLUMNS, "label").agg(
        F.count("*").alias("weight")
    )


def require_both_classes(weighted_examples: DataFrame) -> None:
    """Raise SingleClassError unless the examples include both buyers and non-buyers."""
    _check_labels(*weighted_examples.agg(F.min("label"), F.max("label")).first())


def _check_labels(min_label: float | None, max_label: float | None) -> None:
    if min_label == max_label:
        found = (
            "no examples"
            if min_label is None
            else f"only examples with label {min_label}"
        )
        raise SingleClassError(
            f"training needs buyers and non-buyers, but there are {found}"
        )


def prepare_training_rows(
    weighted_examples: DataFrame,
    both_classes: bool = True,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Materialize weighted examples in a few deterministically sorted partitions for MLlib's iterative training.

    MLlib picks split thresholds from a uniform sample of rows, which could miss the few rows that carry
    most of the weight, so high-weight rows are split into copies of at most the mean weight. `extra_cols`
    lists the grouping keys that are also model inputs.
    """
    aggregated = materialize(
        weighted_examples.groupBy(*COUNT_COLUMNS, *extra_cols, "label").agg(
            F.sum("weight").alias("weight")
        )
    )
    n_rows, total_weight, min_label, max_label = aggregated.agg(
        F.count("*"), F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if both_classes or n_rows == 0:
        _check_labels(min_label, max_label)
    n_rows = max(n_rows, MIN_ROWS)
    n_copies = F.ceil(F.col("weight") / (total_weight / n_rows))
    exploded = aggregated.withColumn("piece", F.explode(F.sequence(F.lit(1), n_copies)))
    sort_cols = [*COUNT_COLUMNS, *extra_cols, "label", "piece"]
    return (
        exploded.withColumn("weight", F.col("weight") / n_copies)
        .repartition(math.ceil(n_rows / ROWS_PER_TASK), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("piece")
        .transform(materialize)
    )
