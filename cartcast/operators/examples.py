"""Feature tables for training examples and scoring candidates."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.features import feature_columns
from cartcast.operators.frames import union_all
from cartcast.operators.windows import (
    labelled_totals,
    compute_rolling_totals,
    window_totals,
)
from cartcast.schema import FEATURE_COLUMNS, PAIR_KEY
from cartcast.settings import (
    LOOKBACK_DAYS,
    SCORING_PURCHASE_CAP,
    TRAINING_PURCHASE_CAP,
    FEATURE_WEIGHTS,
    ExperimentConfig,
    FeatureWeights,
)


def with_features(
    totals: DataFrame, weights: FeatureWeights = FEATURE_WEIGHTS
) -> DataFrame:
    """Add features t1..t9, derived from the type_1..type_4 counts."""
    return totals.withColumns(feature_columns(weights))


def filter_repeat_buyers(totals: DataFrame, cap: int) -> DataFrame:
    """Keep the pairs with fewer than `cap` purchases in their window."""
    return totals.filter(F.col("type_4") < cap)


def training_examples(
    activity: DataFrame,
    label_day: date,
    lookback: int = LOOKBACK_DAYS,
    cap: int = TRAINING_PURCHASE_CAP,
) -> DataFrame:
    """Return labelled window totals for the pairs eligible for training."""
    return filter_repeat_buyers(labelled_totals(activity, label_day, lookback), cap)


def scoring_candidates(
    activity: DataFrame,
    target_day: date,
    lookback: int = LOOKBACK_DAYS,
    cap: int = SCORING_PURCHASE_CAP,
) -> DataFrame:
    """Return window totals for the pairs to score for `target_day`."""
    return filter_repeat_buyers(window_totals(activity, target_day, lookback), cap)


def experiment_totals(
    daily: DataFrame, target_day: date, experiment: ExperimentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return an experiment's training examples, tagged with `label_day`, and its candidates for `target_day`."""
    examples = compute_rolling_totals(
        daily, experiment.label_days(target_day), experiment.lookback
    )
    candidates = scoring_candidates(
        daily, target_day, experiment.scoring_lookback, experiment.scoring_cap
    )
    return filter_repeat_buyers(examples, experiment.training_cap), candidates


def union_examples(*tables: DataFrame) -> DataFrame:
    """Union tables by column name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, tables)


def union_datasets(**datasets: DataFrame) -> DataFrame:
    """Union tables, tagging each with its name in a leading `dataset` column. Missing labels are filled with null."""
    tagged = [
        table.select(F.lit(name).alias("dataset"), "*")
        for name, table in datasets.items()
    ]
    return union_all(*tagged)


def project_model_columns(
    examples: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str] = FEATURE_COLUMNS,
    label_col: str = "label",
) -> DataFrame:
    """Select the keys and label, and assemble `input_cols` in order into a `features` array."""
    features = F.array(*[F.col(name).cast("double") for name in input_cols])
    return examples.select(
        *keys, F.col(label_col).alias("label"), features.alias("features")
    )


def predicted_pairs(scored: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct pairs with at least one positive prediction, per `keys`."""
    prediction = F.col("prediction")
    return (
        scored.filter((prediction > 0) & ~F.isnan(prediction))
        .select(*keys, *PAIR_KEY)
        .distinct()
    )


def order_pairs(pairs: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, then numerically by user and item id."""
    return pairs.orderBy(*keys, *PAIR_KEY)
