"""Definitions of the nine features and the label, shared by training, scoring and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from cartcast.settings import FEATURE_WEIGHTS, FeatureWeights


def event_total() -> Column:
    """Return the sum of type_1..type_4."""
    return sum(F.col(count_col) for count_col in COUNT_COLUMNS)


def weighted_counts(weights: Sequence[int] = FEATURE_WEIGHTS.counts) -> list[Column]:
    """Multiply each count column by its weight."""
    return [
        F.col(count_col) * weight
        for count_col, weight in zip(COUNT_COLUMNS, weights, strict=True)
    ]


def intent_score(weights: Sequence[int] = FEATURE_WEIGHTS.intent) -> Column:
    """Return a weighted sum that increases with views, favourites and cart adds, and decreases with purchases."""
    return sum(weighted_counts(weights))


def smoothed_shares() -> list[Column]:
    """Return (count + 1) / (total events + 1) for each behaviour type. The four shares sum to more than 1."""
    denominator = event_total() + 1
    return [(F.col(count_col) + 1) / denominator for count_col in COUNT_COLUMNS]


def feature_columns(weights: FeatureWeights = FEATURE_WEIGHTS) -> dict[str, Column]:
    """Return features t1..t9 keyed by name: four weighted counts, the intent score and four smoothed shares."""
    features = [
        *weighted_counts(weights.counts),
        intent_score(weights.intent),
        *smoothed_shares(),
    ]
    return {
        name: feature.cast("double")
        for name, feature in zip(FEATURE_COLUMNS, features, strict=True)
    }


def purchase_label(purchases: Column) -> Column:
    """Return 1.0 if there is at least one purchase, otherwise 0.0. A null count is treated as zero."""
    return F.when(purchases > 0, 1.0).otherwise(0.0)
