"""Evaluation metrics for scored examples, grouped by `keys`. All metrics are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import (
    purchase_metrics,
    positive_class_scores,
    weighted_scores,
)
from cartcast.operators.ordering import running_totals, slice_by_range

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    scored: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Count tp, fp, fn and tn over the rows whose label and prediction are both 0 or 1.

    `weight` names a column holding the number of examples each row represents.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    row_weight = F.col(weight) if weight else F.lit(1)
    cell_counts = [
        F.coalesce(
            F.sum(F.when((label == actual) & (prediction == predicted), row_weight)),
            F.lit(0),
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        scored.filter(label.isin(0, 1) & prediction.isin(0, 1))
        .groupBy(*keys)
        .agg(*cell_counts)
    )


def weighted_metrics(
    scored: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Compute accuracy, class-weighted precision, recall and F1, and the baseline F1 of never predicting a purchase."""
    return (
        confusion_counts(scored, *keys, weight=weight)
        .withColumns(weighted_scores())
        .drop(*CONFUSION_CELLS)
    )


def positive_class_metrics(
    scored: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Compute the confusion counts and the precision, recall and F1 of the purchase class (0 where undefined)."""
    return confusion_counts(scored, *keys, weight=weight).withColumns(
        positive_class_scores()
    )


def mean_fold_scores(fold_metrics: DataFrame, *keys: str) -> DataFrame:
    """Compute the unweighted mean of each `positive_class_metrics` score across folds."""
    means = [
        F.avg(f"buy_{metric}").alias(f"mean_{metric}")
        for metric in ("precision", "recall", "f1")
    ]
    return fold_metrics.groupBy(*keys).agg(F.count("*").alias("folds"), *means)


def score_histogram(scored: DataFrame, *keys: str) -> DataFrame:
    """Count `examples` and `positives` per distinct probability, over the rows with a valid label and score."""
    valid = scored.filter(
        F.col("label").isin(0, 1) & F.col("probability").between(0, 1)
    )
    return valid.groupBy(*keys, "probability").agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )


def cutoff_curve(scored: DataFrame, *keys: str) -> DataFrame:
    """Return the score histogram with counts of rows (`predicted`) and positives (`hits`) at or above each score."""
    order_by = [F.desc("probability")]
    sliced = slice_by_range(score_histogram(scored, *keys), keys, order_by)
    curve = running_totals(
        sliced,
        keys,
        order_by,
        {name: F.col(name) for name in ("examples", "positives")},
    )
    return curve.withColumnsRenamed(
        {"running_examples": "predicted", "running_positives": "hits"}
    )


def ranking_quality(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ROC AUC (ties count as half) and average precision. A metric is null if a class it needs is absent."""
    positives = F.col("positives")
    true_positives = F.col("hits")
    negatives = F.col("examples") - positives
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    return (
        cutoff_curve(scored, *keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(
                F.sum(true_positives / F.col("predicted") * positives), F.sum(positives)
            ).alias("average_precision"),
        )
    )


def best_cutoff(scored: DataFrame, *keys: str) -> DataFrame:
    """Find the probability cutoff that maximizes F1 for the purchase class. Ties go to the highest cutoff."""
    buy_f1 = purchase_metrics(
        F.col("hits"), F.col("predicted"), F.col("total_positives")
    )["buy_f1"]
    cutoff_metrics = F.struct(
        F.col("probability").alias("cutoff"),
        "predicted",
        "hits",
        F.col("total_positives").alias("positives"),
        buy_f1.alias("buy_f1"),
    )
    best = F.max_by(cutoff_metrics, F.struct(buy_f1, "probability")).alias("best")
    return cutoff_curve(scored, *keys).groupBy(*keys).agg(best).select(*keys, "best.*")
