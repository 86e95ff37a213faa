"""Evaluation of gradient-boosted trees: cross-validation, per-iteration loss and feature importance."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.models.boosting import PurchaseModel, fit_purchase_model
from cartcast.models.tally import aggregate_examples
from cartcast.operators.examples import union_examples
from cartcast.operators.metrics import positive_class_metrics
from cartcast.operators.sampling import FOLDS, assign_folds
from cartcast.session import (
    run_concurrently,
    materialize,
    make_scratch_path,
    create_small_df,
)
from cartcast.settings import LARGE_GBT_CONFIG, SMALL_GBT_CONFIG, GBTConfig
from cartcast.sources.tables import write_table


class CrossValidationResult(NamedTuple):
    """Examples with their `fold` and out-of-fold score, and positive-class metrics per fold."""

    scores: DataFrame
    metrics: DataFrame


def cross_validate(
    examples: DataFrame, keys: Sequence[str], config: GBTConfig, folds: int = FOLDS
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation.

    Examples are aggregated once and reused for all fits and metrics, and the fits run concurrently. The
    examples are written partitioned by fold, so each model reads only the rows it scores.
    """
    spark = examples.sparkSession
    fold = F.col("fold")
    partitioned = write_table(
        assign_folds(examples, keys, folds=folds),
        make_scratch_path(spark, "folds"),
        ["fold"],
    )
    aggregated = materialize(aggregate_examples(partitioned, "fold"))
    fold_ids = sorted(
        fold_id for (fold_id,) in aggregated.select(fold).distinct().collect()
    )

    def fit_excluding_fold(fold_id: int) -> PurchaseModel:
        return fit_purchase_model(
            aggregated.filter(fold != fold_id), config, both_classes=False
        )

    models = dict(zip(fold_ids, run_concurrently(spark, fit_excluding_fold, fold_ids)))

    def score_held_out(df: DataFrame) -> DataFrame:
        if not models:
            return df.withColumns(
                dict.fromkeys(["probability", "prediction"], F.lit(None).cast("double"))
            )
        return union_examples(
            *[
                model.score(df.filter(fold == fold_id))
                for fold_id, model in models.items()
            ]
        )

    metrics = positive_class_metrics(
        score_held_out(aggregated), "fold", weight="weight"
    )
    return CrossValidationResult(score_held_out(partitioned), metrics)


def boosting_curve(
    train: DataFrame, test: DataFrame, config: GBTConfig = LARGE_GBT_CONFIG
) -> DataFrame:
    """Compute train and test log loss after each tree, flagging the first iteration with the lowest test loss."""
    train_agg, test_agg = (
        materialize(aggregate_examples(examples)) for examples in (train, test)
    )
    model = fit_purchase_model(train_agg, config)
    train_loss = model.loss_by_tree(train_agg)
    if test_agg.isEmpty():
        test_loss, best_index = [None] * len(train_loss), None
    else:
        test_loss = model.loss_by_tree(test_agg)
        best_index = test_loss.index(min(test_loss))
    rows = [
        (i + 1, *losses, i == best_index)
        for i, losses in enumerate(zip(train_loss, test_loss))
    ]
    return create_small_df(
        train.sparkSession,
        rows,
        "tree_count int, train_loss double, test_loss double, is_best boolean",
    )


def feature_importance(
    examples: DataFrame, config: GBTConfig = SMALL_GBT_CONFIG
) -> DataFrame:
    """Fit a model and rank its features by their share of the split gain across all trees."""
    importances = (
        fit_purchase_model(aggregate_examples(examples), config)
        .trees.featureImportances.toArray()
        .tolist()
    )
    ranked = sorted(zip(config.inputs, importances), key=lambda entry: -entry[1])
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_small_df(
        examples.sparkSession, rows, "feature string, importance double, rank int"
    )
