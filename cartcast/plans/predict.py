"""End-to-end prediction jobs that train, save and evaluate a model and write the next-day submission.

Each job overwrites `model`, `scores` and `submission` in its output directory, and returns the scores.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import days_before
from cartcast.functions.scores import accuracy, example_count
from cartcast.models.boosting import PurchaseModel, fit_purchase_model
from cartcast.models.tally import require_both_classes, aggregate_examples
from cartcast.operators.counts import select_days
from cartcast.operators.examples import (
    experiment_totals,
    union_datasets,
    union_examples,
)
from cartcast.operators.frames import union_all
from cartcast.operators.metrics import confusion_counts, weighted_metrics
from cartcast.operators.prepared import (
    count_dropped_rows,
    prepared_candidates,
    prepared_examples,
)
from cartcast.operators.sampling import rebalance, split_examples
from cartcast.plans.daily_store import load_or_compute_daily_counts
from cartcast.plans.experiments import (
    DAY_ROW_LABEL_DAYS,
    cross_validate_datasets,
    write_day_row_datasets,
)
from cartcast.session import run_concurrently, materialize
from cartcast.settings import (
    COUNT_GBT_CONFIG,
    LONG_WINDOW,
    LOOKBACK_DAYS,
    SHORT_WINDOW,
    GBTConfig,
    ExperimentConfig,
)
from cartcast.sources.csv import read_example_table
from cartcast.sources.submission import write_submission
from cartcast.sources.tables import write_table


def fit_with_holdout(
    examples: DataFrame, output_dir: str, experiment: ExperimentConfig = SHORT_WINDOW
) -> PurchaseModel:
    """Fit and save a model on the training split, and write `holdout_metrics` for the holdout split."""
    examples_with_split = split_examples(
        examples, experiment.holdout_share, experiment.seed
    )
    weighted_examples = materialize(aggregate_examples(examples_with_split, "side"))
    model = fit_purchase_model(
        weighted_examples.filter(F.col("side") == "fit"), experiment.boosting
    )
    model.save(examples.sparkSession, f"{output_dir}/model")
    holdout = model.score(weighted_examples.filter(F.col("side") == "holdout"))
    write_table(
        weighted_metrics(holdout, weight="weight"), f"{output_dir}/holdout_metrics"
    )
    return model


def fit_and_score_splits(
    examples: DataFrame, output_dir: str, experiment: ExperimentConfig = SHORT_WINDOW
) -> DataFrame:
    """Run `fit_with_holdout` and return every example with its split (`side`) and score."""
    model = fit_with_holdout(examples, output_dir, experiment)
    return model.score(
        split_examples(examples, experiment.holdout_share, experiment.seed)
    )


def _publish(model: PurchaseModel, candidates: DataFrame, output_dir: str) -> DataFrame:
    scores = write_table(model.score(candidates), f"{output_dir}/scores")
    write_submission(scores, f"{output_dir}/submission", overwrite=True)
    return scores


def predict_from_counts(
    daily: DataFrame,
    target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = SHORT_WINDOW,
) -> DataFrame:
    """Predict `target_day` from window totals of daily counts, downsampling negatives for training."""
    examples, candidates = experiment_totals(daily, target_day, experiment)
    model = fit_with_holdout(rebalance(examples, experiment), output_dir, experiment)
    return _publish(model, candidates, output_dir)


def predict_from_log(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = SHORT_WINDOW,
    store_dir: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Predict `target_day` from the raw log, using window totals.

    With `store_dir`, daily counts are reused from that store. Partitions that are missing, or were built from
    a different log or catalog, are recomputed.
    """
    daily = load_or_compute_daily_counts(
        log, catalog, experiment.input_days(target_day), store_dir, dedupe
    )
    return predict_from_counts(daily, target_day, output_dir, experiment)


def _filter_valid_rows(
    labelled: list[DataFrame],
    unlabelled: DataFrame,
    output_dir: str,
    experiment: ExperimentConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid examples and candidates, and write dropped row counts by reason to `dropped_rows`."""
    all_labelled = union_examples(*labelled)
    dropped_counts = union_datasets(
        labelled=count_dropped_rows(all_labelled, experiment.training_cap),
        unlabelled=count_dropped_rows(unlabelled, experiment.scoring_cap),
    )
    write_table(dropped_counts, f"{output_dir}/dropped_rows")
    return prepared_examples(
        all_labelled, experiment.training_cap
    ), prepared_candidates(unlabelled, experiment.scoring_cap)


def predict_from_prepared(
    labelled: list[DataFrame],
    unlabelled: DataFrame,
    output_dir: str,
    experiment: ExperimentConfig = SHORT_WINDOW,
) -> DataFrame:
    """Union the pre-sampled `labelled` tables, train on their valid rows and score the valid rows of `unlabelled`."""
    examples, candidates = _filter_valid_rows(
        labelled, unlabelled, output_dir, experiment
    )
    return _publish(
        fit_with_holdout(examples, output_dir, experiment), candidates, output_dir
    )


def predict_from_csv(
    spark: SparkSession,
    labelled_csv: str,
    unlabelled_csv: str,
    output_dir: str,
    experiment: ExperimentConfig = LONG_WINDOW,
    multi_line: bool = False,
) -> DataFrame:
    """Train on one prepared CSV table and score another, writing malformed lines to `csv_quarantine`.

    Returns the scores of both, distinguished by `row_kind`. Examples also include their split (`side`).
    """
    labelled, unlabelled = (
        materialize(
            read_example_table(
                spark, path, f"{output_dir}/csv_quarantine/{name}", multi_line
            )
        )
        for name, path in {
            "labelled": labelled_csv,
            "unlabelled": unlabelled_csv,
        }.items()
    )
    examples, candidates = _filter_valid_rows(
        [labelled], unlabelled, output_dir, experiment
    )
    model = fit_with_holdout(examples, output_dir, experiment)
    examples_with_split = split_examples(
        examples, experiment.holdout_share, experiment.seed
    )
    return union_all(
        model.score(examples_with_split).withColumn("row_kind", F.lit("example")),
        _publish(model, candidates, output_dir).withColumn(
            "row_kind", F.lit("candidate")
        ),
    )


def predict_from_day_rows(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    boosting: GBTConfig = COUNT_GBT_CONFIG,
    lookback: int = LOOKBACK_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Predict `target_day` from individual daily rows, submitting a user-item pair if any of its rows is positive.

    Also writes the train and test datasets, their cross-validation metrics, and `dataset_report` with the
    positive count and the fitted model's accuracy for each dataset.
    """
    spark = log.sparkSession
    daily = load_or_compute_daily_counts(
        log,
        catalog,
        days_before(target_day, DAY_ROW_LABEL_DAYS + lookback),
        dedupe=dedupe,
    )
    datasets = write_day_row_datasets(daily, target_day, output_dir, lookback)
    weighted_examples = materialize(
        aggregate_examples(union_datasets(**datasets), "dataset")
    )
    train = weighted_examples.filter(F.col("dataset") == "train")
    require_both_classes(train)

    tasks = [
        lambda: fit_purchase_model(train, boosting),
        lambda: cross_validate_datasets(datasets, output_dir, boosting),
    ]
    model, _ = run_concurrently(spark, lambda task: task(), tasks)
    model.save(spark, f"{output_dir}/model")
    report = confusion_counts(
        model.score(weighted_examples), "dataset", weight="weight"
    ).select(
        "dataset",
        example_count().alias("examples"),
        (F.col("tp") + F.col("fn")).alias("positives"),
        accuracy().alias("accuracy"),
    )
    write_table(report, f"{output_dir}/dataset_report")
    return _publish(
        model, select_days(daily, days_before(target_day, lookback)), output_dir
    )
