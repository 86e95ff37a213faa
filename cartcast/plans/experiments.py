"""Jobs that compare and validate models. Each writes its metrics and returns the scored examples."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import days_before, example_days, shift_date
from cartcast.functions.scores import positive_class_scores, weighted_scores
from cartcast.models import tastes
from cartcast.models.boosting import CUTOFF, fit_purchase_model
from cartcast.models.logistic import L2_PENALTY, fit_logistic
from cartcast.models.tally import SingleClassError, aggregate_examples
from cartcast.models.validation import cross_validate
from cartcast.operators.counts import daily_masks, select_days
from cartcast.operators.events import summarize_events
from cartcast.operators.examples import (
    filter_repeat_buyers,
    experiment_totals,
    union_datasets,
    union_examples,
    training_examples,
)
from cartcast.operators.history import HISTORY_COLUMNS, examples_with_history
from cartcast.operators.metrics import (
    confusion_counts,
    mean_fold_scores,
    positive_class_metrics,
    ranking_quality,
)
from cartcast.operators.sampling import downsample_negatives, rebalance
from cartcast.operators.windows import build_labelled_daily_rows
from cartcast.plans.daily_store import load_or_compute_daily_counts
from cartcast.schema import DAY_PAIR_KEY, PAIR_KEY
from cartcast.session import run_concurrently, materialize, create_small_df
from cartcast.settings import (
    COUNT_GBT_CONFIG,
    LARGE_GBT_CONFIG,
    LOOKBACK_DAYS,
    NIGHTLY,
    SMALL_GBT_CONFIG,
    GBTConfig,
    ExperimentConfig,
)
from cartcast.sources.tables import write_table

NEGATIVE_RATIOS = (10, 20, 30)

# Models built on daily rows train on two label days and are tested on a third.
DAY_ROW_LABEL_DAYS = 3


def write_samples(
    examples: DataFrame, output_dir: str, ratios: Sequence[int] = NEGATIVE_RATIOS
) -> DataFrame:
    """Write a downsampled dataset for each negative-to-positive ratio to `samples/ratio=<ratio>`."""
    return write_table(
        downsample_negatives(materialize(examples), ratios),
        f"{output_dir}/samples",
        ["ratio"],
    )


def write_day_row_datasets(
    daily: DataFrame, target_day: date, output_dir: str, lookback: int = LOOKBACK_DAYS
) -> dict[str, DataFrame]:
    """Write labelled daily rows: `test` for the day before `target_day`, `train` for the two days before that."""
    *train_days, test_day = days_before(target_day, DAY_ROW_LABEL_DAYS)
    return {
        name: write_table(
            build_labelled_daily_rows(daily, label_days, lookback),
            f"{output_dir}/{name}",
        )
        for name, label_days in {"train": train_days, "test": [test_day]}.items()
    }


def cross_validate_datasets(
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    gbt_config: GBTConfig = COUNT_GBT_CONFIG,
) -> DataFrame:
    """Cross-validate each dataset of daily rows separately, and write `fold_metrics` and `mean_metrics`."""

    def validate(examples: DataFrame) -> DataFrame:
        return cross_validate(examples, ["label_day", *DAY_PAIR_KEY], gbt_config)

    spark = next(iter(datasets.values())).sparkSession
    cv_results = dict(
        zip(datasets, run_concurrently(spark, validate, datasets.values()))
    )
    metrics = union_datasets(
        **{name: result.metrics for name, result in cv_results.items()}
    )
    fold_metrics = write_table(metrics, f"{output_dir}/fold_metrics")
    write_table(mean_fold_scores(fold_metrics, "dataset"), f"{output_dir}/mean_metrics")
    return union_datasets(
        **{name: result.scores for name, result in cv_results.items()}
    )


def sweep_sampling_ratios(
    log: DataFrame,
    catalog: DataFrame,
    test_day: date,
    output_dir: str,
    ratios: Sequence[int] = NEGATIVE_RATIOS,
    sizes: Sequence[GBTConfig] = (SMALL_GBT_CONFIG, LARGE_GBT_CONFIG),
) -> DataFrame:
    """Grid-search sampling ratios and model sizes, training on the previous day and scoring `test_day` unsampled.

    `sweep_metrics` has one row per model, keyed by `ratio` and `tree_count`, with its metrics, its
    `predicted_pairs` count and an `is_best` flag for the highest positive-class F1.
    """
    train_day = shift_date(test_day, -1)
    daily = load_or_compute_daily_counts(
        log, catalog, example_days([train_day, test_day], LOOKBACK_DAYS)
    )
    train, test = (
        materialize(training_examples(daily, day)) for day in (train_day, test_day)
    )
    weighted_examples = materialize(
        aggregate_examples(downsample_negatives(train, ratios), "ratio")
    )

    def score_test_day(params: tuple[int, GBTConfig]) -> DataFrame:
        ratio, gbt_config = params
        scored = fit_purchase_model(
            weighted_examples.filter(F.col("ratio") == ratio), gbt_config
        ).score(test)
        param_columns = [
            F.lit(ratio).alias("ratio"),
            F.lit(gbt_config.trees).alias("tree_count"),
        ]
        return scored.select(
            *param_columns, *PAIR_KEY, "label", "probability", "prediction"
        )

    scored = union_examples(
        *run_concurrently(log.sparkSession, score_test_day, product(ratios, sizes))
    )
    scores = write_table(scored, f"{output_dir}/sweep_scores")
    rank_window = Window.orderBy(F.desc("buy_f1"), "tree_count", "ratio")
    metrics = (
        confusion_counts(scores, "ratio", "tree_count")
        .withColumns(weighted_scores() | positive_class_scores())
        .withColumn("predicted_pairs", F.col("tp") + F.col("fp"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
    write_table(metrics, f"{output_dir}/sweep_metrics")
    return scores


def walk_forward(
    log: DataFrame,
    catalog: DataFrame,
    target_days: Sequence[date],
    output_dir: str,
    experiment: ExperimentConfig = NIGHTLY,
) -> DataFrame:
    """Backtest daily retraining, and write each target day's positive-class metrics to `backtest_metrics`.

    To avoid leakage, each day's model and features use only earlier days; its own events are used only as labels.
    """
    spark = log.sparkSession
    input_days = [
        day for target in target_days for day in experiment.input_days(target)
    ]
    daily = load_or_compute_daily_counts(
        log, catalog, sorted({*input_days, *target_days})
    )

    def backtest_day(day: date) -> DataFrame:
        examples, _ = experiment_totals(
            select_days(daily, experiment.input_days(day)), day, experiment
        )
        model = fit_purchase_model(
            aggregate_examples(rebalance(examples, experiment)), experiment.boosting
        )
        candidates = training_examples(
            daily, day, experiment.scoring_lookback, experiment.scoring_cap
        )
        scored = model.score(candidates)
        return scored.select(
            F.lit(day).alias("target_day"),
            *PAIR_KEY,
            "label",
            "probability",
            "prediction",
        )

    scores = write_table(
        union_examples(*run_concurrently(spark, backtest_day, target_days)),
        f"{output_dir}/backtest_scores",
    )
    write_table(
        positive_class_metrics(scores, "target_day"), f"{output_dir}/backtest_metrics"
    )
    return scores


def backtest_history_model(
    log: DataFrame,
    catalog: DataFrame,
    test_day: date,
    output_dir: str,
    experiment: ExperimentConfig = NIGHTLY,
) -> DataFrame:
    """Score `test_day` with a window-count model and with one that adds recency and history features.

    Both are trained on the previous day. Writes `train_features`, `test_features`, `count_model`, `history_model`,
    `history_scores`, and each model's ROC AUC and positive-class metrics to `history_metrics`.
    """
    spark = log.sparkSession
    daily = materialize(
        summarize_events(
            log, catalog, lambda df: daily_masks(df.filter(df.time_day <= test_day))
        )
    )

    def write_features(name: str, day: date, cap: int) -> DataFrame:
        examples = filter_repeat_buyers(
            examples_with_history(daily, day, experiment.lookback), cap
        )
        return write_table(examples, f"{output_dir}/{name}_features")

    train = write_features("train", shift_date(test_day, -1), experiment.training_cap)
    scores = write_features("test", test_day, experiment.scoring_cap)
    sample = downsample_negatives(
        train, [experiment.negative_ratio], seed=experiment.seed
    )
    weighted_examples = materialize(aggregate_examples(sample, *HISTORY_COLUMNS))
    gbt_config = experiment.boosting
    configs = {
        "count": gbt_config,
        "history": replace(gbt_config, inputs=(*gbt_config.inputs, *HISTORY_COLUMNS)),
    }
    for name, model in zip(
        configs,
        run_concurrently(
            spark,
            lambda config: fit_purchase_model(weighted_examples, config),
            configs.values(),
        ),
    ):
        model.save(spark, f"{output_dir}/{name}_model")
        scores = (
            model.score(scores)
            .withColumnRenamed("probability", f"{name}_probability")
            .drop("prediction")
        )
    scores = write_table(scores, f"{output_dir}/history_scores")

    probabilities = [F.col(f"{name}_probability").alias(name) for name in configs]
    scores_by_model = scores.unpivot("label", probabilities, "model", "probability")
    predictions = scores_by_model.withColumn(
        "prediction", (F.col("probability") > CUTOFF).cast("double")
    )
    metrics = positive_class_metrics(predictions, "model").join(
        ranking_quality(scores_by_model, "model"), "model"
    )
    write_table(metrics, f"{output_dir}/history_metrics")
    return scores


def _fit_preference_model(
    log: DataFrame, catalog: DataFrame, day: date, output_dir: str
) -> tuple[tastes.PreferenceSettings, DataFrame]:
    """Fit and write `taste_weights`, and return the fitted settings with the history used to fit them."""
    history = tastes.pair_history(log, day)
    settings = tastes.fit_weights(log, catalog, day, history=history)
    weights = [(name, getattr(settings, name)) for name in tastes.SOURCES]
    weights_df = create_small_df(
        log.sparkSession, weights, "source string, weight double"
    )
    write_table(weights_df.coalesce(1), f"{output_dir}/taste_weights")
    return settings, history


def propose_cold_pairs(
    log: DataFrame, catalog: DataFrame, target_day: date, output_dir: str
) -> DataFrame:
    """Fit `taste_weights` on the days before `target_day`, and write each user's top candidates to `cold_pairs`."""
    settings, history = _fit_preference_model(log, catalog, target_day, output_dir)
    candidates = tastes.cold_pair_candidates(
        log, catalog, target_day, settings, history
    )
    return write_table(candidates, f"{output_dir}/cold_pairs")


def backtest_cold_pairs(
    log: DataFrame, catalog: DataFrame, test_day: date, output_dir: str
) -> DataFrame:
    """Fit `taste_weights` on the days before `test_day`, and write that day's candidate recall to `cold_recall`."""
    settings, history = _fit_preference_model(log, catalog, test_day, output_dir)
    recall = tastes.backtest_cold_candidates(log, catalog, test_day, settings, history)
    return write_table(recall, f"{output_dir}/cold_recall")


def score_logistic_baseline(
    train: DataFrame, test: DataFrame, output_dir: str, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a logistic regression, write its `coefficients` and score `test`.

    If `train` has only one class, no finite solution exists, so the coefficients and scores are empty.
    """
    try:
        model = fit_logistic(aggregate_examples(train), penalty)
    except SingleClassError:
        terms, scores = {}, test.withColumn(
            "probability", F.lit(None).cast("double")
        ).filter(F.lit(False))
    else:
        terms, scores = model.terms(), model.score(test)
    coefficients = create_small_df(
        train.sparkSession, terms.items(), "term string, coefficient double"
    )
    write_table(coefficients.coalesce(1), f"{output_dir}/coefficients")
    return scores
