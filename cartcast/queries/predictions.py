"""Queries that train models. Results depend on the fitted model, so tests check properties and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import days_before
from cartcast.models import validation
from cartcast.operators.examples import union_examples
from cartcast.plans import cycle, experiments, nightly, predict
from cartcast.queries.season import (
    EARLIER_LABEL_DAY,
    FEED_DAYS,
    LABEL_DAY,
    TARGET_DAY,
    TEST_DAY,
    load_log_and_catalog,
    load_daily_counts,
    load_sample_examples,
    load_sample_rows,
)
from cartcast.schema import COUNT_COLUMNS
from cartcast.session import materialize, make_scratch_path
from cartcast.settings import LONG_WINDOW, LOOKBACK_DAYS, SHORT_WINDOW
from cartcast.sources.tables import load_table, get_table_path


def predict_short_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probabilities for 19 December using three-day totals and 30 shallow trees."""
    output_dir = make_scratch_path(spark, "short_window")
    return predict.predict_from_log(
        *load_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir, SHORT_WINDOW
    )


def predict_long_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probabilities for 19 December using five-day totals and 100 deeper trees."""
    output_dir = make_scratch_path(spark, "long_window")
    return predict.predict_from_log(
        *load_log_and_catalog(spark, data_dir),
        TARGET_DAY,
        output_dir,
        LONG_WINDOW,
        output_dir
    )


def predict_from_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probabilities for 19 December from raw daily counts."""
    output_dir = make_scratch_path(spark, "day_rows")
    return predict.predict_from_day_rows(
        *load_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir
    )


def predict_from_prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the prepared samples and predict purchase probabilities for the prepared candidates."""
    candidates = load_table(spark, data_dir, "scoring_examples")
    output_dir = make_scratch_path(spark, "prepared_tables")
    return predict.predict_from_prepared(
        [load_sample_rows(spark, data_dir)], candidates, output_dir
    )


def nightly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates for 17 to 19 December with a single model saved before 17 December."""
    log, catalog = load_log_and_catalog(spark, data_dir)
    output_dir = make_scratch_path(spark, "nightly")
    deployment = nightly.deploy_model(log, catalog, LABEL_DAY, output_dir)
    return nightly.score_days(
        log, catalog, deployment, [LABEL_DAY, TEST_DAY, TARGET_DAY], output_dir
    )


def daily_prediction_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates for 19 to 25 December, retraining each day on the data received so far."""
    log, catalog = load_log_and_catalog(spark, data_dir)
    feed = load_table(spark, data_dir, "behavior_feed")
    output_dir = make_scratch_path(spark, "cycle")
    return union_examples(
        *[cycle.run_night(log, feed, catalog, day, output_dir) for day in FEED_DAYS]
    )


def train_holdout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 70% of the user-item pairs and score every prepared example."""
    scores = predict.fit_and_score_splits(
        load_sample_examples(spark, data_dir), make_scratch_path(spark, "holdout_model")
    )
    return scores.select("row_id", "label", "side", "probability", "prediction")


def cross_validate_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the daily training and test datasets separately and return out-of-fold predictions."""
    output_dir = make_scratch_path(spark, "cross_validation")
    daily_counts = load_daily_counts(
        spark,
        data_dir,
        days_before(TARGET_DAY, experiments.DAY_ROW_LABEL_DAYS + LOOKBACK_DAYS),
    )
    datasets = experiments.write_day_row_datasets(
        materialize(daily_counts), TARGET_DAY, output_dir
    )
    return experiments.cross_validate_datasets(datasets, output_dir).drop(
        *COUNT_COLUMNS, "label_purchases"
    )


def sampling_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the examples for 18 December with both model sizes at each sampling ratio."""
    output_dir = make_scratch_path(spark, "ratio_sweep")
    scores = experiments.sweep_sampling_ratios(
        *load_log_and_catalog(spark, data_dir), TEST_DAY, output_dir
    )
    return scores.drop("prediction")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's candidates from 16 to 18 December with a model trained only on earlier days."""
    target_days = [EARLIER_LABEL_DAY, LABEL_DAY, TEST_DAY]
    output_dir = make_scratch_path(spark, "walk_forward")
    return experiments.walk_forward(
        *load_log_and_catalog(spark, data_dir), target_days, output_dir
    )


def history_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates for 18 December with and without recency, user history and item history features."""
    output_dir = make_scratch_path(spark, "history_model")
    return experiments.backtest_history_model(
        *load_log_and_catalog(spark, data_dir), TEST_DAY, output_dir
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss after each of 100 boosting iterations to tune the number of trees."""
    train, test = (
        load_sample_examples(spark, data_dir, [name]) for name in ("train", "test")
    )
    return validation.boosting_curve(train, test)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test examples with regularised logistic regression as a baseline for the tree models."""
    train, test = (
        load_sample_examples(spark, data_dir, [name]) for name in ("train", "test")
    )
    scores = experiments.score_logistic_baseline(
        train, test, make_scratch_path(spark, "logistic_baseline")
    )
    return scores.select("row_id", "label", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine features by importance in a tree model trained on the prepared examples.

    Only the three-day samples are used. The five-day sample is excluded because its counts are not comparable.
    """
    return validation.feature_importance(load_sample_examples(spark, data_dir))


def _load_raw_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(get_table_path(data_dir, "behavior_log")), load_table(
        spark, data_dir, "item_catalog"
    )


def cold_pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten items for 19 December, excluding their lookback window candidates."""
    output_dir = make_scratch_path(spark, "cold_pairs")
    return experiments.propose_cold_pairs(
        *_load_raw_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir
    )


def cold_pair_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cold-pair purchases on 18 December covered by the recommendations and by a best-seller baseline."""
    output_dir = make_scratch_path(spark, "cold_backtest")
    return experiments.backtest_cold_pairs(
        *_load_raw_log_and_catalog(spark, data_dir), TEST_DAY, output_dir
    )
