"""Queries that export, evaluate and compare past runs."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import calibration, examples, metrics
from cartcast.queries import sql
from cartcast.queries.season import load_log_and_catalog
from cartcast.reports import runs
from cartcast.session import make_scratch_path
from cartcast.sources import submission
from cartcast.sources.tables import load_table


def _load_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "past_holdouts")


def _load_runs_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "past_runs"), load_table(
        spark, data_dir, "past_predictions"
    )


_CLASSIFIED = "(FROM past_holdouts WHERE label IN (0, 1) AND prediction IN (0, 1))"
_WITH_SCORES = """
WITH scores AS MATERIALIZED (
    SELECT run_id, probability, count(*) AS examples, count(*) FILTER (label = 1) AS positives
    FROM past_holdouts WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 GROUP BY ALL)"""


def predicted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distinct user-item pairs with a positive prediction, in submission order."""
    predicted_df = examples.predicted_pairs(
        load_table(spark, data_dir, "past_predictions"), "run_id"
    )
    return examples.order_pairs(predicted_df, "run_id")


# DuckDB constant-folds isnan() to false based on Parquet statistics, which exclude NaN.
PREDICTED_PAIRS_SQL = """
SELECT DISTINCT run_id, user_id, item_id FROM past_predictions
WHERE prediction > 0 AND prediction::TEXT NOT LIKE '%nan'"""


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's predicted pairs to a sorted CSV and read them back with line numbers."""
    path = make_scratch_path(spark, "submissions")
    submission.write_submission(
        load_table(spark, data_dir, "past_predictions"), path, by=["run_id"]
    )
    return submission.read_submission(spark, path, by=["run_id"])


WRITE_SUBMISSION_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY user_id, item_id) AS line_no FROM ({PREDICTED_PAIRS_SQL})"""


def grade_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's predicted pairs against the actual purchases on its target day."""
    return runs.evaluate_run_predictions(
        *_load_runs_and_predictions(spark, data_dir),
        *load_log_and_catalog(spark, data_dir),
    )


GRADE_PAST_PREDICTIONS_SQL = f"""{sql.WITH_EVENTS},
picks AS ({PREDICTED_PAIRS_SQL}),
purchases AS (SELECT DISTINCT time_day, user_id, item_id FROM events WHERE behavior_type = 4)
SELECT *, {sql.purchase_metrics("hits", "predicted", "bought")} FROM (
    SELECT run_id, target_day,
           (SELECT count(*) FROM picks WHERE run_id = run.run_id) AS predicted,
           (SELECT count(*) FROM purchases WHERE time_day = target_day) AS bought,
           (SELECT count(*) FROM picks JOIN purchases USING (user_id, item_id)
            WHERE run_id = run.run_id AND time_day = target_day) AS hits
    FROM past_runs run)"""


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise prediction overlap between runs with the same target day."""
    return runs.compute_run_agreement(*_load_runs_and_predictions(spark, data_dir))


RUN_AGREEMENT_SQL = f"""
WITH picks AS MATERIALIZED ({PREDICTED_PAIRS_SQL}),
sizes AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, target_day,
           (SELECT count(*) FROM picks x JOIN picks y USING (user_id, item_id)
            WHERE x.run_id = a.run_id AND y.run_id = b.run_id) AS shared_picks,
           (SELECT count(*) FROM picks WHERE run_id = a.run_id) AS picks_a,
           (SELECT count(*) FROM picks WHERE run_id = b.run_id) AS picks_b
    FROM past_runs a JOIN past_runs b USING (target_day) WHERE a.run_id < b.run_id)
SELECT run_a, run_b, target_day, shared_picks, picks_a - shared_picks AS only_a, picks_b - shared_picks AS only_b,
       shared_picks / nullif(picks_a + picks_b - shared_picks, 0) AS jaccard
FROM sizes"""


def run_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs predicted by a majority of the runs for each target day."""
    return runs.select_by_majority_vote(*_load_runs_and_predictions(spark, data_dir))


RUN_MAJORITY_VOTE_SQL = f"""
SELECT target_day, user_id, item_id, count(*) AS votes, voters
FROM ({PREDICTED_PAIRS_SQL}) JOIN past_runs USING (run_id)
JOIN (SELECT target_day, count(*) AS voters FROM past_runs SEMI JOIN past_predictions USING (run_id) GROUP BY ALL)
USING (target_day)
GROUP BY target_day, user_id, item_id, voters HAVING votes > voters / 2"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and class-weighted metrics, plus the F1 of an all-negative baseline."""
    return metrics.weighted_metrics(_load_holdouts(spark, data_dir), "run_id")


WEIGHTED_METRICS_SQL = f"""
WITH classes AS (
    SELECT run_id, class, count(*) AS examples, count(*) FILTER (label = class) AS actual,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct
    FROM {_CLASSIFIED}, (VALUES (0), (1)) both_classes(class) GROUP BY ALL)
SELECT run_id, examples, sum(correct) / examples AS accuracy,
       sum(actual * {sql.safe_divide("correct", "predicted")}) / examples AS weighted_precision,
       sum(actual * {sql.safe_divide("correct", "actual")}) / examples AS weighted_recall,
       sum(actual * {sql.safe_divide("2 * correct", "predicted + actual")}) / examples AS weighted_f1,
       sum(actual * 2 * actual / (examples + actual)) FILTER (class = 0) / examples AS never_buy_f1
FROM classes GROUP BY run_id, examples"""


def positive_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and positive-class metrics per run and fold."""
    return metrics.positive_class_metrics(
        _load_holdouts(spark, data_dir), "run_id", "fold"
    )


POSITIVE_CLASS_METRICS_SQL = f"""
SELECT *, {sql.purchase_metrics("tp", "tp + fp", "tp + fn")} FROM (
    SELECT run_id, fold,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM {_CLASSIFIED} GROUP BY ALL)"""


def mean_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's positive-class metrics across its folds."""
    return metrics.mean_fold_scores(positive_class_metrics(spark, data_dir), "run_id")


MEAN_FOLD_SCORES_SQL = f"""
SELECT run_id, count(*) AS folds, avg(buy_precision) AS mean_precision, avg(buy_recall) AS mean_recall,
       avg(buy_f1) AS mean_f1
FROM ({POSITIVE_CLASS_METRICS_SQL}) GROUP BY ALL"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each run's predicted probabilities."""
    return metrics.ranking_quality(_load_holdouts(spark, data_dir), "run_id")


RANKING_QUALITY_SQL = """
WITH ranked AS (
    SELECT run_id, label,
           rank() OVER (PARTITION BY run_id ORDER BY probability)
               + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY run_id ORDER BY probability DESC) AS share_at_or_above
    FROM past_holdouts WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1)
SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       avg(share_at_or_above) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_id"""


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes each run's positive-class F1."""
    return metrics.best_cutoff(_load_holdouts(spark, data_dir), "run_id")


BEST_CUTOFF_SQL = f"""{_WITH_SCORES}
SELECT *, 2 * hits / (predicted + positives) AS buy_f1 FROM (
    SELECT run_id, probability AS cutoff,
           sum(examples) OVER (PARTITION BY run_id ORDER BY probability DESC)::BIGINT AS predicted,
           sum(positives) OVER (PARTITION BY run_id ORDER BY probability DESC)::BIGINT AS hits,
           sum(positives) OVER (PARTITION BY run_id)::BIGINT AS positives
    FROM scores)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY buy_f1 DESC, cutoff DESC) = 1"""


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's raw scores to observed purchase rates, preserving their order."""
    return calibration.calibrate_probabilities(
        _load_holdouts(spark, data_dir), "run_id"
    )
