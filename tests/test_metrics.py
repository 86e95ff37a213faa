import random
from itertools import accumulate

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from cartcast.operators.calibration import calibrate_probabilities
from cartcast.operators.metrics import (
    best_cutoff,
    positive_class_metrics,
    ranking_quality,
    weighted_metrics,
)
from cartcast.queries import runs
from cartcast.session import session_settings, create_small_df
from tests.support import data_dir, rows

SCORED_DDL = "run_id int, label double, probability double"


def make_predictions_df(spark, tp: int, fp: int, fn: int, tn: int):
    records = (
        [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    )
    return create_small_df(spark, records, "label double, prediction double")


def generate_noisy_scores(count: int, levels: int) -> list[tuple]:
    rng = random.Random(7)
    scores = [rng.randrange(levels + 1) / levels for _ in range(count)]
    return [(1, float(rng.random() < score), score) for score in scores]


def test_classification_metrics_match_mllib(spark):
    predictions_df = make_predictions_df(spark, tp=2, fp=1, fn=2, tn=5)
    actual = (
        weighted_metrics(predictions_df).first().asDict()
        | positive_class_metrics(predictions_df).first().asDict()
    )
    mllib_names = {
        "accuracy": "accuracy",
        "weighted_f1": "f1",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "buy_precision": "precisionByLabel",
        "buy_recall": "recallByLabel",
        "buy_f1": "fMeasureByLabel",
    }
    for name, metric in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=1.0
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions_df)), name


def test_all_negative_predictions_score_high_only_on_weighted_metrics(spark):
    predictions_df = make_predictions_df(spark, tp=0, fp=0, fn=100, tn=2000)
    metrics = weighted_metrics(predictions_df).first()
    assert (
        metrics.weighted_f1 == metrics.never_buy_f1 == pytest.approx(0.929152, abs=1e-6)
    )
    assert rows(positive_class_metrics(predictions_df)) == [
        (0, 0, 100, 2000, 0.0, 0.0, 0.0)
    ]


def test_weighted_rows_are_equivalent_to_repeated_rows(spark):
    predictions_df = make_predictions_df(spark, tp=2, fp=1, fn=2, tn=5)
    counts_df = predictions_df.groupBy("label", "prediction").count()
    assert rows(weighted_metrics(counts_df, weight="count")) == rows(
        weighted_metrics(predictions_df)
    )


def test_roc_auc_with_ties_matches_mllib(spark):
    scored_df = create_small_df(
        spark, generate_noisy_scores(2_000, levels=30), SCORED_DDL
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored_df)
    assert ranking_quality(scored_df).first().roc_auc == pytest.approx(expected)


def test_best_cutoff_breaks_ties_by_highest_threshold(spark):
    tied_rows = [(1, 1.0, 0.9), (1, 0.0, 0.6), (1, 0.0, 0.5), (1, 1.0, 0.4)]
    all_negative_rows = [(2, 0.0, 0.1), (2, 0.0, 0.3)]
    cutoffs_df = best_cutoff(
        create_small_df(spark, tied_rows + all_negative_rows, SCORED_DDL), "run_id"
    )
    assert rows(cutoffs_df, "run_id", "cutoff", "buy_f1") == [
        (1, 0.9, 2 / 3),
        (2, 0.3, 0.0),
    ]


def assert_isotonic_fit(calibrated_df) -> None:
    """Assert that each run's calibrated values match the closed-form max-min solution of isotonic regression."""
    for _, run in calibrated_df.toPandas().sort_values("probability").groupby("run_id"):
        cumulative_examples, cumulative_positives = (
            [0, *accumulate(run[name])] for name in ("examples", "positives")
        )
        expected = [0.0] * len(run)
        for start in range(len(run)):
            min_mean = 1.0
            for end in range(len(run), start, -1):
                min_mean = min(
                    min_mean,
                    (cumulative_positives[end] - cumulative_positives[start])
                    / (cumulative_examples[end] - cumulative_examples[start]),
                )
                expected[end - 1] = max(expected[end - 1], min_mean)
        assert list(run.calibrated) == pytest.approx(expected)


@pytest.mark.parametrize("partitions", ["1", "8", "70"])
def test_calibration_is_exact_regardless_of_partition_count(spark, partitions):
    inverted_rows = [(2, float(score < 40), score / 100) for score in range(100)]
    invalid_rows = [
        (1, None, 0.5),
        (1, 2.0, 0.5),
        (1, 1.0, float("nan")),
        (4, 1.0, 1.5),
    ]
    scored_df = create_small_df(
        spark,
        [
            *generate_noisy_scores(3_000, levels=400),
            *inverted_rows,
            (3, 1.0, 0.0),
            *invalid_rows,
        ],
        SCORED_DDL,
    )
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        calibrated_df = calibrate_probabilities(scored_df, "run_id")
        assert_isotonic_fit(calibrated_df)
        assert rows(calibrated_df.groupBy("run_id").sum("examples")) == [
            (1, 3_000),
            (2, 100),
            (3, 1),
        ]


def test_calibration_query_matches_isotonic_fit_on_shop_dataset(spark):
    calibrated_df = runs.calibrate_probabilities(spark, data_dir("sf0.01"))
    assert not calibrated_df.isEmpty()
    assert_isotonic_fit(calibrated_df)
