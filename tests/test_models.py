import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from cartcast.models import tastes
from cartcast.models.boosting import PurchaseModel, fit_purchase_model
from cartcast.models.encoding import assemble_features, index_features, index_labels
from cartcast.models.tally import (
    SingleClassError,
    aggregate_examples,
    prepare_training_rows,
)
from cartcast.models.tastes import (
    PreferenceSettings,
    backtest_cold_candidates,
    cold_pair_candidates,
    fit_weights,
)
from cartcast.models.validation import (
    boosting_curve,
    cross_validate,
    feature_importance,
)
from cartcast.operators.examples import with_features
from cartcast.operators.metrics import positive_class_metrics
from cartcast.plans.experiments import (
    backtest_cold_pairs,
    propose_cold_pairs,
    score_logistic_baseline,
)
from cartcast.queries.predictions import logistic_baseline
from cartcast.queries.season import load_sample_examples
from cartcast.schema import ACTION_DDL, COUNT_COLUMNS, FEATURE_COLUMNS, build_ddl
from cartcast.session import create_small_df
from cartcast.settings import COUNT_GBT_CONFIG, GBTConfig, FeatureWeights
from tests.awkward_shop import EdgeCaseDataGenerator
from tests.support import data_dir, december, make_catalog_df, rows, stored_plans

FAST_GBT_CONFIG = GBTConfig(trees=3, depth=2)
FAST_COUNT_GBT_CONFIG = replace(COUNT_GBT_CONFIG, trees=3, depth=2)


def make_examples_df(spark, records):
    """Build an examples DataFrame from (type_1, ..., type_4, label) tuples."""
    indexed_records = [(row_id, *record) for row_id, record in enumerate(records)]
    return create_small_df(
        spark,
        indexed_records,
        f"row_id bigint, {build_ddl(COUNT_COLUMNS, 'bigint')}, label double",
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Generate examples with a high purchase rate for pairs with a cart event and a low rate otherwise."""
    rng = random.Random(1)
    counts = [
        (rng.randrange(4), rng.randrange(2), int(rng.random() < 0.3), rng.randrange(2))
        for _ in range(1_500)
    ]
    return make_examples_df(
        spark,
        [
            (*row, float(rng.random() < (0.8 if row[2] else 0.03 * row[0])))
            for row in counts
        ],
    )


def test_fit_on_aggregated_examples_matches_fit_on_raw_examples(examples):
    features_df = assemble_features(examples, COUNT_COLUMNS)
    reference_df = (
        GBTClassifier(maxIter=3, maxDepth=2).fit(features_df).transform(features_df)
    )
    expected = dict(
        reference_df.select("row_id", vector_to_array("probability")[1]).collect()
    )
    scored_df = fit_purchase_model(
        aggregate_examples(examples), FAST_COUNT_GBT_CONFIG
    ).score(examples)
    assert dict(scored_df.select("row_id", "probability").collect()) == pytest.approx(
        expected
    )


def test_prepare_training_rows_caps_row_weight(spark):
    aggregated_df = aggregate_examples(
        make_examples_df(
            spark,
            [(1, 0, 0, 0, 0.0)] * 5_000
            + [(views, 0, 1, 0, 1.0) for views in range(99)],
        )
    )
    weights = prepare_training_rows(aggregated_df).toPandas().weight
    assert weights.sum() == pytest.approx(5_099)
    assert len(weights) <= 200 and weights.max() <= 5_099 / 100


@pytest.mark.parametrize("kept", ["label = 0", "label = 1", "false"])
def test_fit_rejects_training_data_without_both_classes(examples, kept):
    with pytest.raises(SingleClassError):
        fit_purchase_model(aggregate_examples(examples.where(kept)), FAST_GBT_CONFIG)


def test_model_keeps_majority_positives_as_class_one_and_scores_unseen_values(spark):
    model = fit_purchase_model(
        aggregate_examples(
            make_examples_df(spark, [(0, 0, 1, 0, 1.0)] * 9 + [(1, 0, 0, 0, 0.0)])
        ),
        FAST_GBT_CONFIG,
    )
    candidates = make_examples_df(
        spark,
        [
            (0, 0, 1, 0, None),
            (1, 0, 0, 0, None),
            (70, 9, 9, 4, None),
            (0, 0, 0, 0, None),
        ],
    )
    predictions = dict(model.score(candidates).select("row_id", "prediction").collect())
    assert (predictions[0], predictions[1], len(predictions)) == (1.0, 0.0, 4)


def test_save_load_round_trip_preserves_config_and_scores(
    spark, examples, output_dir, tmp_path
):
    config = replace(
        FAST_GBT_CONFIG,
        weights=FeatureWeights(counts=(1, 1, 7, 1), intent=(0, 1, 9, -2)),
    )
    model = fit_purchase_model(aggregate_examples(examples), config)
    with pytest.raises(FileNotFoundError):
        PurchaseModel.load(spark, output_dir)
    model.save(spark, output_dir)
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    loaded_model = PurchaseModel.load(spark, output_dir)
    assert loaded_model.boosting == config
    assert rows(loaded_model.score(examples)) == rows(model.score(examples))


def test_labels_are_indexed_by_frequency_or_by_value(spark):
    labels = create_small_df(spark, [(1,), (1,), (0,), (None,)], "label int")
    assert rows(index_labels(labels)) == [(0, 1, 1), (1, 2, 0)]
    assert rows(index_labels(labels, by_frequency=False)) == [(0, 1, 0), (1, 2, 1)]


def test_index_features_starts_at_zero_and_skips_or_keeps_unseen_categories(spark):
    # Intent scores are -1, 0, 2 and 4 for the training records, and 9 for the unseen candidate.
    train_records = [
        (0, 0, 0, 1, 0.0),
        (1, 0, 0, 1, 0.0),
        (2, 0, 0, 0, 0.0),
        (4, 0, 0, 0, 0.0),
    ]
    examples = make_examples_df(spark, train_records)
    candidates = make_examples_df(spark, [*train_records, (9, 0, 0, 0, 0.0)])
    assert rows(index_features(examples, candidates), "row_id", "t5") == [
        (0, 1),
        (1, 0),
        (2, 2),
        (3, 3),
    ]
    assert rows(index_features(examples, candidates, unseen="keep"), "row_id", "t5")[
        -1
    ] == (4, 4)


def test_cross_validation_returns_out_of_fold_scores(examples):
    scored_df, metrics = cross_validate(
        examples, ["row_id"], FAST_COUNT_GBT_CONFIG, folds=3
    )
    assert rows(scored_df, *examples.columns) == rows(examples)
    assert rows(metrics) == rows(positive_class_metrics(scored_df, "fold"))
    holdout_df = scored_df.where("fold = 1")
    fold_model = fit_purchase_model(
        aggregate_examples(scored_df.where("fold <> 1")), FAST_COUNT_GBT_CONFIG
    )
    expected = fold_model.score(holdout_df.select(examples.columns))
    assert rows(holdout_df, "row_id", "probability") == rows(
        expected, "row_id", "probability"
    )


def test_cross_validation_handles_single_positive_and_empty_input(spark):
    single_positive_df = make_examples_df(
        spark, [(1, 0, 0, 0, 0.0)] * 7 + [(0, 0, 1, 0, 1.0)]
    )
    assert (
        rows(
            cross_validate(
                single_positive_df, ["row_id"], FAST_COUNT_GBT_CONFIG, folds=2
            ).scores,
            "prediction",
        )
        == [(0.0,)] * 8
    )
    assert cross_validate(
        single_positive_df.where("false"), ["row_id"], FAST_COUNT_GBT_CONFIG
    ).scores.isEmpty()


def test_boosting_curve_matches_log_loss_of_model_with_fewer_trees(examples):
    train_df = examples.where("row_id < 1000")
    test_df = examples.where("row_id >= 1000")
    curve = (
        boosting_curve(train_df, test_df, FAST_GBT_CONFIG)
        .toPandas()
        .set_index("tree_count")
    )
    two_tree_model = fit_purchase_model(
        aggregate_examples(train_df), replace(FAST_GBT_CONFIG, trees=2)
    )
    for column, df in {"train_loss": train_df, "test_loss": test_df}.items():
        scored = two_tree_model.score(df).toPandas()
        loss = -np.log(
            np.where(scored.label == 1, scored.probability, 1 - scored.probability)
        ).mean()
        assert curve[column][2] == pytest.approx(loss)
    assert list(curve.index[curve.is_best]) == [curve.test_loss.idxmin()]


def test_feature_importance_ranks_strongest_predictor_first(examples):
    ranking = (
        feature_importance(examples, FAST_COUNT_GBT_CONFIG).orderBy("rank").collect()
    )
    assert ranking[0].feature == "type_3"
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def assert_loss_minimized(train_df, coefficients: dict[str, float]) -> None:
    """Assert that the gradient is near zero, which implies the minimum because the objective is strictly convex."""
    train_pdf = with_features(train_df).toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(train_pdf)), train_pdf[FEATURE_COLUMNS]]
    )
    weights = np.array([coefficients[term] for term in ["intercept", *FEATURE_COLUMNS]])
    errors = (1 + np.tanh(design_matrix @ weights / 2)) / 2 - train_pdf.label.to_numpy()
    gradient = design_matrix.T @ errors / len(train_pdf) + 0.01 * np.r_[0, weights[1:]]
    assert (
        np.abs(gradient / np.maximum(1, np.abs(design_matrix).mean(axis=0))).max()
        < 1e-10
    )


@pytest.mark.parametrize("source", ["planted", "shop", "awkward"])
def test_logistic_baseline_minimizes_regularized_loss(
    spark, examples, tmp_path, output_dir, source
):
    if source != "planted":
        input_dir = (
            data_dir("sf0.01")
            if source == "shop"
            else EdgeCaseDataGenerator(seed=1).write(tmp_path)
        )
        examples = load_sample_examples(spark, input_dir, ["train"])
    scores = score_logistic_baseline(examples, examples, output_dir).toPandas()
    assert_loss_minimized(
        examples, dict(spark.read.parquet(f"{output_dir}/coefficients").collect())
    )
    assert scores.probability.mean() == pytest.approx(scores.label.mean())


def test_logistic_baseline_scores_test_sample_and_requires_both_classes(
    spark, examples, output_dir
):
    input_dir = data_dir("sf0.001")
    assert rows(logistic_baseline(spark, input_dir), "row_id") == rows(
        load_sample_examples(spark, input_dir, ["test"]), "row_id"
    )
    assert score_logistic_baseline(
        examples.where("label = 1"), examples, output_dir
    ).isEmpty()


def score_all_cold_items(
    log: list[tuple], catalog_items: set[int], settings: PreferenceSettings
) -> dict[int, dict[int, float]]:
    """Compute each user's preference score for every cold catalog item, using events before 19 December."""
    weights = Counter()
    recent_pairs = set()
    category_by_item = {}
    for user, item, behavior_type, event_time, category in {
        row for row in log if row[3] < "2014-12-19" and row[0] is not None
    }:
        weights[user, item] += settings.behavior_weights[behavior_type - 1]
        category_by_item[item] = category
        if event_time >= f"2014-12-{19 - settings.lookback}":
            recent_pairs.add((user, item))
    interest = Counter({pair: math.log1p(weight) for pair, weight in weights.items()})
    user_totals = Counter()
    item_totals = Counter()
    category_totals = Counter()
    user_category_totals = Counter()
    for (user, item), amount in interest.items():
        user_totals[user] += amount
        item_totals[item] += amount
        category_totals[category_by_item[item]] += amount
        user_category_totals[user, category_by_item[item]] += amount
    scores = defaultdict(dict)
    for user, total in user_totals.items():
        for item in (catalog_items & set(item_totals)) - {
            item for recent_user, item in recent_pairs if recent_user == user
        }:
            category = category_by_item[item]
            scores[user][item] = (
                settings.habit * interest[user, item] / total
                + settings.taste
                * user_category_totals[user, category]
                / total
                * item_totals[item]
                / category_totals[category]
                + settings.popularity * item_totals[item] / item_totals.total()
            )
    return scores


def test_cold_candidates_match_brute_force_top_k(spark):
    rng = random.Random(5)
    visits = [
        (rng.randrange(30), int(60 * rng.random() ** 2), rng.randint(1, 20))
        for _ in range(500)
    ]
    visits += [(99, item, 18) for item in range(55)] + [(None, 3, 5)]
    log = [
        (user, item, rng.randint(1, 4), f"2014-12-{day:02} 10", item % 8 or None)
        for user, item, day in visits
    ]
    catalog_items = {item for item in range(70) if item % 5}
    settings = PreferenceSettings(shortlist=4)

    log_df = create_small_df(
        spark, log + log[:50], f"{ACTION_DDL}, item_category bigint"
    )
    candidates = cold_pair_candidates(
        log_df, make_catalog_df(spark, *catalog_items), december(19), settings
    ).toPandas()
    expected = score_all_cold_items(log, catalog_items, settings)
    assert set(candidates.user_id) == set(expected)
    for user, top_k in candidates.sort_values("place").groupby("user_id"):
        assert list(top_k.score) == pytest.approx(
            sorted(expected[user].values(), reverse=True)[:4], rel=1e-5
        )
        assert list(top_k.score) == pytest.approx(
            [expected[user][item] for item in top_k.item_id], rel=1e-5
        )


def test_backtest_counts_same_category_purchase_as_preference_model_hit(spark):
    categories = {10: 1, 11: 1, 20: 2}
    views = [(1, 10), (2, 11), (3, 20), (4, 20), (5, 20), (None, 11)]
    log = [(user, item, 1, "2014-12-17 10", categories[item]) for user, item in views]
    # Three purchases: a cold pair, a new user, and a pair that was already a candidate.
    log += [
        (user, item, 4, "2014-12-18 10", categories[item])
        for user, item in [(1, 11), (9, 20), (3, 20)]
    ]
    log_df = create_small_df(spark, log, f"{ACTION_DDL}, item_category bigint")
    settings = PreferenceSettings(shortlist=2, habit=0.1, taste=0.7, popularity=0.2)
    backtest = backtest_cold_candidates(
        log_df, make_catalog_df(spark, *categories), december(18), settings
    )
    assert rows(backtest, "model", "place", "hits", "cold_purchases") == [
        ("popularity", 1, 0, 2),
        ("popularity", 2, 1, 2),
        ("tastes", 1, 1, 2),
        ("tastes", 2, 1, 2),
    ]


@pytest.mark.parametrize(
    ("step", "source"), [(0, "habit"), (10, "taste"), (1, "popularity")]
)
def test_fit_weights_uses_prior_purchases_and_excludes_target_day(spark, step, source):
    def make_events(behavior_type, event_time, item_offset):
        return [
            (
                user,
                (user + item_offset) % 40,
                behavior_type,
                event_time,
                (user + item_offset) % 10,
            )
            for user in range(40)
        ]

    log = (
        make_events(1, "2014-12-01 10", 0)
        + make_events(4, "2014-12-16 10", step)
        + make_events(4, "2014-12-18 10", 3)
    )
    log_df = create_small_df(spark, log, f"{ACTION_DDL}, item_category bigint")
    assert (
        getattr(
            fit_weights(log_df, make_catalog_df(spark, *range(40)), december(18)),
            source,
        )
        == 0.9
    )


def test_cold_candidates_prune_categories_that_cannot_reach_top_k(spark, monkeypatch):
    # Each of 12 users has one item with no recent activity in each of 15 categories.
    log = [
        (item % 12, item, 1 + item // 12 % 4, "2014-12-01 10", item // 12)
        for item in range(180)
    ]
    log_df = create_small_df(spark, log, f"{ACTION_DDL}, item_category bigint")
    row_counts = []
    original_union_all = tastes.union_all

    def union_all_spy(*dfs):
        row_counts.append(original_union_all(*dfs).count())
        return original_union_all(*dfs)

    monkeypatch.setattr(tastes, "union_all", union_all_spy)
    candidates = cold_pair_candidates(
        log_df, make_catalog_df(spark, *range(180)), december(19)
    )
    assert candidates.where("seen_before").count() == candidates.count() == 120
    assert max(row_counts) <= 2 * len(log)


@pytest.mark.parametrize("job", [propose_cold_pairs, backtest_cold_pairs])
def test_fitting_and_candidate_generation_share_one_log_scan(spark, output_dir, job):
    log = [
        (1, 10, 1, "2014-12-01 10", 1),
        (1, 10, 4, "2014-12-17 10", 1),
        (2, 11, 1, "2014-12-02 10", 1),
    ]
    log_df = create_small_df(
        spark, log, f"{ACTION_DDL}, item_category bigint"
    ).repartition(2)
    with stored_plans(spark) as plans:
        assert not job(
            log_df, make_catalog_df(spark, 10, 11), december(19), output_dir
        ).isEmpty()
    assert sum("behavior_type" in plan for plan in plans) == 1


def test_score_by_counts_scores_each_distinct_count_vector_once(
    spark, examples, monkeypatch
):
    model = fit_purchase_model(aggregate_examples(examples), FAST_GBT_CONFIG)
    original_score = PurchaseModel.score
    row_counts = []
    expected = rows(model.score(examples))

    def score_spy(self, df):
        row_counts.append(df.count())
        return original_score(self, df)

    monkeypatch.setattr(PurchaseModel, "score", score_spy)
    assert rows(model.score_by_counts(examples)) == expected
    assert row_counts == [len(set(rows(examples, *COUNT_COLUMNS)))] and row_counts[
        0
    ] < len(expected)
