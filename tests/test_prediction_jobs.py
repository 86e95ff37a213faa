"""End-to-end job tests on a synthetic log with a purchase rule that the GBT model can learn exactly."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartcast.models.boosting import PurchaseModel
from cartcast.models.tally import SingleClassError
from cartcast.operators.events import catalog_events
from cartcast.operators.prepared import COLUMN_RENAMES
from cartcast.operators.sampling import split_examples
from cartcast.operators.windows import labelled_totals, window_totals
from cartcast.plans.cycle import run_night
from cartcast.plans.experiments import (
    backtest_history_model,
    sweep_sampling_ratios,
    walk_forward,
)
from cartcast.plans.nightly import deploy_model, score_days
from cartcast.plans.predict import (
    predict_from_csv,
    predict_from_day_rows,
    predict_from_log,
    predict_from_prepared,
    fit_and_score_splits,
)
from cartcast.schema import PAIR_KEY
from cartcast.settings import (
    COUNT_GBT_CONFIG,
    LONG_WINDOW,
    NIGHTLY,
    SHORT_WINDOW,
    SMALL_GBT_CONFIG,
    GBTConfig,
)
from cartcast.sources.csv import write_csv
from cartcast.sources.folders import Folder
from cartcast.sources.submission import read_submission
from tests.planted_shop import get_pairs_purchased_on, make_synthetic_log_and_catalog
from tests.support import SimulatedCrash, list_data_files, december, rows, stopping

FAST_GBT_CONFIG = GBTConfig(trees=2)
FAST_EXPERIMENT = replace(NIGHTLY, boosting=FAST_GBT_CONFIG)


@pytest.fixture(scope="module")
def shop(spark):
    return make_synthetic_log_and_catalog(spark)


def read_submitted_pairs(spark, output_dir):
    return rows(read_submission(spark, f"{output_dir}/submission"), *PAIR_KEY)


@pytest.mark.parametrize("preset", [SHORT_WINDOW, LONG_WINDOW], ids=["short", "long"])
def test_predict_from_log_submits_next_day_purchases(spark, shop, output_dir, preset):
    scores_df = predict_from_log(
        *shop, december(19), output_dir, replace(preset, boosting=SMALL_GBT_CONFIG)
    )
    assert read_submitted_pairs(spark, output_dir) == get_pairs_purchased_on(19)
    [metrics] = spark.read.parquet(f"{output_dir}/holdout_metrics").collect()
    assert (
        metrics.weighted_f1
        == metrics.weighted_precision
        == metrics.weighted_recall
        == 1
        > metrics.never_buy_f1
    )
    rescored_df = PurchaseModel.load(spark, f"{output_dir}/model").score(
        scores_df.drop("probability", "prediction")
    )
    assert rows(rescored_df) == rows(scores_df)


def test_rerun_on_extended_log_refreshes_stale_counts(spark, shop, output_dir):
    log, catalog = shop
    predict_from_log(
        log.filter("event_time < '2014-12-18 12'"),
        catalog,
        december(19),
        output_dir,
        FAST_EXPERIMENT,
        output_dir,
    )
    unchanged_files = list_data_files(f"{output_dir}/daily_counts/time_day=2014-12-17")
    assert read_submitted_pairs(spark, output_dir) == []
    predict_from_log(
        log, catalog, december(19), output_dir, FAST_EXPERIMENT, output_dir
    )
    assert read_submitted_pairs(spark, output_dir) == get_pairs_purchased_on(19)
    assert unchanged_files and unchanged_files <= list_data_files(output_dir)
    assert not list_data_files(f"{output_dir}/daily_counts/time_day=2014-12-19")


@pytest.mark.parametrize("job", [predict_from_log, predict_from_day_rows])
def test_log_without_purchases_raises_single_class_error(shop, output_dir, job):
    log, catalog = shop
    with pytest.raises(SingleClassError):
        job(log.filter("behavior_type <> 4"), catalog, december(19), output_dir)


def test_predict_from_day_rows_reports_train_and_test_metrics(spark, shop, output_dir):
    predict_from_day_rows(
        *shop, december(19), output_dir, replace(COUNT_GBT_CONFIG, trees=2), lookback=1
    )
    assert read_submitted_pairs(spark, output_dir) == get_pairs_purchased_on(19)
    assert rows(
        spark.read.parquet(f"{output_dir}/dataset_report"),
        "dataset",
        "positives",
        "accuracy",
    ) == [
        ("test", len(get_pairs_purchased_on(18)), 1.0),
        ("train", len(get_pairs_purchased_on(16) + get_pairs_purchased_on(17)), 1.0),
    ]
    assert spark.read.parquet(f"{output_dir}/fold_metrics").count() == 10
    assert rows(spark.read.parquet(f"{output_dir}/mean_metrics")) == [
        ("test", 5, 1, 1, 1),
        ("train", 5, 1, 1, 1),
    ]


def test_predict_from_prepared_accepts_numeric_strings(spark, shop, output_dir):
    def cast_values_to_string(df):
        return df.select(
            [
                df[name] if name in PAIR_KEY else df[name].cast("string")
                for name in df.columns
            ]
        )

    events_df = catalog_events(*shop)
    exported_names = {
        internal: exported for exported, internal in COLUMN_RENAMES.items()
    }
    labelled_dfs = [
        cast_values_to_string(
            labelled_totals(events_df, december(day))
        ).withColumnsRenamed(exported_names)
        for day in (17, 18)
    ]
    predict_from_prepared(
        labelled_dfs,
        cast_values_to_string(window_totals(events_df, december(19))),
        output_dir,
        FAST_EXPERIMENT,
    )
    assert read_submitted_pairs(spark, output_dir) == get_pairs_purchased_on(19)


def test_predict_from_csv_submits_purchases_and_reports_dropped_rows(
    spark, shop, output_dir, tmp_path
):
    events_df = catalog_events(*shop)
    examples_df = labelled_totals(events_df, december(17)).union(
        labelled_totals(events_df, december(18))
    )
    write_csv(
        examples_df.withColumnsRenamed(
            {internal: exported for exported, internal in COLUMN_RENAMES.items()}
        ),
        f"{tmp_path}/labelled",
    )
    # Synthetic rows with an unnamed index column: valid rows, then one incomplete, one over the cap and one truncated.
    valid_lines = [
        ",".join(map(str, (0, *row)))
        for row in rows(window_totals(events_df, december(19)))
    ]
    header = ",user_id,item_id,type_1,type_2,type_3,type_4"
    invalid_lines = ["0,1,1,x,0,0,0", "0,1,1,0,0,0,5", "0,1"]
    (tmp_path / "new.csv").write_text("\n".join([header, *valid_lines, *invalid_lines]))

    scores_df = predict_from_csv(
        spark,
        f"{tmp_path}/labelled",
        f"{tmp_path}/new.csv",
        output_dir,
        FAST_EXPERIMENT,
    )
    assert read_submitted_pairs(spark, output_dir) == get_pairs_purchased_on(19)
    counts_df = scores_df.groupBy("row_kind").agg(F.count("*"), F.count("side"))
    assert rows(counts_df) == [
        ("candidate", len(valid_lines), 0),
        ("example", examples_df.count(), examples_df.count()),
    ]
    dropped_df = spark.read.parquet(f"{output_dir}/dropped_rows")
    assert rows(dropped_df) == [
        ("unlabelled", "capped", 1),
        ("unlabelled", "incomplete", 1),
    ]
    assert rows(spark.read.parquet(f"{output_dir}/csv_quarantine/unlabelled")) == [
        ("0,1", "wrong_field_count")
    ]


def test_nightly_run_resumes_after_crash_and_preserves_published_output(
    spark, shop, output_dir
):
    actions_df, catalog = shop
    log = actions_df.filter("event_time < '2014-12-17'")
    live_df = actions_df.filter("event_time >= '2014-12-17'")
    # Purchases made on 17 December by users with odd IDs arrive one day late.
    is_delayed = "behavior_type = 4 AND user_id % 2 = 1 AND event_time < '2014-12-18'"
    feed_df = live_df.selectExpr(
        "*",
        f"to_timestamp_ntz(date(left(event_time, 10)) + int({is_delayed})) AS received_at",
    )

    def run_for_day(day):
        return rows(
            run_night(
                log,
                feed_df.union(feed_df),
                catalog,
                december(day),
                output_dir,
                FAST_EXPERIMENT,
            )
        )

    first_result = run_for_day(17)
    partition_prefix = f"{output_dir}/nights/target_day=2014-12-"
    published_files = list_data_files(f"{partition_prefix}17")
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path == f"{partition_prefix}19"
    ):
        run_for_day(19)
    assert [row[1:7] for row in run_for_day(19)] == rows(
        window_totals(catalog_events(*shop), december(19))
    )
    assert (run_for_day(17), list_data_files(f"{partition_prefix}17")) == (
        first_result,
        published_files,
    )
    assert [
        read_submitted_pairs(spark, f"{partition_prefix}{day}") for day in (17, 19)
    ] == [get_pairs_purchased_on(17), get_pairs_purchased_on(19)]
    assert spark.read.parquet(f"{partition_prefix}17/grades").isEmpty()
    metrics_df = spark.read.parquet(f"{partition_prefix}19/grades")
    assert rows(metrics_df, "target_day", "hits", "buy_f1") == [
        (december(17), len(get_pairs_purchased_on(17)), 1.0)
    ]
    with pytest.raises(ValueError, match="not known before"):
        run_for_day(18)


def test_history_backtest_has_no_leakage_from_evaluation_day(
    spark, shop, output_dir, tmp_path
):
    log, catalog = shop
    scores_df = backtest_history_model(
        log, catalog, december(18), output_dir, FAST_EXPERIMENT
    )
    truncated_log = log.filter("event_time < '2014-12-18'")
    baseline_df = backtest_history_model(
        truncated_log, catalog, december(18), str(tmp_path / "blind"), FAST_EXPERIMENT
    )
    assert rows(scores_df.drop("label")) == rows(baseline_df.drop("label"))
    metrics_df = spark.read.parquet(f"{output_dir}/history_metrics")
    assert rows(metrics_df, "model", "roc_auc", "buy_f1") == [
        ("count", 1.0, 1.0),
        ("history", 1.0, 1.0),
    ]
    assert (
        "idle_hours"
        in PurchaseModel.load(spark, f"{output_dir}/history_model").boosting.inputs
    )


def test_holdout_rows_do_not_affect_training(shop, output_dir):
    examples_df = labelled_totals(catalog_events(*shop), december(18))
    is_holdout = F.col("side") == "holdout"
    corrupted_df = split_examples(examples_df).withColumns(
        {
            "label": F.when(is_holdout, 1.0).otherwise(F.col("label")),
            "type_1": F.col("type_1") + is_holdout.cast("int") * 9,
        }
    )
    baseline_scores, corrupted_scores = (
        rows(fit_and_score_splits(df, output_dir, FAST_EXPERIMENT).filter(~is_holdout))
        for df in (examples_df, corrupted_df.drop("side"))
    )
    assert baseline_scores == corrupted_scores


def test_nightly_scoring_resumes_with_saved_model(shop, output_dir):
    days = [december(17), december(18), december(19)]
    deployment = deploy_model(
        *shop, days[0], output_dir, replace(FAST_EXPERIMENT, scoring_lookback=2)
    )
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("2014-12-18")
    ):
        score_days(*shop, deployment, days, output_dir)
    committed_files = list_data_files(output_dir) - list_data_files(
        f"{output_dir}/nightly_scores/target_day=2014-12-18"
    )

    deployment = deploy_model(*shop, days[0], output_dir)
    scores = rows(score_days(*shop, deployment, days, output_dir))
    assert (deployment.lookback, deployment.model.boosting) == (2, FAST_GBT_CONFIG)
    assert committed_files < list_data_files(output_dir)
    for day in days:
        assert [
            row[1:3] for row in scores if row[0] == day and row[-1] == 1
        ] == get_pairs_purchased_on(day.day)

    score_days(*shop, deployment, days[:1], output_dir, rescore=True)
    assert committed_files.isdisjoint(
        list_data_files(f"{output_dir}/nightly_scores/target_day=2014-12-17")
    )
    assert rows(score_days(*shop, deployment, days, output_dir)) == scores


def test_walk_forward_has_no_leakage_from_target_day_or_later(
    spark, shop, output_dir, tmp_path
):
    log, catalog = shop
    scores_df = walk_forward(
        log, catalog, [december(16), december(17)], output_dir, FAST_EXPERIMENT
    )
    truncated_log = log.filter("event_time < '2014-12-16'")
    baseline_df = walk_forward(
        truncated_log, catalog, [december(16)], str(tmp_path / "blind"), FAST_EXPERIMENT
    )
    first_day_df = scores_df.filter("target_day = DATE '2014-12-16'")
    assert rows(first_day_df, *PAIR_KEY, "probability") == rows(
        baseline_df, *PAIR_KEY, "probability"
    )
    metrics_df = spark.read.parquet(f"{output_dir}/backtest_metrics")
    assert rows(metrics_df, "target_day", "buy_f1") == [
        (december(16), 1.0),
        (december(17), 1.0),
    ]


def test_sweep_flags_model_with_best_f1(spark, shop, output_dir):
    weak_config = GBTConfig(trees=1, inputs=("t2",))
    sweep_sampling_ratios(
        *shop,
        december(18),
        output_dir,
        ratios=(5, 10),
        sizes=(weak_config, FAST_GBT_CONFIG),
    )
    metrics_df = spark.read.parquet(f"{output_dir}/sweep_metrics")
    num_purchased_pairs = len(get_pairs_purchased_on(18))
    assert rows(
        metrics_df, "tree_count", "ratio", "predicted_pairs", "buy_f1", "is_best"
    ) == [
        (1, 5, 0, 0.0, False),
        (1, 10, 0, 0.0, False),
        (2, 5, num_purchased_pairs, 1.0, True),
        (2, 10, num_purchased_pairs, 1.0, False),
    ]
