"""Jobs that write the training and scoring tables.

With `dedupe=False`, every occurrence of a duplicated action in the log is counted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import days_before, example_days, shift_date
from cartcast.operators.catalog import dedupe_catalog
from cartcast.operators.conversions import EVENT_LOOKBACK, events_between, flag_events
from cartcast.operators.counts import count_log_events, daily_counts
from cartcast.operators.events import (
    dedupe_events,
    restrict_to_catalog,
    restricted_log,
    summarize_events,
    valid_events,
)
from cartcast.operators.examples import (
    filter_repeat_buyers,
    experiment_totals,
    union_datasets,
    scoring_candidates,
    training_examples,
    with_features,
)
from cartcast.operators.sketches import (
    build_daily_hll_sketches,
    estimate_window_cardinality,
)
from cartcast.operators.windows import (
    labelled_totals,
    compute_rolling_totals,
    window_totals,
)
from cartcast.plans.daily_store import load_or_compute_daily_counts
from cartcast.schema import (
    ACTION_COLUMNS,
    ACTION_DDL,
    COUNT_COLUMNS,
    DAY_PAIR_KEY,
    FEATURES_DDL,
    TOTALS_DDL,
)
from cartcast.session import run_concurrently, materialize
from cartcast.settings import (
    LONG_WINDOW,
    LOOKBACK_DAYS,
    SCORING_PURCHASE_CAP,
    SHORT_WINDOW,
    TRAINING_PURCHASE_CAP,
    ExperimentConfig,
)
from cartcast.sources.csv import read_daily_counts, write_csv
from cartcast.sources.day_table import DayTable
from cartcast.sources.digests import compute_daily_checksums, compute_window_checksums
from cartcast.sources.folders import Folder
from cartcast.sources.landing import LandedFiles
from cartcast.sources.records import (
    select_valid_records,
    parse_actions,
    parse_catalog_records,
)
from cartcast.sources.tables import checkpoint_stage, create_table_as, write_table

DAYS_PER_BACKFILL_STEP = 32


def _prepare_activity(events: DataFrame, dedupe: bool) -> DataFrame:
    """Return the input for window totals, which deduplicate raw events but sum daily counts as is."""
    return events if dedupe else daily_counts(events, dedupe=False)


def write_training_table(
    log: DataFrame,
    catalog: DataFrame,
    label_day: date,
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
    cap: int = TRAINING_PURCHASE_CAP,
    dedupe: bool = True,
) -> DataFrame:
    """Write `training_table`: counts, label and features for each user-item pair active before `label_day`."""

    def build_examples(events: DataFrame) -> DataFrame:
        return training_examples(
            _prepare_activity(events, dedupe), label_day, lookback, cap
        )

    examples = summarize_events(
        log, catalog, build_examples, example_days([label_day], lookback)
    )
    return write_table(with_features(examples), f"{output_dir}/training_table")


def write_candidate_table(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
    cap: int = SCORING_PURCHASE_CAP,
    dedupe: bool = True,
) -> DataFrame:
    """Write `candidate_table`: counts and features for each user-item pair to score for `target_day`."""

    def build_candidates(events: DataFrame) -> DataFrame:
        return scoring_candidates(
            _prepare_activity(events, dedupe), target_day, lookback, cap
        )

    candidates = summarize_events(
        log, catalog, build_candidates, days_before(target_day, lookback)
    )
    return write_table(with_features(candidates), f"{output_dir}/candidate_table")


def write_experiment_tables(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = LONG_WINDOW,
    dedupe: bool = True,
) -> DataFrame:
    """Write an experiment's training and candidate tables, and return their union, tagged "train" and "predict".

    With `dedupe`, they are built from the daily counts store in `output_dir`.
    """
    daily = load_or_compute_daily_counts(
        log,
        catalog,
        experiment.input_days(target_day),
        output_dir if dedupe else None,
        dedupe,
    )
    examples, candidates = experiment_totals(daily, target_day, experiment)
    weights = experiment.boosting.weights
    return union_datasets(
        train=write_table(
            with_features(examples, weights), f"{output_dir}/training_table"
        ),
        predict=write_table(
            with_features(candidates, weights), f"{output_dir}/candidate_table"
        ),
    )


def backfill_training_table(
    daily: DataFrame,
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
    cap: int = TRAINING_PURCHASE_CAP,
    days_per_step: int = DAYS_PER_BACKFILL_STEP,
) -> DataFrame:
    """Backfill `training_history`, partitioned by `label_day`, with the training examples for every day with events.

    Partitions built from the same counts and settings are skipped, so an interruption loses at most one step.
    """
    schema = f"label_day date, {TOTALS_DDL}, label double, {FEATURES_DDL}"
    history = DayTable(
        daily.sparkSession, f"{output_dir}/training_history", schema, "label_day"
    )
    daily_checksums = compute_daily_checksums(
        daily.select(*DAY_PAIR_KEY, *COUNT_COLUMNS), F.col("time_day")
    )
    window_checksums = compute_window_checksums(
        daily_checksums, list(daily_checksums), lookback, cap
    )
    stale_days = history.outdated(
        [*window_checksums, *history.days()], window_checksums
    )
    for start in range(0, len(stale_days), days_per_step):
        days = stale_days[start : start + days_per_step]
        totals = compute_rolling_totals(
            daily, [day for day in days if day in window_checksums], lookback
        )
        history.build_days(
            filter_repeat_buyers(totals, cap),
            days,
            window_checksums,
            widen=with_features,
        )
    return history.read()


def save_event_labels(
    log: DataFrame,
    catalog: DataFrame,
    label_day: date,
    table_name: str,
    output_dir: str,
    lookback: int = EVENT_LOOKBACK,
    fan_out: bool = True,
) -> DataFrame:
    """Label the window's actions using purchases on `label_day`, and save them as `table_name` in the Spark catalog."""
    actions = restricted_log(
        events_between(log, shift_date(label_day, -lookback), label_day), catalog
    )
    labelled = flag_events(actions, label_day, lookback, fan_out)
    return create_table_as(labelled, table_name, f"{output_dir}/event_labels")


def estimate_window_reach(
    events: DataFrame, output_dir: str, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Write daily HLL sketches to `reach_sketches`, and estimate each lookback window's cardinality from them alone."""
    return estimate_window_cardinality(
        write_table(build_daily_hll_sketches(events), f"{output_dir}/reach_sketches"),
        lookback,
    )


def prepare_from_files(
    spark: SparkSession,
    log_files: LandedFiles,
    catalog_files: LandedFiles,
    target_day: date,
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Build `train.csv`, `test.csv` and `predict.csv` (with headers) from landed files, and return their union.

    They target the two days before `target_day` and that day itself, in order. Each stage is checkpointed under the
    target day. A rerun resumes at the first stage that is incomplete or was built from different files or settings.
    """
    checkpoint_dir = Folder(spark, output_dir) / target_day.isoformat()
    fingerprint = (
        f"log {log_files.digest()}, catalog {catalog_files.digest()}, dedupe {dedupe}"
    )

    def build_restricted_log() -> DataFrame:
        catalog = materialize(
            dedupe_catalog(select_valid_records(parse_catalog_records(catalog_files)))
        )
        actions = select_valid_records(parse_actions(log_files)).select(ACTION_COLUMNS)
        return restrict_to_catalog(
            materialize(dedupe_events(actions) if dedupe else actions), catalog
        )

    log = checkpoint_stage(
        checkpoint_dir / "restricted_log",
        ACTION_DDL,
        build_restricted_log,
        source=fingerprint,
    )

    def build_daily_counts() -> DataFrame:
        return daily_counts(valid_events(log), dedupe)

    daily = checkpoint_stage(
        checkpoint_dir / "daily_counts",
        f"time_day date, {TOTALS_DDL}",
        build_daily_counts,
        ["time_day"],
        source=fingerprint,
    )

    def export_csv(name: str, totals: DataFrame) -> DataFrame:
        schema = totals.schema.toNullable().toDDL()
        stage_fingerprint = f"{fingerprint}, lookback {lookback}"
        return checkpoint_stage(
            checkpoint_dir / f"{name}.csv",
            schema,
            lambda: totals,
            file_format="csv",
            source=stage_fingerprint,
        )

    return union_datasets(
        train=export_csv(
            "train", labelled_totals(daily, shift_date(target_day, -2), lookback)
        ),
        test=export_csv(
            "test", labelled_totals(daily, shift_date(target_day, -1), lookback)
        ),
        predict=export_csv("predict", window_totals(daily, target_day, lookback)),
    )


def prepare_datasets(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    dedupe: bool = True,
) -> DataFrame:
    """Write the counts for all days to `daily_counts.csv`, then build both experiments' datasets from that file."""
    counts_csv = f"{output_dir}/daily_counts.csv"
    write_csv(count_log_events(log, catalog, dedupe=dedupe), counts_csv)
    return datasets_from_counts(log.sparkSession, counts_csv, target_day, output_dir)


def datasets_from_counts(
    spark: SparkSession, counts_csv: str, target_day: date, output_dir: str
) -> DataFrame:
    """Write both experiments' uncapped datasets as `<dataset>.csv`, read them back and return their union.

    "train", "test" and "predict" use the short window for the two days before `target_day` and that day itself.
    "long" and "long_predict" use the long window. Malformed lines in `counts_csv` go to `counts_quarantine`.
    """
    days = SHORT_WINDOW.input_days(target_day) + LONG_WINDOW.input_days(target_day)
    daily = read_daily_counts(
        spark, counts_csv, f"{output_dir}/counts_quarantine", days=days
    )
    train_day, test_day = days_before(target_day, 2)
    datasets = {
        "train": labelled_totals(daily, train_day, SHORT_WINDOW.lookback),
        "test": labelled_totals(daily, test_day, SHORT_WINDOW.lookback),
        "long": labelled_totals(daily, test_day, LONG_WINDOW.lookback),
        "predict": window_totals(daily, target_day, SHORT_WINDOW.scoring_lookback),
        "long_predict": window_totals(daily, target_day, LONG_WINDOW.scoring_lookback),
    }

    def export_csv(name: str) -> DataFrame:
        return write_table(
            datasets[name], f"{output_dir}/{name}.csv", file_format="csv"
        )

    return union_datasets(
        **dict(zip(datasets, run_concurrently(spark, export_csv, datasets)))
    )
