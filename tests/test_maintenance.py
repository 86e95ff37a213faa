"""Tests for table maintenance jobs: reruns and restarts must be idempotent."""

from datetime import datetime

import pytest

from cartcast.operators.counts import daily_counts
from cartcast.operators.events import catalog_events
from cartcast.operators.joins import BROADCAST_BYTES_SETTING
from cartcast.operators.windows import compute_rolling_totals
from cartcast.plans.corrections import merge_catalog_updates, relabel_examples
from cartcast.plans.daily_store import DailyCountsStore
from cartcast.plans.prepare import backfill_training_table, write_experiment_tables
from cartcast.schema import ACTION_COLUMNS, COUNT_COLUMNS, DELIVERY_DDL, PAIR_KEY
from cartcast.session import session_settings, create_small_df
from cartcast.sources.folders import Folder
from cartcast.sources.tables import TABLE_SCHEMAS
from tests.support import (
    SimulatedCrash,
    make_log_df,
    list_data_files,
    december,
    make_catalog_df,
    rows,
    stopping,
    stored_plans,
    get_operators_before_shuffle_per_scan,
)

LOG = [
    (1, 10, 1, "2014-12-14 09"),
    (1, 10, 3, "2014-12-16 09"),
    (2, 10, 1, "2014-12-16 09"),
    (2, 20, 1, "2014-12-15 09"),
    (3, 30, 4, "2014-12-13 09"),
    (3, 10, 1, "2014-12-16"),
    (3, 10, 1, "0000-01-01 00"),
]
FEED = [
    (1, 10, 3, "2014-12-16 09"),  # already in the log
    (2, 10, 1, "2014-12-16 10"),
    (1, 10, 4, "2014-12-17 01"),
    (4, 20, 1, "2014-12-16 01"),
    (2, 10, 1, "2014-12-16 10"),  # duplicate delivery
    (4, 20, None, "2014-12-14 01"),
]


@pytest.fixture
def log(spark):
    return make_log_df(spark, *LOG)


@pytest.fixture
def feed(spark):
    deliveries = [
        (index, datetime(2014, 12, 19 + index), *event)
        for index, event in enumerate(FEED)
    ]
    return create_small_df(spark, deliveries, DELIVERY_DDL)


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, 10, 20)


@pytest.fixture
def store(spark, log, catalog, output_dir):
    daily_store = DailyCountsStore(spark, output_dir)
    daily_store.refresh(log, catalog)
    return daily_store


def make_catalog_updates_df(spark, *records):
    """Build a catalog updates DataFrame from (update_id, item_id, change_type, day of December) tuples."""
    timestamped_records = [
        (*change, datetime(2014, 12, day)) for *change, day in records
    ]
    return create_small_df(spark, timestamped_records, TABLE_SCHEMAS["catalog_updates"])


def collect_daily_counts(log, catalog):
    return rows(daily_counts(catalog_events(log, catalog)))


def test_rebuild_overwrites_partitions_instead_of_appending(store, log, catalog):
    store.rebuild(log, catalog)
    store.rebuild(log, catalog, [december(16)])
    assert rows(store.counts()) == collect_daily_counts(log, catalog)


def test_refresh_reuses_existing_partitions_and_builds_missing_ones(
    spark, log, catalog, output_dir
):
    store = DailyCountsStore(spark, output_dir)
    store.refresh(log, catalog, [december(16)])
    initial_files = list_data_files(output_dir)
    store.refresh(log, catalog, [december(15), december(16)])
    store.refresh(log, catalog)
    assert initial_files < list_data_files(output_dir)
    assert rows(store.counts()) == collect_daily_counts(log, catalog)


def test_rerun_with_changed_log_or_catalog_matches_fresh_run(
    spark, log, catalog, output_dir, tmp_path
):
    previous_rows = rows(
        write_experiment_tables(log, catalog, december(19), output_dir)
    )
    extended_log = log.union(
        make_log_df(spark, (1, 10, 4, "2014-12-18 09"), (5, 20, 1, "2014-12-16 10"))
    )
    for run, inputs in enumerate(
        [
            (extended_log, catalog),
            (extended_log, make_catalog_df(spark, 10, 30)),
            (log, catalog),
        ]
    ):
        rerun_rows, fresh_rows = (
            rows(write_experiment_tables(*inputs, december(19), folder))
            for folder in (output_dir, f"{tmp_path}/{run}")
        )
        assert previous_rows != rerun_rows == fresh_rows
        previous_rows = rerun_rows


def test_refresh_does_not_reuse_output_of_interrupted_refresh(
    spark, store, log, catalog
):
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("2014-12-16")
    ):
        store.refresh(log, make_catalog_df(spark, 30))
    store.refresh(log, catalog)
    assert rows(store.counts()) == collect_daily_counts(log, catalog)


def test_refresh_preserves_merged_feed_events(spark, store, log, feed, catalog):
    store.merge(feed, catalog)
    store.refresh(log, catalog)
    with pytest.raises(RuntimeError, match="merge the feed again"):
        store.refresh(
            log.union(make_log_df(spark, (9, 10, 1, "2014-12-16 09"))), catalog
        )
    assert rows(store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )


def test_merge_rejects_partially_built_store(spark, log, feed, catalog, output_dir):
    store = DailyCountsStore(spark, output_dir)
    store.refresh(log, catalog, [december(15)])
    with pytest.raises(RuntimeError, match="count the whole log"):
        store.merge(feed, catalog)


@pytest.mark.parametrize("batches", [1, 4])
def test_incremental_merge_matches_full_recompute(
    store, log, feed, catalog, output_dir, batches
):
    unaffected_files = list_data_files(f"{output_dir}/daily_counts/time_day=2014-12-14")
    store.merge_feed(feed, catalog, batches)
    store.merge(feed, catalog)
    assert rows(store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )
    assert rows(
        store.counts_with_merge_status().filter("time_day = DATE '2014-12-16'"),
        *PAIR_KEY,
        "merge_status",
    ) == [
        (1, 10, "unchanged"),
        (2, 10, "updated"),
        (4, 20, "inserted"),
    ]
    assert (
        list_data_files(f"{output_dir}/daily_counts/time_day=2014-12-14")
        == unaffected_files
    )


def override_broadcast_threshold(spark, broadcast_bytes):
    base_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    return session_settings(
        spark, {**base_settings, BROADCAST_BYTES_SETTING: str(broadcast_bytes)}
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 24, 10_000],
    ids=["no_broadcast", "bloom_filter", "broadcast"],
)
def test_merging_few_late_events_avoids_shuffling_whole_partitions(
    spark, store, log, catalog, broadcast_bytes
):
    late_events = [
        (1, 10, 3, "2014-12-16 09"),
        (1, 10, 3, "2014-12-16 10"),
        (7, 20, 1, "2014-12-15 10"),
    ]
    incoming_df = make_log_df(
        spark, *late_events, *[(user, 10, 1, "2014-12-14 11") for user in range(40)]
    )
    with override_broadcast_threshold(spark, broadcast_bytes), stored_plans(
        spark
    ) as plans:
        store.merge(incoming_df, catalog)
    [plan] = [plan for plan in plans if "daily_counts/time_day=" in plan]
    unshuffled_scans = [
        operators
        for operators in get_operators_before_shuffle_per_scan(plan, "FileScan")
        if "AdaptiveSparkPlan" in " ".join(operators)
    ]
    assert len(unshuffled_scans) == bool(broadcast_bytes)
    assert rows(store.counts()) == collect_daily_counts(log.union(incoming_df), catalog)


def test_merge_feed_scans_feed_and_catalog_once_across_batches(
    spark, store, log, feed, catalog, tmp_path
):
    paths = [f"{tmp_path}/raw_feed", f"{tmp_path}/raw_catalog"]
    for df, path in zip((feed, catalog), paths):
        df.write.parquet(path)
    with override_broadcast_threshold(spark, 24), stored_plans(spark) as plans:
        store.merge_feed(*map(spark.read.parquet, paths), batches=3)
    assert [sum(plan.count(path) for plan in plans) for path in paths] == [1, 1]
    assert sum("max(logged_events" in plan for plan in plans) == 3
    assert rows(store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [24, 10_000], ids=["bloom_filter", "broadcast"]
)
def test_merge_feed_deduplicates_and_drops_invalid_events(
    spark, store, log, broadcast_bytes
):
    # Synthetic deliveries, including nulls and a malformed timestamp, each sent on four different days.
    invalid_events = [
        (None, 10, 1, "2014-12-16 09"),
        (1, None, 1, "2014-12-16 09"),
        (1, 10, 1, None),
        (1, 10, 1, ""),
    ]
    resent_events = [
        *invalid_events,
        (1, 10, 3, "2014-12-16 09"),
        *[(user, 10, 1, "2014-12-19 00") for user in range(20)],
    ]
    deliveries = [
        (day, event)
        for day in range(19, 23)
        for event in [*resent_events, (1, 10, 3, f"2014-12-16 {day}")]
    ]
    feed = create_small_df(
        spark,
        [(0, datetime(2014, 12, day), *event) for day, event in deliveries],
        DELIVERY_DDL,
    )
    catalog = make_catalog_df(spark, 10, 10, 20, None)
    with override_broadcast_threshold(spark, broadcast_bytes):
        store.merge_feed(feed, catalog, batches=2)
    assert rows(store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )


def test_merge_feed_without_valid_events_rewrites_no_files(
    store, feed, catalog, output_dir
):
    files_before = list_data_files(output_dir)
    for deliveries in (feed.limit(0), feed.filter("behavior_type IS NULL")):
        store.merge_feed(deliveries, catalog)
    assert list_data_files(output_dir) == files_before


def test_interrupted_merge_recovers_on_restart(
    spark, store, log, feed, catalog, output_dir
):
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("2014-12-17")
    ):
        store.merge_feed(feed, catalog)
    restarted_store = DailyCountsStore(spark, output_dir)
    restarted_store.refresh(log, catalog)
    restarted_store.merge_feed(feed, catalog)
    assert rows(restarted_store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )


def test_restate_matches_rebuild_with_updated_catalog(spark, store, log, catalog):
    changes = make_catalog_updates_df(
        spark, (1, 20, "remove", 19), (2, 30, "add", 19), (3, 10, "add", 19)
    )
    for _ in range(2):
        assert rows(store.restate(log, catalog, changes), "item_id", "change_kind") == [
            (20, "delete"),
            (30, "insert"),
        ]
        assert rows(store.counts()) == collect_daily_counts(
            log, make_catalog_df(spark, 10, 30)
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 24], ids=["no_broadcast", "bloom_filter"]
)
def test_restating_many_items_aggregates_log_before_shuffle(
    spark, store, log, catalog, tmp_path, broadcast_bytes
):
    log.write.parquet(f"{tmp_path}/raw_log")
    changes = make_catalog_updates_df(spark, (1, 20, "remove", 19), (2, 30, "add", 19))
    with override_broadcast_threshold(spark, broadcast_bytes), stored_plans(
        spark
    ) as plans:
        restated_df = store.restate(
            spark.read.parquet(f"{tmp_path}/raw_log"), catalog, changes
        )
    [operators] = [
        operators
        for plan in plans
        for operators in get_operators_before_shuffle_per_scan(plan, "/raw_log")
    ]
    assert operators[-1].startswith("HashAggregate")
    assert any("_bits" in operator for operator in operators) == bool(broadcast_bytes)
    assert rows(restated_df, "item_id", "change_kind") == [
        (20, "delete"),
        (30, "insert"),
    ]
    assert rows(store.counts()) == collect_daily_counts(
        log, make_catalog_df(spark, 10, 30)
    )


def test_restate_after_merge_matches_rebuild_from_log_and_feed(
    spark, log, feed, catalog, output_dir
):
    store = DailyCountsStore(spark, output_dir)
    old_catalog = make_catalog_df(spark, 10)
    additions = make_catalog_updates_df(spark, (1, 20, "add", 19))
    store.rebuild(log, old_catalog)
    store.merge(feed, old_catalog)
    with pytest.raises(ValueError, match="needs its deliveries"):
        store.restate(log, old_catalog, additions)
    store.restate(log, old_catalog, additions, feed)
    store.refresh(log, catalog)
    assert rows(store.counts()) == collect_daily_counts(
        log.union(feed.select(ACTION_COLUMNS)), catalog
    )


def test_stale_catalog_update_does_not_overwrite_newer_update(
    spark, catalog, output_dir
):
    newer_updates = make_catalog_updates_df(
        spark, (5, 10, " Remove ", 21), (6, 30, "remove", 20), (7, 30, "hold", 22)
    )
    older_updates = make_catalog_updates_df(
        spark, (9, 10, "add", 20), (8, 30, "ADD", 20), (1, None, "add", 19)
    )
    for batch in (newer_updates, older_updates, newer_updates):
        listings_df, quarantined_df = merge_catalog_updates(catalog, batch, output_dir)
    assert rows(listings_df) == [
        (10, True, False, 5),
        (20, True, True, None),
        (30, False, True, 8),
    ]
    assert rows(quarantined_df, "update_id", "reason") == [
        (1, "missing_item"),
        (7, "unknown_change"),
    ]


def test_relabel_examples_applies_late_events_idempotently(
    spark, log, feed, catalog, output_dir
):
    label_days = [december(17)]
    changes = relabel_examples(log, feed, catalog, label_days, output_dir)
    assert rows(changes, *PAIR_KEY, "change_kind") == [
        (1, 10, "relabelled"),
        (2, 10, "recounted"),
        (4, 20, "added"),
    ]

    files_before = list_data_files(output_dir)
    assert relabel_examples(log, feed, catalog, label_days, output_dir).isEmpty()
    assert list_data_files(output_dir) == files_before
    rebuilt_df = compute_rolling_totals(
        daily_counts(catalog_events(log.union(feed.select(ACTION_COLUMNS)), catalog)),
        label_days,
    )
    columns = ["label_day", *PAIR_KEY, *COUNT_COLUMNS, "label"]
    assert rows(spark.read.parquet(f"{output_dir}/examples"), *columns) == rows(
        rebuilt_df, *columns
    )


def test_resumed_backfill_writes_only_missing_partitions(store, output_dir, tmp_path):
    expected = rows(
        backfill_training_table(store.counts(), str(tmp_path / "in_one_go"))
    )
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("2014-12-16")
    ):
        backfill_training_table(store.counts(), output_dir, days_per_step=1)
    committed_files = list_data_files(
        f"{output_dir}/training_history/label_day=2014-12-15"
    )
    assert rows(backfill_training_table(store.counts(), output_dir)) == expected
    assert committed_files and committed_files <= list_data_files(output_dir)


def test_backfill_with_changed_counts_or_lookback_matches_fresh_run(
    store, output_dir, tmp_path
):
    backfill_training_table(store.counts(), output_dir)
    for run, (daily_df, lookback) in enumerate(
        [(store.counts(), 1), (store.counts().filter("item_id <> 20"), 1)]
    ):
        fresh_df = backfill_training_table(daily_df, f"{tmp_path}/{run}", lookback)
        assert rows(backfill_training_table(daily_df, output_dir, lookback)) == rows(
            fresh_df
        )
