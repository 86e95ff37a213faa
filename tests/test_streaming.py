from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cartcast.operators import joins
from cartcast.operators.counts import daily_counts
from cartcast.operators.events import catalog_events
from cartcast.operators.joins import BROADCAST_BYTES_SETTING
from cartcast.operators.windows import compute_rolling_activity
from cartcast.plans.nightly import Deployment
from cartcast.queries import live
from cartcast.queries.season import load_log_and_catalog
from cartcast.schema import COUNT_COLUMNS, DELIVERY_DDL, PAIR_KEY
from cartcast.session import session_settings, create_small_df
from cartcast.settings import GBTConfig, ExperimentConfig
from cartcast.sources.folders import Folder
from cartcast.sources.tables import load_table
from cartcast.streaming import jobs
from cartcast.streaming.runner import STREAM_DEFAULTS, read_feed, replay_deliveries
from tests.awkward_shop import EdgeCaseDataGenerator
from tests.support import (
    make_log_df,
    assert_matches_sql,
    get_operators_before_shuffle,
    december,
    make_catalog_df,
    get_physical_plan,
    rows,
    stopping,
    stored_plans,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return EdgeCaseDataGenerator(seed=3).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def feed_dir(tmp_path):
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed")


@pytest.fixture
def deliver(spark, feed_dir):
    """Return a function that appends actions to the feed, received at the given December day and hour."""
    delivery_ids = count()

    def append_to_feed(day: int, hour: int, *actions: tuple) -> None:
        deliveries = [
            (next(delivery_ids), datetime(2014, 12, day, hour), *action)
            for action in actions
        ]
        create_small_df(spark, deliveries, DELIVERY_DDL).write.mode("append").parquet(
            feed_dir
        )

    return append_to_feed


def replay_with_crash_recovery(spark, tables, job_factory, feed_dir):
    """Replay the feed, fail the second micro-batch after its output and state are written, then restart the job."""
    crash_on_second_batch = stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("batch_id=1")
    )
    with pytest.raises(StreamingQueryException), crash_on_second_batch:
        replay_deliveries(
            load_table(spark, tables, "behavior_feed"), job_factory, feed_dir, batches=2
        )
    restarted_job = job_factory(read_feed(spark, feed_dir))
    restarted_job.run()
    return restarted_job.table.read().drop("batch_id")


@pytest.mark.parametrize(
    ("job", "inputs", "statement"),
    [
        (
            jobs.extend_restricted_log,
            ["behavior_log", "item_catalog"],
            live.STREAM_RESTRICTED_LOG_SQL,
        ),
        (jobs.keep_daily_counts, ["item_catalog"], live.STREAM_DAILY_COUNTS_SQL),
        (jobs.keep_window_features, ["item_catalog"], live.STREAM_WINDOW_FEATURES_SQL),
        (jobs.keep_event_labels, ["item_catalog"], live.STREAM_EVENT_LABELS_SQL),
        (jobs.keep_open_carts, ["item_catalog"], live.STREAM_OPEN_CARTS_SQL),
        (jobs.keep_feed_health, [], live.STREAM_FEED_HEALTH_SQL),
    ],
    ids=[
        "restricted_log",
        "daily_counts",
        "window_features",
        "event_labels",
        "open_carts",
        "feed_health",
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tables, feed_dir, output_dir, job, inputs, statement
):
    static_dfs = [load_table(spark, tables, name) for name in inputs]
    result_df = replay_with_crash_recovery(
        spark, tables, lambda feed_df: job(feed_df, *static_dfs, output_dir), feed_dir
    )
    assert_matches_sql(result_df, statement, tables)
    assert not spark.streams.active
    assert not any(spark.conf.get(key, None) for key in STREAM_DEFAULTS)


def test_streaming_scores_match_batch_scores_for_same_model(
    spark, tables, feed_dir, output_dir
):
    log, catalog = load_log_and_catalog(spark, tables)
    tree_counts = count(2)

    def make_job(feed_df):
        """Build the job with a different model config on each call. A restart must ignore the new config."""
        experiment = ExperimentConfig(boosting=GBTConfig(trees=next(tree_counts)))
        return jobs.keep_scores(
            feed_df, log, catalog, december(19), output_dir, experiment
        )

    scores_df = replay_with_crash_recovery(spark, tables, make_job, feed_dir)
    model = Deployment.load(spark, output_dir).model
    daily_df = daily_counts(
        catalog_events(load_table(spark, tables, "behavior_feed"), catalog)
    )
    candidates_df = (
        compute_rolling_activity(daily_df)
        .filter("is_candidate AND type_4 < 5")
        .select("label_day", *PAIR_KEY, *COUNT_COLUMNS)
    )
    assert model.boosting.trees == 2
    assert rows(scores_df) == rows(model.score(candidates_df))


def test_early_and_late_deliveries_are_quarantined_without_dropping_valid_rows(
    spark, deliver, feed_dir, output_dir
):
    job = jobs.keep_daily_counts(
        read_feed(spark, feed_dir), make_catalog_df(spark, 10), output_dir
    )
    deliver(22, 0, (1, 10, 1, "2015-12-22 00"), (2, 10, 1, "2014-12-22 00"))
    job.run()
    deliver(22, 22, (2, 10, 1, "2014-12-22 00"))
    job.run()
    deliver(22, 22, (3, 10, 1, "2014-12-19 23"), (4, 10, 1, "2014-12-19 22"))
    job.run()
    assert rows(job.table.read(), "user_id", "type_1") == [(2, 1), (3, 1)]
    quarantined_df = spark.read.parquet(f"{output_dir}/live_daily_counts_untimely")
    assert rows(quarantined_df, "user_id", "arrival") == [(1, "early"), (4, "late")]


@pytest.mark.parametrize(
    ("job_for", "columns", "expected"),
    [
        (jobs.keep_daily_counts, ["type_1", "type_4"], [(0, 1), (2, 0)]),
        (
            jobs.keep_window_features,
            ["type_1", "type_4"],
            [(0, 1), (2, 0), (2, 1), (2, 1)],
        ),
        (jobs.keep_event_labels, ["behavior_type", "flag"], [(1, 1), (1, 1), (4, 0)]),
    ],
    ids=["daily_counts", "window_features", "event_labels"],
)
def test_rows_in_out_of_order_file_are_counted_or_quarantined(
    spark, deliver, feed_dir, output_dir, job_for, columns, expected
):
    job = job_for(read_feed(spark, feed_dir), make_catalog_df(spark, 10), output_dir)
    for day, user in ((19, 1), (27, 2), (28, 2)):
        deliver(
            day,
            5,
            (user, 10, 1, f"2014-12-{day} 05"),
            (user, 99, 1, f"2014-12-{day} 05"),
        )
        job.run()
    duplicate_event = (1, 10, 1, "2014-12-19 05")
    new_event = (1, 10, 1, "2014-12-19 06")
    late_event = (1, 10, 1, "2014-12-01 00")
    deliver(20, 9, duplicate_event, new_event, late_event, (1, 10, 4, "2014-12-20 09"))
    job.run()
    assert rows(job.table.read().filter("user_id = 1"), *columns) == expected
    assert rows(spark.read.parquet(f"{job.table.folder.path}_untimely"), "arrival") == [
        ("late",)
    ]
    assert rows(
        spark.read.parquet(f"{job.table.folder.path}_masks")
        .select("item_id")
        .distinct()
    ) == [(10,)]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 100, 10_000], ids=["salted", "bloom_filter", "broadcast"]
)
def test_state_store_contains_only_catalog_items(
    spark, deliver, feed_dir, output_dir, broadcast_bytes
):
    deliver(20, 0, *[(1, item, 3, "2014-12-19 08") for item in range(40)])
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        jobs.keep_open_carts(
            read_feed(spark, feed_dir), make_catalog_df(spark, *range(20)), output_dir
        ).run()
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/open_carts"
    )
    assert rows(state_df, "key.item_id") == [(item,) for item in range(20)]


def test_small_micro_batch_uses_broadcast_join_before_shuffling_log(
    spark, deliver, feed_dir, output_dir
):
    log = make_log_df(spark, *[(user, 10, 1, "2014-12-18 10") for user in range(100)])
    deliver(20, 0, (1, 10, 1, "2014-12-18 10"), (1, 10, 1, "2014-12-18 11"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings), stored_plans(spark) as plans:
        job = jobs.extend_restricted_log(
            read_feed(spark, feed_dir), log, make_catalog_df(spark, 10), output_dir
        )
        job.run()
    [plan] = [plan for plan in plans if "/logged_events" in plan]
    assert any(
        op.startswith("BroadcastHashJoin")
        for op in get_operators_before_shuffle(plan, "/logged_events")
    )
    assert job.table.read().count() == 1


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 48], ids=["no_broadcast", "bloom_filter"]
)
def test_large_micro_batch_scans_logged_events_once(
    spark, deliver, feed_dir, output_dir, broadcast_bytes
):
    logged_events = [(user, 10, 1, "2014-12-18 10") for user in (None, *range(10))]
    deliver(
        20,
        0,
        *logged_events,
        *[(user, 10, 1, "2014-12-18 11") for user in (None, 1, 1, 2)],
        (3, 10, 1, None),
    )
    settings = {
        BROADCAST_BYTES_SETTING: str(broadcast_bytes),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    fail_if_log_sampled = stopping(
        joins, "hot_hashes", lambda df, *_: "/logged_events" in get_physical_plan(df)
    )
    with session_settings(spark, settings), fail_if_log_sampled, stored_plans(
        spark
    ) as plans:
        log = make_log_df(spark, *logged_events, *logged_events)
        catalog = make_catalog_df(spark, 10, 10, None)
        job = jobs.extend_restricted_log(
            read_feed(spark, feed_dir), log, catalog, output_dir
        )
        job.run()
    assert sum(plan.count("/logged_events") for plan in plans) == 1
    assert rows(job.table.read(), "user_id", "event_hour") == [
        (user, datetime(2014, 12, 18, 11)) for user in (1, 2)
    ]


def test_late_purchase_closes_only_carts_up_to_its_event_hour(
    spark, deliver, feed_dir, output_dir
):
    job = jobs.keep_open_carts(
        read_feed(spark, feed_dir), make_catalog_df(spark, 10), output_dir
    )
    steps = [
        ([(1, 10, 3, "2014-12-19 08"), (1, 10, 3, "2014-12-19 12")], [(2,)]),
        ([(1, 10, 4, "2014-12-19 08"), (1, 10, 3, "2014-12-19 07")], [(1,)]),
        ([(1, 10, 4, "2014-12-19 13")], []),
    ]
    for actions, expected_open_carts in steps:
        deliver(30, 0, *actions)
        job.run()
        assert rows(job.table.read(), "open_carts") == expected_open_carts


def test_running_stream_quarantines_invalid_deliveries(
    spark, tables, deliver, feed_dir, output_dir
):
    job = jobs.extend_restricted_log(
        read_feed(spark, feed_dir), *load_log_and_catalog(spark, tables), output_dir
    )
    [query] = job.start("100 milliseconds")
    try:
        deliver(
            20,
            0,
            (1, 10, 1, "2014-12-20 00"),
            (1, 10, 7, "2014-12-20 00"),
            (1, 10, 1, "2014-12-20"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.read().count() == 1
    assert rows(spark.read.parquet(f"{output_dir}/feed_quarantine"), "reason") == [
        ("bad_time",),
        ("unknown_code",),
    ]


@pytest.mark.parametrize("listed_items", [2, 200], ids=["large_batch", "small_batch"])
def test_micro_batch_is_aggregated_before_large_catalog_join(
    spark, deliver, feed_dir, output_dir, listed_items
):
    deliver(
        20,
        0,
        *[
            (user, item, 1, f"2014-12-19 0{hour}")
            for user in (1, 2)
            for item in (1, 999)
            for hour in (1, 2)
        ],
    )
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings), stored_plans(spark) as plans:
        job = jobs.keep_daily_counts(
            read_feed(spark, feed_dir),
            make_catalog_df(spark, *range(listed_items)),
            output_dir,
        )
        job.run()
    [plan] = [
        plan for plan in plans if "partial_bit_or" in plan and "event_time" in plan
    ]
    assert "Join" not in plan
    assert rows(job.table.read(), *PAIR_KEY, "type_1") == [(1, 1, 2), (2, 1, 2)]
