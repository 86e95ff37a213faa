"""Physical plan checks for the queries that are most performance-critical on a large log."""

import re

import pytest

from cartcast.operators.counts import daily_counts
from cartcast.operators.examples import training_examples, with_features
from cartcast.operators.joins import BROADCAST_BYTES_SETTING
from cartcast.operators.windows import compute_rolling_activity, window_totals
from cartcast.plans.daily_store import DailyCountsStore
from cartcast.plans.prepare import backfill_training_table
from cartcast.queries import actions, audits, behavior, counts, windows
from cartcast.queries.season import (
    LABEL_DAY,
    TRAINING_DAYS,
    load_log_and_catalog,
    load_catalog_events,
)
from cartcast.reports import backtests
from cartcast.reports.audits import stage_attrition
from cartcast.schema import ACTION_DDL, TOTALS_DDL
from cartcast.session import ROWS_PER_TASK_SETTING, session_settings, create_small_df
from tests.support import (
    get_operators_before_shuffle,
    data_dir,
    december,
    make_catalog_df,
    get_physical_plan,
    stored_plans,
)


@pytest.fixture
def tables(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield data_dir("sf0.001")


@pytest.fixture
def day_rows(spark):
    return create_small_df(
        spark,
        [(december(day), 1, 10, 1, 0, 0, 1) for day in (1, 2)],
        f"time_day date, {TOTALS_DDL}",
    )


def has_hash_entry_per_window(plan: str) -> bool:
    """Return whether the plan builds a hash table with an entry per label day and user-item pair."""
    return bool(re.search(r"Aggregate\(keys?=\[label_day#\d+, user_id", plan))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_training_table_uses_one_pruned_scan_and_one_shuffle(spark, tables):
    plan = get_physical_plan(
        with_features(
            training_examples(
                load_catalog_events(spark, tables, TRAINING_DAYS), LABEL_DAY
            )
        )
    )
    assert count_shuffles(plan) == 1
    assert plan.count("behavior_log.parquet") == 1
    assert re.search(r"PushedFilters: \[.*In\(event_time, \[2014-12-14 00", plan)
    assert "partial_bit_or" in plan
    assert "area_code" not in plan


def test_rolling_activity_adds_one_shuffle_after_daily_counts(spark, tables):
    daily_df = daily_counts(load_catalog_events(spark, tables))
    assert count_shuffles(get_physical_plan(daily_df)) == 1
    assert (
        count_shuffles(
            get_physical_plan(compute_rolling_activity(daily_df, lookback=6))
        )
        == 2
    )


def test_window_totals_prunes_store_partitions(spark, tables, output_dir):
    store = DailyCountsStore(spark, output_dir)
    store.rebuild(*load_log_and_catalog(spark, tables), TRAINING_DAYS)
    plan = get_physical_plan(window_totals(store.counts(), LABEL_DAY, lookback=2))
    assert re.search(
        r"PartitionFilters: \[time_day#\d+ IN \(2014-12-15,2014-12-16\)\]", plan
    )


def test_top_candidates_applies_group_limit_before_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(behavior.top_candidates_per_user(spark, tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.stage_attrition,
        behavior.lookback_coverage,
        behavior.cart_rule_backtest,
        behavior.item_funnel,
    ],
)
def test_full_log_report_scans_log_once(spark, tables, query):
    assert get_physical_plan(query(spark, tables)).count("behavior_log.parquet") == 1


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1000], ids=["no_broadcast", "bloom_filter"]
)
@pytest.mark.parametrize(
    "query", [counts.daily_counts_store, windows.training_table, actions.restricted_log]
)
def test_log_is_aggregated_before_large_catalog_join(
    spark, tables, query, broadcast_bytes
):
    settings = {
        BROADCAST_BYTES_SETTING: str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), stored_plans(spark) as plans:
        query(spark, tables)
    [plan] = [plan for plan in plans if "behavior_log.parquet" in plan]
    scan, *intermediate_ops, last_op = get_operators_before_shuffle(
        plan, "behavior_log.parquet"
    )
    assert plan.count("behavior_log.parquet") == 1 and "_salt" in plan
    assert last_op.startswith("HashAggregate")
    assert any("_bits" in op for op in intermediate_ops) == bool(broadcast_bytes)
    assert (
        re.search(r"PushedFilters: \[.*In\(behavior_type", scan)
        or query is actions.restricted_log
    )


def test_backfill_does_not_buffer_windows_or_features_in_memory(
    spark, day_rows, output_dir
):
    with stored_plans(spark) as plans:
        backfill_training_table(day_rows, output_dir)
    [plan] = plans
    after_sort, before_sort = plan.split("Sort [label_day")
    assert not has_hash_entry_per_window(plan)
    assert "t9#" in after_sort and "t9#" not in before_sort


def test_cap_report_avoids_per_window_hash_aggregation(day_rows):
    assert not has_hash_entry_per_window(
        get_physical_plan(backtests.compute_repeat_cap_impact(day_rows))
    )


def test_threshold_sweep_avoids_per_window_hash_aggregation(day_rows):
    assert not has_hash_entry_per_window(
        get_physical_plan(backtests.sweep_intent_thresholds(day_rows))
    )


@pytest.mark.parametrize("users", [200, 2000])
def test_count_rows_by_stage_scales_partitions_with_log_size(spark, users):
    log = create_small_df(
        spark, [(user, 10, 1, "2014-12-16 09") for user in range(users)], ACTION_DDL
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        plan = get_physical_plan(
            stage_attrition(log, make_catalog_df(spark, 10), LABEL_DAY)
        )
    assert re.findall(r"hashpartitioning\(user_id#\w+, item_id#\w+, (\d+)\)", plan) == [
        str(users // 100)
    ]
