"""Test that event counts and window aggregations over a log use partitions of bounded size."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cartcast.operators.counts import count_log_events, daily_counts
from cartcast.operators.events import catalog_events, valid_events
from cartcast.operators.joins import BROADCAST_BYTES_SETTING
from cartcast.operators.layout import PairLayout
from cartcast.queries import behavior, get_reference_sql
from cartcast.session import ROWS_PER_TASK_SETTING, session_settings
from cartcast.sources.tables import get_table_path
from tests.support import (
    assert_same_table,
    get_operators_before_shuffle,
    december,
    get_physical_plan,
    rows,
)

ROWS_PER_TASK = 2_000
BACKTESTS = [
    behavior.intent_threshold_sweep,
    behavior.repeat_cap_impact,
    behavior.lookback_coverage,
]


@pytest.fixture(
    params=[10**6, 2_000, 0], ids=["broadcast", "bloom_filter", "no_broadcast"]
)
def catalog(spark, request):
    """Yield a catalog of the even item IDs below 1000, once per join strategy."""
    settings = {
        BROADCAST_BYTES_SETTING: str(request.param),
        ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield spark.range(0, 1000, 2).toDF("item_id")


def generate_log(spark, n_rows: int, skewed: bool = False):
    """Generate a log. If `skewed`, a third of the rows are identical and another third share their item ID."""
    row_id = F.col("id")
    row_seed = F.when(F.lit(skewed) & (row_id % 3 == 0), 0).otherwise(row_id)

    def hash_to_bucket(salt: str, n_buckets: int):
        return F.pmod(F.xxhash64(row_seed, F.lit(salt)), F.lit(n_buckets))

    return spark.range(0, n_rows, numPartitions=4).select(
        hash_to_bucket("user", 300).alias("user_id"),
        F.when(F.lit(skewed) & (row_id % 3 < 2), 0)
        .otherwise(hash_to_bucket("item", 1000))
        .alias("item_id"),
        (hash_to_bucket("code", 4) + 1).cast("int").alias("behavior_type"),
        F.format_string(
            "2014-12-%02d %02d",
            hash_to_bucket("day", 9) + 1,
            hash_to_bucket("hour", 24),
        ).alias("event_time"),
    )


def write_input_tables(tables_dir: str, log, catalog) -> str:
    log.write.parquet(get_table_path(tables_dir, "behavior_log"))
    catalog.write.parquet(get_table_path(tables_dir, "item_catalog"))
    return tables_dir


@pytest.mark.parametrize("n_rows", [20_000, 60_000])
def test_repeat_cap_impact_partition_count_scales_with_log_size(
    spark, catalog, output_dir, n_rows
):
    plan = get_physical_plan(
        behavior.repeat_cap_impact(
            spark, write_input_tables(output_dir, generate_log(spark, n_rows), catalog)
        )
    )
    window_exchange = re.search(
        r"(?s)Window .*?Exchange hashpartitioning\([^)]*, (\d+)\), (\w+)", plan
    )
    assert window_exchange.groups() == (
        str(n_rows // ROWS_PER_TASK),
        "REPARTITION_BY_NUM",
    )
    assert not any(
        "Aggregate" in operator
        for operator in get_operators_before_shuffle(plan, "behavior_log.parquet")
    )


def test_duplicate_rows_and_hot_items_do_not_skew_partitions(spark):
    log = generate_log(spark, 60_000, skewed=True)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        events = PairLayout.of(log).gather_events(valid_events(log))
    assert (
        max(
            size for _, size in events.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3 * ROWS_PER_TASK
    )


def test_layout_computes_log_size_and_hot_keys_in_single_pass(spark):
    log = generate_log(spark, 30_000, skewed=True)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        layout = PairLayout.of(log.mapInArrow(count_rows_read, log.schema))
    item_hash, pair_hash = log.select(
        F.xxhash64("item_id"), F.xxhash64("user_id", "item_id")
    ).first()
    assert rows_read.value == 30_000 == layout.n_tasks * ROWS_PER_TASK
    assert item_hash in layout.hot_items and layout.hot_pairs == [pair_hash]


def test_event_counts_exclude_null_ids_and_empty_log_uses_one_task(spark):
    log = generate_log(spark, 10_000)
    items = spark.range(1000).toDF("item_id")
    null_id_log = log.withColumns(
        dict.fromkeys(["user_id", "item_id"], F.lit(None).cast("bigint"))
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        assert [
            PairLayout.of(df).n_tasks for df in (log.limit(0), log.union(null_id_log))
        ] == [1, 10]
        counts = rows(count_log_events(log.union(null_id_log), items, dedupe=False))
    assert counts == rows(daily_counts(valid_events(log), dedupe=False))


@pytest.mark.parametrize(
    ("dedupe", "days"), [(True, None), (False, [december(day) for day in range(2, 10)])]
)
def test_skewed_log_counts_match_plain_group_by(spark, catalog, dedupe, days):
    log = generate_log(spark, 30_000, skewed=True)
    counts = rows(count_log_events(log, catalog, days, dedupe))
    assert counts == rows(daily_counts(catalog_events(log, catalog, days), dedupe))
    assert (max(max(row[3:]) for row in counts) >= 10_000) != dedupe


def count_shuffles_before_first_window(plan: str) -> int:
    """Count the shuffles between the log scan and the first Window operator above it."""
    lines_above_scan = plan[: plan.index("behavior_log.parquet")].splitlines()
    operators, depth = [], len(plan)
    for line in reversed(lines_above_scan):
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            depth = len(line) - len(operator)
            operators.append(operator.split()[0])
    return operators[: operators.index("Window")].count("Exchange")


@pytest.mark.parametrize("query", BACKTESTS)
def test_backtest_shuffles_log_once_regardless_of_join_strategy(
    spark, catalog, output_dir, query
):
    tables_dir = write_input_tables(
        output_dir, generate_log(spark, 30_000, skewed=True), catalog
    )
    result = query(spark, tables_dir)
    assert count_shuffles_before_first_window(get_physical_plan(result)) == 1
    connection = duckdb.connect()
    for name in ("behavior_log", "item_catalog"):
        connection.read_parquet(
            f"{get_table_path(tables_dir, name)}/*.parquet"
        ).create_view(name)
    assert_same_table(
        result.toArrow(), connection.sql(get_reference_sql(query)).to_arrow_table()
    )


def test_catalog_with_int_ids_joins_all_shards_of_hot_item(spark, catalog):
    log = generate_log(spark, 10_000, skewed=True)
    int_id_catalog = catalog.select(F.col("item_id").cast("int"))
    assert (
        count_log_events(log, int_id_catalog).count()
        == daily_counts(valid_events(log.filter("item_id % 2 = 0"))).count()
    )
