import pytest
from pyspark.sql import functions as F

from cartcast.operators.sketches import find_heavy_hitters
from cartcast.plans.prepare import estimate_window_reach
from cartcast.queries import audits, sql
from tests.awkward_shop import EdgeCaseDataGenerator
from tests.support import data_dir, december, connect_duckdb, rows


@pytest.fixture(params=["shop", "awkward", "empty"])
def tables(spark, request, tmp_path):
    if request.param == "shop":
        return data_dir("sf0.1")
    return EdgeCaseDataGenerator(seed=2).write(tmp_path, empty=request.param == "empty")


def test_window_reach_approximates_exact_distinct_counts(spark, tables):
    exact_result = connect_duckdb(tables).sql(f"""{sql.WITH_EVENTS}
        SELECT time_day + ahead, count(DISTINCT user_id), count(DISTINCT item_id), count(DISTINCT (user_id, item_id))
        FROM events, (VALUES (1), (2), (3)) days(ahead) GROUP BY ALL ORDER BY ALL""")
    estimated_rows = rows(audits.approx_window_reach(spark, tables))
    for (day, *estimates), (exact_day, *exact_counts) in zip(
        estimated_rows, exact_result.fetchall(), strict=True
    ):
        assert day == exact_day
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_finds_heavy_hitters_with_counts_within_tolerance(spark, tables):
    connection = connect_duckdb(tables)
    [(total,)] = connection.sql("SELECT count(*) FROM behavior_log").fetchall()
    exact_counts = {
        (kind, key): count
        for kind in ("user", "item")
        for key, count in connection.sql(
            f"SELECT {kind}_id, count(*) FROM behavior_log GROUP BY ALL"
        ).fetchall()
        if key is not None
    }
    heavy_hitters = {
        (kind, key): count
        for kind, key, count in audits.approx_heavy_keys(spark, tables).collect()
    }
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        heavy_hitters
    )
    for key, estimate in heavy_hitters.items():
        assert exact_counts[key] >= 0.008 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_finds_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 200 == 1, -2)
        .when(row_id % 2 == 0, row_id)
    )
    df = spark.range(0, 1_000_000, numPartitions=20).select(key.alias("user_id"))
    [(kind, heavy_hitter, estimate)] = rows(find_heavy_hitters(df, {"user": "user_id"}))
    assert (kind, heavy_hitter) == ("user", -1)
    assert estimate == pytest.approx(10_000, abs=1_000)


def test_daily_sketch_size_is_bounded(spark, output_dir):
    events_df = spark.range(500_000).select(
        F.col("id").alias("user_id"),
        F.col("id").alias("item_id"),
        F.lit(december(1)).alias("time_day"),
    )
    estimate_window_reach(events_df, output_dir)
    [sketches] = spark.read.parquet(f"{output_dir}/reach_sketches").collect()
    assert len(sketches.users) + len(sketches.items) + len(sketches.pairs) < 64_000
