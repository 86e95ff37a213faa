"""Queries that audit the inputs, the cleaning steps and the features."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import days_before
from cartcast.operators.examples import (
    filter_repeat_buyers,
    scoring_candidates,
    training_examples,
)
from cartcast.operators.frames import union_all
from cartcast.operators.sketches import find_heavy_hitters
from cartcast.operators.windows import window_totals
from cartcast.plans.prepare import estimate_window_reach
from cartcast.queries import sql
from cartcast.queries.season import (
    LABEL_DAY,
    TARGET_DAY,
    TEST_DAY,
    TRAINING_DAYS,
    load_log_and_catalog,
    load_daily_counts,
    load_catalog_events,
    load_event_summary,
)
from cartcast.reports import audits, features
from cartcast.schema import FEATURE_COLUMNS
from cartcast.session import materialize, make_scratch_path
from cartcast.settings import LONG_WINDOW
from cartcast.sources.tables import load_table, get_table_path


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and non-null counts for every column of the raw log and the catalogue."""
    tables = {
        name: spark.read.parquet(get_table_path(data_dir, name))
        for name in ("behavior_log", "item_catalog")
    }
    return union_all(
        *[audits.profile_table(table, name) for name, table in tables.items()]
    )


PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, (SELECT count(*) FROM {name}) AS total_rows, non_null_rows
    FROM (SELECT count(COLUMNS(*)) FROM {name}) UNPIVOT (non_null_rows FOR column_name IN (COLUMNS(*)))"""
    for name in ("behavior_log", "item_catalog")
)


def stage_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from the raw log to the positive training examples."""
    return audits.stage_attrition(*load_log_and_catalog(spark, data_dir), LABEL_DAY)


STAGE_ATTRITION_SQL = f"""{sql.WITH_EVENTS}, pairs AS {sql.totals_subquery("2014-12-17")}
SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM behavior_log
UNION ALL SELECT 2, 'valid', count(*) FROM behavior_log WHERE {sql.IS_VALID}
UNION ALL SELECT 3, 'distinct', count(*) FROM ({sql.select_events(condition="true")})
UNION ALL SELECT 4, 'in_catalog', count(*) FROM events
UNION ALL SELECT 5, 'daily_rows', count(DISTINCT (time_day, user_id, item_id)) FROM events
UNION ALL SELECT 6, 'window_pairs', count(*) FROM pairs
UNION ALL SELECT 7, 'under_cap', count(*) FROM pairs WHERE type_4 < 20
UNION ALL SELECT 8, 'positives', count(*) FROM pairs WHERE type_4 < 20 AND label = 1"""


def dedupe_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event counts before and after deduplication, by day and behaviour type."""
    return audits.compute_dedupe_impact(load_catalog_events(spark, data_dir))


DEDUPE_IMPACT_SQL = f"""
SELECT ({sql.EVENT_HOUR})::DATE AS time_day, behavior_type, sum(copies)::BIGINT AS raw_rows,
       count(*) AS distinct_events, count(*) FILTER (copies > 1) AS repeated_events, max(copies) AS max_copies
FROM (SELECT user_id, item_id, behavior_type, event_time, count(*) AS copies
      FROM behavior_log WHERE {sql.IS_VALID} AND {sql.IS_IN_CATALOG} GROUP BY ALL)
GROUP BY ALL"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and items that account for about 1% or more of the raw log, with estimated row counts."""
    return find_heavy_hitters(
        load_table(spark, data_dir, "behavior_log"),
        {"user": "user_id", "item": "item_id"},
    )


def approx_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and user-item pairs per three-day window from stored daily sketches."""
    return estimate_window_reach(
        load_catalog_events(spark, data_dir), make_scratch_path(spark, "window_reach")
    )


def _compute_long_window_training_totals(activity: DataFrame) -> DataFrame:
    return filter_repeat_buyers(
        window_totals(activity, TEST_DAY, LONG_WINDOW.lookback),
        LONG_WINDOW.training_cap,
    )


def _unpivot_features_sql(day: str, lookback: int, cap: int) -> str:
    return f"""(
    FROM (SELECT {sql.FEATURE_EXPRS} FROM {sql.totals_subquery(day, lookback)} WHERE type_4 < {cap})
    UNPIVOT (value FOR feature IN ({sql.FEATURE_COLUMNS})))"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins for each five-day training feature."""
    days = days_before(TEST_DAY, LONG_WINDOW.lookback)
    return features.compute_quantile_bins(
        load_event_summary(spark, data_dir, days, _compute_long_window_training_totals)
    )


APPROX_FEATURE_BINS_SQL = f"""{sql.WITH_EVENTS}
SELECT feature, edge_no::INT AS edge_no, sorted[ceil(len(sorted) * edge_no / 32)::BIGINT] AS edge_value
FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM {_unpivot_features_sql("2014-12-18", 5, 20)} GROUP BY ALL),
     range(1, 32) edges(edge_no)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the five-day training table and the four-day scoring table."""
    daily_counts = materialize(
        load_daily_counts(spark, data_dir, LONG_WINDOW.input_days(TARGET_DAY))
    )
    candidates = scoring_candidates(
        daily_counts, TARGET_DAY, LONG_WINDOW.scoring_lookback, LONG_WINDOW.scoring_cap
    )
    return features.compute_feature_drift(
        _compute_long_window_training_totals(daily_counts), candidates
    )


FEATURE_DRIFT_SQL = f"""{sql.WITH_EVENTS},
sides AS (
    SELECT *, value AS train FROM {_unpivot_features_sql("2014-12-18", 5, 20)}
    UNION ALL BY NAME SELECT *, value AS score FROM {_unpivot_features_sql("2014-12-19", 4, 5)}
    UNION ALL BY NAME SELECT unnest({FEATURE_COLUMNS}) AS feature),
gaps AS (
    SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0)
              - count(score) OVER up_to / nullif(count(score) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(train) AS train_mean, avg(score) AS score_mean, max(abs(gap)) AS max_gap FROM gaps GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the nine features and the label."""
    return features.compute_feature_correlations(
        load_event_summary(spark, data_dir, TRAINING_DAYS, training_examples, LABEL_DAY)
    )


_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation FROM examples"""
    for a, b in combinations([*FEATURE_COLUMNS, "label"], 2)
)
FEATURE_CORRELATIONS_SQL = f"""{sql.WITH_EVENTS},
examples AS MATERIALIZED (SELECT label, {sql.FEATURE_EXPRS} FROM {sql.totals_subquery("2014-12-17")} WHERE type_4 < 20)
{_CORRELATIONS}"""
