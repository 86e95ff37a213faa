"""Queries that aggregate lookback windows into training examples and scoring candidates."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import days_before, example_days
from cartcast.operators import sampling, windows
from cartcast.operators.events import catalog_events
from cartcast.plans import corrections, experiments, prepare
from cartcast.queries import sql
from cartcast.queries.season import (
    EARLIER_LABEL_DAY,
    LABEL_DAY,
    SCORING_DAYS,
    TARGET_DAY,
    TEST_DAY,
    TRAINING_DAYS,
    load_log_and_catalog,
    load_daily_counts,
    load_event_summary,
)
from cartcast.session import materialize, make_scratch_path
from cartcast.settings import LOOKBACK_DAYS
from cartcast.sources.tables import load_table

LOOKBACKS = (3, 4, 5)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nine features per recently active user-item pair, labelled by purchase on 17 December."""
    output_dir = make_scratch_path(spark, "training_table")
    return prepare.write_training_table(
        *load_log_and_catalog(spark, data_dir), LABEL_DAY, output_dir
    )


TRAINING_TABLE_SQL = f"{sql.WITH_EVENTS} SELECT *, {sql.FEATURE_EXPRS} FROM {sql.totals_subquery('2014-12-17')} WHERE type_4 < 20"


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's events by behaviour type over the three days before 19 December."""
    return load_event_summary(
        spark, data_dir, SCORING_DAYS, windows.window_totals, TARGET_DAY
    )


WINDOW_TOTALS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, item_id, {sql.COUNT_EXPRS} FROM events WHERE time_day BETWEEN '2014-12-16' AND '2014-12-18' GROUP BY ALL"""


def candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nine features per candidate pair to score for 19 December."""
    output_dir = make_scratch_path(spark, "candidate_table")
    return prepare.write_candidate_table(
        *load_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir
    )


CANDIDATE_TABLE_SQL = (
    f"SELECT *, {sql.FEATURE_EXPRS} FROM ({WINDOW_TOTALS_SQL}) WHERE type_4 < 5"
)


def multi_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's three-, four- and five-day totals before 19 December, in wide format."""
    days = days_before(TARGET_DAY, max(LOOKBACKS))
    return load_event_summary(
        spark, data_dir, days, windows.multi_window_totals, TARGET_DAY, LOOKBACKS
    )


_TOTALS_BY_LOOKBACK = ", ".join(
    f"count(*) FILTER (behavior_type = {code} AND time_day >= DATE '2014-12-19' - {lookback}) AS d{lookback}_type_{code}"
    for lookback in (3, 4, 5)
    for code in (1, 2, 3, 4)
)
MULTI_WINDOW_TOTALS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, item_id, {_TOTALS_BY_LOOKBACK}
FROM events WHERE time_day BETWEEN '2014-12-14' AND '2014-12-18' GROUP BY ALL"""


def label_day_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases on 17 December for each pair active that day, including zero counts."""
    return load_event_summary(
        spark, data_dir, [LABEL_DAY], windows.label_day_purchases, LABEL_DAY
    )


LABEL_DAY_PURCHASES_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, item_id, count(*) FILTER (behavior_type = 4) AS label_purchases, (label_purchases > 0)::DOUBLE AS label
FROM events WHERE time_day = '2014-12-17' GROUP BY user_id, item_id"""


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the log's window totals for 19 December with that day's purchases from the feed."""
    feed_df, catalog_df = (
        load_table(spark, data_dir, name) for name in ("behavior_feed", "item_catalog")
    )
    purchases_df = windows.label_day_purchases(
        catalog_events(feed_df, catalog_df, [TARGET_DAY]), TARGET_DAY
    )
    return windows.label_pairs(window_totals(spark, data_dir), purchases_df)


LABEL_PAIRS_SQL = f"""
SELECT totals.*, count(event_hour) AS label_purchases, (count(event_hour) > 0)::DOUBLE AS label
FROM ({WINDOW_TOTALS_SQL}) totals
LEFT JOIN (FROM ({sql.select_events("behavior_feed")}) WHERE behavior_type = 4 AND time_day = '2014-12-19')
USING (user_id, item_id) GROUP BY ALL"""


def stacked_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows of two overlapping lookback windows, each labelled for its own label day."""
    label_days = [EARLIER_LABEL_DAY, LABEL_DAY]
    daily_df = load_daily_counts(
        spark, data_dir, example_days(label_days, LOOKBACK_DAYS)
    )
    return windows.build_labelled_daily_rows(materialize(daily_df), label_days)


STACKED_DAY_ROWS_SQL = f"""{sql.WITH_EVENTS},
daily AS (SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS} FROM events GROUP BY ALL),
stacked AS (
    FROM ({sql.days("2014-12-16", "2014-12-17")}) days(label_day)
    JOIN daily ON time_day BETWEEN label_day - 3 AND label_day - 1)
SELECT stacked.*, coalesce(purchases, 0) AS label_purchases, (label_purchases > 0)::DOUBLE AS label
FROM stacked LEFT JOIN (SELECT time_day AS label_day, user_id, item_id, type_4 AS purchases FROM daily)
USING (label_day, user_id, item_id)"""


def count_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative rows in `stacked_day_rows` per label day."""
    return sampling.count_classes(stacked_day_rows(spark, data_dir), "label_day")


COUNT_POSITIVES_SQL = f"""
SELECT label_day, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
FROM ({STACKED_DAY_ROWS_SQL}) GROUP BY ALL"""


def long_window_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five-day training table and the four-day scoring table from stored daily counts."""
    output_dir = make_scratch_path(spark, "long_window_tables")
    datasets_df = prepare.write_experiment_tables(
        *load_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir
    )
    return datasets_df.drop("label_day", "label_purchases")


LONG_WINDOW_TABLES_SQL = f"""{sql.WITH_EVENTS}
SELECT * EXCLUDE (label_purchases), {sql.FEATURE_EXPRS} FROM (
    SELECT 'train' AS dataset, * FROM {sql.totals_subquery("2014-12-18", 5)} WHERE type_4 < 20
    UNION ALL SELECT 'predict', * REPLACE (NULL AS label) FROM {sql.totals_subquery("2014-12-19", 4)} WHERE type_4 < 5)"""


def prepare_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both experiments' datasets with every repeated action counted, built by way of a daily-counts CSV."""
    output_dir = make_scratch_path(spark, "with_repeats")
    return prepare.prepare_datasets(
        *load_log_and_catalog(spark, data_dir), TARGET_DAY, output_dir, dedupe=False
    )


PREPARE_WITH_REPEATS_SQL = f"""
WITH events AS MATERIALIZED (
    SELECT *, ({sql.EVENT_HOUR})::DATE AS time_day FROM behavior_log WHERE {sql.IS_VALID} AND {sql.IS_IN_CATALOG})
SELECT 'train' AS dataset, * FROM {sql.totals_subquery("2014-12-17")}
UNION ALL SELECT 'test', * FROM {sql.totals_subquery("2014-12-18")}
UNION ALL SELECT 'long', * FROM {sql.totals_subquery("2014-12-18", 5)}
UNION ALL SELECT 'predict', * REPLACE (NULL AS label_purchases, NULL AS label) FROM {sql.totals_subquery("2014-12-19")}
UNION ALL SELECT 'long_predict', * REPLACE (NULL AS label_purchases, NULL AS label)
          FROM {sql.totals_subquery("2014-12-19", 4)}"""


def training_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the training table for every day in the log, partitioned by label day."""
    daily_df = materialize(load_daily_counts(spark, data_dir))
    return prepare.backfill_training_table(
        daily_df, make_scratch_path(spark, "training_backfill")
    )


TRAINING_BACKFILL_SQL = f"""{sql.WITH_EVENTS}
SELECT * EXCLUDE (label_purchases), {sql.FEATURE_EXPRS} FROM ({sql.select_examples(sql.DISTINCT_EVENT_DAYS)}) WHERE type_4 < 20"""


def relabel_after_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored examples added, relabelled or recounted due to late-arriving events in the feed."""
    log_df, catalog_df = load_log_and_catalog(spark, data_dir)
    feed_df = load_table(spark, data_dir, "behavior_feed")
    return corrections.relabel_examples(
        log_df,
        feed_df,
        catalog_df,
        [LABEL_DAY, TEST_DAY],
        make_scratch_path(spark, "relabelled"),
    )


RELABEL_AFTER_LATE_EVENTS_SQL = f"""{sql.WITH_EVENTS},
all_events AS MATERIALIZED ({sql.select_events(sql.LOG_AND_FEED)}),
old AS ({sql.select_examples(sql.days("2014-12-17", "2014-12-18"))}),
new AS ({sql.select_examples(sql.days("2014-12-17", "2014-12-18"), source="all_events")})
SELECT new.* EXCLUDE (label_purchases, label), old.label AS old_label, new.label AS new_label,
       CASE WHEN old.label IS NULL THEN 'added' WHEN old.label <> new.label THEN 'relabelled'
            WHEN old.type_1 <> new.type_1 OR old.type_2 <> new.type_2
              OR old.type_3 <> new.type_3 OR old.type_4 <> new.type_4 THEN 'recounted' END AS change_kind
FROM new LEFT JOIN old USING (label_day, user_id, item_id) WHERE change_kind IS NOT NULL"""


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the 17 December examples to 10, 20 and 30 negatives per positive."""
    examples_df = load_event_summary(
        spark, data_dir, TRAINING_DAYS, windows.labelled_totals, LABEL_DAY
    )
    return experiments.write_samples(
        examples_df.drop("label_purchases"), make_scratch_path(spark, "samples")
    )
