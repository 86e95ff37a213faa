"""Queries that clean, filter and label individual events in the behaviour log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import shift_date
from cartcast.operators import catalog, conversions, events
from cartcast.plans import ingest, prepare
from cartcast.queries import sql
from cartcast.queries.season import EVENT_LABEL_DAY, load_log_and_catalog
from cartcast.session import make_scratch_path
from cartcast.sources.tables import load_table

FIRST_FLAGGED_DAY = shift_date(EVENT_LABEL_DAY, -conversions.EVENT_LOOKBACK)


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid log rows with their first failure reason. Valid rows are written separately."""
    log = load_table(spark, data_dir, "behavior_log")
    return ingest.screen_log(log, make_scratch_path(spark, "screened_log")).quarantined


QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT user_id, item_id, behavior_type, event_time,
       CASE WHEN user_id IS NULL THEN 'missing_user' WHEN item_id IS NULL THEN 'missing_item'
            WHEN behavior_type IS NULL THEN 'missing_code'
            WHEN behavior_type NOT BETWEEN 1 AND 4 THEN 'unknown_code'
            WHEN event_time IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM behavior_log WHERE NOT {sql.IS_VALID}"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the behaviour log without filtering to catalogue items."""
    return events.dedupe_events(load_table(spark, data_dir, "behavior_log"))


DEDUPE_EVENTS_SQL = (
    "SELECT DISTINCT user_id, item_id, behavior_type, event_time FROM behavior_log"
)


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, non-null item IDs in the catalogue."""
    return catalog.dedupe_catalog(load_table(spark, data_dir, "item_catalog"))


DEDUPE_CATALOG_SQL = (
    "SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL"
)


def restrict_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to events on catalogue items, keeping duplicates."""
    return events.restrict_to_catalog(*load_log_and_catalog(spark, data_dir))


RESTRICT_TO_CATALOG_SQL = f"SELECT user_id, item_id, behavior_type, event_time FROM behavior_log WHERE {sql.IS_IN_CATALOG}"


def restricted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct, unvalidated events on catalogue items for downstream jobs and return them."""
    return ingest.store_restricted_log(
        *load_log_and_catalog(spark, data_dir),
        make_scratch_path(spark, "restricted_log"),
    )


RESTRICTED_LOG_SQL = f"{DEDUPE_EVENTS_SQL} WHERE {sql.IS_IN_CATALOG}"


def one_hot_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events on catalogue items with their date and one-hot encoded behaviour type."""
    return events.one_hot_behavior(restrict_to_catalog(spark, data_dir))


ONE_HOT_BEHAVIOR_SQL = f"""
SELECT user_id, item_id, event_time, ({sql.EVENT_HOUR})::DATE AS time_day,
       coalesce(behavior_type = 1, false)::BIGINT AS type_1, coalesce(behavior_type = 2, false)::BIGINT AS type_2,
       coalesce(behavior_type = 3, false)::BIGINT AS type_3, coalesce(behavior_type = 4, false)::BIGINT AS type_4
FROM behavior_log WHERE {sql.IS_IN_CATALOG}"""


def events_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct events on catalogue items in the six days before 28 November."""
    log, catalog_df = load_log_and_catalog(spark, data_dir)
    return events.restricted_log(
        conversions.events_between(
            log, FIRST_FLAGGED_DAY, shift_date(EVENT_LABEL_DAY, -1)
        ),
        catalog_df,
    )


EVENTS_BETWEEN_SQL = f"{RESTRICTED_LOG_SQL} AND left(event_time, 10) BETWEEN '2014-11-22' AND '2014-11-27'"


def purchases_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct purchases of catalogue items on 28 November."""
    log, catalog_df = load_log_and_catalog(spark, data_dir)
    return events.restricted_log(
        conversions.purchases_on(log, EVENT_LABEL_DAY), catalog_df
    )


PURCHASES_ON_SQL = f"{RESTRICTED_LOG_SQL} AND left(event_time, 10) = '2014-11-28' AND behavior_type = 4"


def _load_flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    log, catalog_df = load_log_and_catalog(spark, data_dir)
    week_events = events.restricted_log(
        conversions.events_between(log, FIRST_FLAGGED_DAY, EVENT_LABEL_DAY), catalog_df
    )
    return conversions.flag_events(week_events, EVENT_LABEL_DAY)


def converted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pair of each event in the six-day lookback, once per matching label-day purchase."""
    return conversions.converted_events(_load_flagged_events(spark, data_dir))


CONVERTED_EVENTS_SQL = f"""
SELECT user_id, item_id FROM ({EVENTS_BETWEEN_SQL}) JOIN ({PURCHASES_ON_SQL}) USING (user_id, item_id)"""


def unconverted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pair of each event in the six-day lookback with no matching label-day purchase."""
    return conversions.unconverted_events(_load_flagged_events(spark, data_dir))


UNCONVERTED_EVENTS_SQL = f"""
SELECT user_id, item_id FROM ({EVENTS_BETWEEN_SQL}) ANTI JOIN ({PURCHASES_ON_SQL}) USING (user_id, item_id)"""


def event_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label six days of events using the next day's purchases and save them as `cartcast_event_labels`."""
    output_dir = make_scratch_path(spark, "event_labels")
    log, catalog_df = load_log_and_catalog(spark, data_dir)
    return prepare.save_event_labels(
        log, catalog_df, EVENT_LABEL_DAY, "cartcast_event_labels", output_dir
    )


EVENT_LABEL_TABLE_SQL = f"""
SELECT *, 1 AS flag FROM ({CONVERTED_EVENTS_SQL}) UNION ALL SELECT *, 0 FROM ({UNCONVERTED_EVENTS_SQL})"""
