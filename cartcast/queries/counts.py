"""Queries that aggregate events by hour and day, and apply updates to the stored counts and catalogue."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import counts
from cartcast.plans import corrections
from cartcast.plans.daily_store import DailyCountsStore
from cartcast.queries import sql
from cartcast.queries.season import (
    load_log_and_catalog,
    load_daily_counts,
    load_event_summary,
)
from cartcast.session import make_scratch_path
from cartcast.sources.tables import load_table


def _build_daily_store(spark: SparkSession, data_dir: str) -> DailyCountsStore:
    store = DailyCountsStore(spark, make_scratch_path(spark, "daily_store"))
    store.rebuild(*load_log_and_catalog(spark, data_dir))
    return store


def timestamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events of each behaviour type per user-item pair and hour."""
    return load_event_summary(spark, data_dir, None, counts.timestamp_counts)


TIMESTAMP_COUNTS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, item_id, event_hour, time_day, {sql.COUNT_EXPRS} FROM events GROUP BY ALL"""


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each behaviour type per user-item pair and day, directly from the log."""
    return load_daily_counts(spark, data_dir)


DAILY_COUNTS_SQL = f"{sql.WITH_EVENTS} SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS} FROM events GROUP BY ALL"


def daily_counts_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily counts partitioned by day for reuse across experiments, then read them back."""
    return _build_daily_store(spark, data_dir).counts()


DAILY_COUNTS_STORE_SQL = DAILY_COUNTS_SQL


def merge_feed_into_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored daily counts and return each row with its merge status."""
    store = _build_daily_store(spark, data_dir)
    store.merge_feed(
        load_table(spark, data_dir, "behavior_feed"),
        load_table(spark, data_dir, "item_catalog"),
    )
    return store.counts_with_merge_status()


MERGE_FEED_INTO_DAILY_COUNTS_SQL = f"""
WITH old AS ({DAILY_COUNTS_SQL}),
new AS (SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS} FROM ({sql.select_events(sql.LOG_AND_FEED)}) GROUP BY ALL)
SELECT new.*, CASE WHEN old.type_1 IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END
              AS merge_status
FROM new LEFT JOIN old USING (time_day, user_id, item_id)"""


def merge_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's listing status before and after the merge, with the ID of its latest valid update."""
    catalog, updates = (
        load_table(spark, data_dir, name)
        for name in ("item_catalog", "catalog_updates")
    )
    return corrections.merge_catalog_updates(
        catalog, updates, make_scratch_path(spark, "catalog")
    ).accepted


MERGE_CATALOG_UPDATES_SQL = """
WITH deciding AS (
    SELECT item_id, update_id, lower(trim(change_type, ' ')) AS change FROM catalog_updates
    WHERE item_id IS NOT NULL AND change IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, update_id DESC) = 1),
listed AS (SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL)
SELECT item_id, listed.item_id IS NOT NULL AS was_listed, coalesce(change = 'add', true) AS is_listed,
       update_id AS last_update_id
FROM listed FULL JOIN deciding USING (item_id)"""


def restate_counts_for_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored daily counts after catalogue updates and return the inserted and deleted rows."""
    updates = load_table(spark, data_dir, "catalog_updates")
    return _build_daily_store(spark, data_dir).restate(
        *load_log_and_catalog(spark, data_dir), updates
    )


RESTATE_COUNTS_FOR_CATALOG_SQL = f"""
SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS}, if(is_listed, 'insert', 'delete') AS change_kind
FROM ({sql.select_events(condition="true")}) JOIN ({MERGE_CATALOG_UPDATES_SQL}) USING (item_id)
WHERE is_listed <> was_listed GROUP BY ALL"""
