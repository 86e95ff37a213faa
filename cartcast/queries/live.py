"""Queries that replay `behavior_feed` through a streaming job and return its final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries import sql
from cartcast.queries.season import TARGET_DAY, load_log_and_catalog
from cartcast.session import make_scratch_path
from cartcast.sources.tables import load_table
from cartcast.streaming import jobs
from cartcast.streaming.runner import StreamJob, replay_deliveries


def _run_feed_replay(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob], *inputs: object
) -> DataFrame:
    output_dir = make_scratch_path(spark, job.__name__)
    deliveries = load_table(spark, data_dir, "behavior_feed")
    return replay_deliveries(
        deliveries, lambda feed: job(feed, *inputs, output_dir), f"{output_dir}/feed"
    )


_IS_TIMELY = (
    "received_at >= event_hour AND received_at < event_hour + INTERVAL 72 HOURS"
)
_WITH_TIMELY_EVENTS = f"""
WITH events AS MATERIALIZED ({sql.select_events("behavior_feed", f"{sql.IS_IN_CATALOG} AND {_IS_TIMELY}")})"""


def stream_restricted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated streaming events on catalogue items, excluding events already in the log."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.extend_restricted_log,
        *load_log_and_catalog(spark, data_dir),
    ).drop("batch_id")


STREAM_RESTRICTED_LOG_SQL = (
    f"{sql.select_events('behavior_feed')} EXCEPT {sql.select_events()}"
)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts per user-item pair from streaming events that arrive less than 72 hours late."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.keep_daily_counts,
        load_table(spark, data_dir, "item_catalog"),
    )


STREAM_DAILY_COUNTS_SQL = f"""{_WITH_TIMELY_EVENTS}
SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS} FROM events GROUP BY ALL"""


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain three-day sliding window features for each candidate pair from streaming events."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.keep_window_features,
        load_table(spark, data_dir, "item_catalog"),
    )


STREAM_WINDOW_FEATURES_SQL = f"""{_WITH_TIMELY_EVENTS}
SELECT *, {sql.FEATURE_EXPRS} FROM (
    SELECT time_day + ahead AS target_day, user_id, item_id, {sql.COUNT_EXPRS}
    FROM events, (VALUES (1), (2), (3)) days(ahead) GROUP BY ALL)
WHERE type_4 < 5"""


def stream_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streaming event by whether the user purchases the item within the following six days."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.keep_event_labels,
        load_table(spark, data_dir, "item_catalog"),
    )


STREAM_EVENT_LABELS_SQL = f"""{_WITH_TIMELY_EVENTS}
SELECT *, (purchase_day IS NOT NULL)::INT AS flag FROM (
    SELECT user_id, item_id, behavior_type, event_hour,
           (SELECT min(time_day) FROM events
            WHERE behavior_type = 4 AND user_id = own.user_id AND item_id = own.item_id
              AND time_day BETWEEN own.time_day + 1 AND own.time_day + 6) AS purchase_day
    FROM events own)"""


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-item pairs with no purchase since their last add-to-cart, the most likely next-day purchases."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.keep_open_carts,
        load_table(spark, data_dir, "item_catalog"),
    )


STREAM_OPEN_CARTS_SQL = f"""
WITH events AS MATERIALIZED ({sql.select_events("behavior_feed")})
SELECT user_id, item_id, count(*) AS open_carts, min(event_hour) AS first_cart_hour, max(event_hour) AS last_cart_hour
FROM events cart
WHERE behavior_type = 3 AND NOT EXISTS (
    FROM events WHERE behavior_type = 4 AND user_id = cart.user_id AND item_id = cart.item_id
                  AND event_hour >= cart.event_hour)
GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, early, on-time and late feed records by arrival hour."""
    return _run_feed_replay(spark, data_dir, jobs.keep_feed_health)


STREAM_FEED_HEALTH_SQL = f"""
SELECT received_hour, count(*) AS deliveries, count(*) FILTER (hours IS NULL) AS malformed,
       count(*) FILTER (hours < 0) AS early, count(*) FILTER (hours BETWEEN 0 AND 71) AS timely,
       count(*) FILTER (hours >= 72) AS late, max(hours) AS max_lag_hours
FROM (SELECT date_trunc('hour', received_at) AS received_hour,
             CASE WHEN {sql.IS_VALID} THEN date_diff('hour', {sql.EVENT_HOUR}, received_hour) END AS hours
      FROM behavior_feed)
GROUP BY ALL"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair in the stream with a saved model trained offline on the log."""
    return _run_feed_replay(
        spark,
        data_dir,
        jobs.keep_scores,
        *load_log_and_catalog(spark, data_dir),
        TARGET_DAY,
    )
