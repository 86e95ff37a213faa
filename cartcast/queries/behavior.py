"""Queries that analyse user and item behaviour and backtest rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.events import valid_events
from cartcast.queries import sql
from cartcast.queries.season import (
    SCORING_DAYS,
    TARGET_DAY,
    load_log_and_catalog,
    load_daily_counts,
    load_catalog_events,
    load_event_summary,
)
from cartcast.reports import backtests, behavior
from cartcast.sources.tables import load_table

_SCORING_WINDOW = "(FROM events WHERE time_day BETWEEN '2014-12-16' AND '2014-12-18')"


def user_item_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-item pair in the scoring window with user-level and item-level aggregates."""
    return behavior.build_user_item_context(
        load_catalog_events(spark, data_dir, SCORING_DAYS), TARGET_DAY
    )


USER_ITEM_CONTEXT_SQL = f"""{sql.WITH_EVENTS}
SELECT *, pair_events / user_events AS attention_share
FROM (SELECT user_id, item_id, count(*) AS pair_events FROM {_SCORING_WINDOW} GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS user_events, count(DISTINCT item_id) AS user_items,
             count(*) FILTER (behavior_type = 4) AS user_purchases
      FROM {_SCORING_WINDOW} GROUP BY ALL) USING (user_id)
JOIN (SELECT item_id, count(*) AS item_events, count(DISTINCT user_id) AS item_users,
             count(DISTINCT user_id) FILTER (behavior_type = 4) AS item_buyers
      FROM {_SCORING_WINDOW} GROUP BY ALL) USING (item_id)"""


def top_candidates_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three candidate items for 19 December, ranked by intent score."""
    return behavior.get_top_candidates_per_user(
        load_catalog_events(spark, data_dir, SCORING_DAYS), TARGET_DAY
    )


TOP_CANDIDATES_PER_USER_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY {sql.INTENT_SCORE} DESC, last_event_hour DESC, item_id)::INT
           AS place,
       item_id, {sql.INTENT_SCORE} AS intent_score, last_event_hour
FROM (SELECT user_id, item_id, {sql.COUNT_EXPRS}, max(event_hour) AS last_event_hour FROM {_SCORING_WINDOW} GROUP BY ALL)
WHERE type_4 < 5 QUALIFY place <= 3"""


def purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, compute the hours since the user last viewed, favourited and carted the item."""
    return load_event_summary(spark, data_dir, None, behavior.purchase_lag)


PURCHASE_LAG_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, item_id, purchase_hour, min(hours) FILTER (behavior_type = 1) AS hours_since_view,
       min(hours) FILTER (behavior_type = 2) AS hours_since_favorite,
       min(hours) FILTER (behavior_type = 3) AS hours_since_cart
FROM (SELECT *, date_diff('hour', event_hour, purchase_hour) AS hours
      FROM (SELECT user_id, item_id, event_hour AS purchase_hour FROM events WHERE behavior_type = 4)
      JOIN events USING (user_id, item_id) WHERE event_hour <= purchase_hour)
GROUP BY ALL"""


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each conversion funnel stage (view, add to cart, purchase) per catalogue item."""
    log, catalog = load_log_and_catalog(spark, data_dir)
    return behavior.compute_item_funnel(valid_events(log), catalog)


ITEM_FUNNEL_SQL = f"""{sql.WITH_EVENTS},
views AS (SELECT user_id, item_id, min(event_hour) AS viewed FROM events WHERE behavior_type = 1 GROUP BY ALL),
carts AS (
    SELECT user_id, item_id, min(event_hour) AS carted FROM events JOIN views USING (user_id, item_id)
    WHERE behavior_type = 3 AND event_hour >= viewed GROUP BY ALL)
SELECT item_id, count(DISTINCT views.user_id) AS viewers, count(DISTINCT carts.user_id) AS carters,
       count(DISTINCT events.user_id) FILTER (behavior_type = 4 AND event_hour >= carted) AS funnel_buyers,
       count(DISTINCT events.user_id) FILTER (behavior_type = 4) AS all_buyers
FROM (SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL) LEFT JOIN events USING (item_id)
LEFT JOIN views USING (user_id, item_id) LEFT JOIN carts USING (user_id, item_id) GROUP BY item_id"""


def heavy_non_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-activity users with no purchases, such as crawlers, who inflate the number of negative candidates."""
    return behavior.find_heavy_non_buyers(
        valid_events(load_table(spark, data_dir, "behavior_log"))
    )


HEAVY_NON_BUYERS_SQL = f"""
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, event_hour) AS in_hour FROM ({sql.select_events(condition="true")})),
users AS (
    SELECT user_id, count(*) AS event_count, count(DISTINCT item_id) AS item_count,
           count(DISTINCT event_hour) AS active_hours, max(in_hour) AS peak_hour_events,
           bool_or(behavior_type = 4) AS buys
    FROM events GROUP BY ALL)
SELECT * EXCLUDE (buys) FROM users WHERE NOT buys AND event_count > (SELECT median(event_count) FROM users)"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates, positives and purchased pairs outside the candidate set, by day and lookback."""
    return backtests.compute_lookback_coverage(
        load_daily_counts(spark, data_dir, sharded=True)
    )


LOOKBACK_COVERAGE_SQL = f"""{sql.WITH_EVENTS},
pairs AS (
    SELECT label_day, lookback, user_id, item_id, bool_or(time_day < label_day) AS is_candidate,
           bool_or(time_day = label_day AND behavior_type = 4) AS is_bought
    FROM (FROM ({sql.DISTINCT_EVENT_DAYS}) days(label_day), (VALUES (3), (4), (5), (6)) lookbacks(lookback))
    JOIN events ON time_day BETWEEN label_day - lookback AND label_day GROUP BY ALL)
SELECT label_day, lookback, count(*) FILTER (is_candidate) AS candidates, count(*) FILTER (is_bought) AS bought,
       count(*) FILTER (is_bought AND is_candidate) AS positives,
       count(*) FILTER (is_bought AND NOT is_candidate) AS cold_pairs, positives / nullif(bought, 0) AS recall_ceiling
FROM pairs GROUP BY label_day, lookback"""


def repeat_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and positives dropped per day by each of the two repeat-buyer caps."""
    return backtests.compute_repeat_cap_impact(
        load_daily_counts(spark, data_dir, sharded=True)
    )


REPEAT_CAP_IMPACT_SQL = f"""{sql.WITH_EVENTS}
SELECT label_day, purchase_cap, count(label) AS candidates, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (type_4 >= purchase_cap) AS dropped_candidates,
       count(*) FILTER (type_4 >= purchase_cap AND label = 1) AS dropped_positives
FROM (FROM ({sql.DISTINCT_EVENT_DAYS}) days(label_day), (VALUES (5), (20)) caps(purchase_cap))
LEFT JOIN ({sql.select_examples(sql.DISTINCT_EVENT_DAYS)}) USING (label_day) GROUP BY label_day, purchase_cap"""


def intent_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate purchase predictions at every intent score threshold, as a baseline for the models."""
    return backtests.sweep_intent_thresholds(
        load_daily_counts(spark, data_dir, sharded=True)
    )


INTENT_THRESHOLD_SWEEP_SQL = f"""{sql.WITH_EVENTS},
sweep AS (
    SELECT DISTINCT {sql.INTENT_SCORE} AS intent_score, count(*) OVER (ORDER BY {sql.INTENT_SCORE} DESC) AS predicted,
           sum(label) OVER (ORDER BY {sql.INTENT_SCORE} DESC)::BIGINT AS hits, sum(label) OVER () AS positives
    FROM ({sql.select_examples(sql.DISTINCT_EVENT_DAYS)}) WHERE type_4 < 5)
SELECT intent_score, predicted, hits, {sql.purchase_metrics("hits", "predicted", "positives")} FROM sweep"""


def cart_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily backtest of the rule that predicts a purchase for items left in the cart the previous day."""
    return backtests.backtest_cart_rule(load_catalog_events(spark, data_dir))


CART_RULE_BACKTEST_SQL = f"""{sql.WITH_EVENTS},
purchases AS (SELECT DISTINCT time_day AS target_day, user_id, item_id FROM events WHERE behavior_type = 4),
picks AS (
    SELECT DISTINCT time_day + 1 AS target_day, user_id, item_id FROM events cart
    WHERE behavior_type = 3 AND NOT EXISTS (
        FROM events WHERE behavior_type = 4 AND user_id = cart.user_id AND item_id = cart.item_id
                      AND time_day = cart.time_day AND event_hour >= cart.event_hour))
SELECT *, {sql.purchase_metrics("hits", "predicted", "bought")} FROM (
    SELECT target_day, count(picks.user_id) AS predicted, count(purchases.user_id) AS bought,
           count(*) FILTER (picks.user_id = purchases.user_id) AS hits
    FROM picks FULL JOIN purchases USING (target_day, user_id, item_id)
    RIGHT JOIN ({sql.DISTINCT_EVENT_DAYS}) days(target_day) USING (target_day) GROUP BY ALL)"""
