"""Shared fragments of the DuckDB reference SQL that defines each query's expected output.

The SQL favours readability, using DISTINCT and joins where the Spark jobs use bitmasks and slices, so
that the tests compare two independent implementations.
"""

COUNT_COLUMNS = "type_1, type_2, type_3, type_4"
FEATURE_COLUMNS = "t1, t2, t3, t4, t5, t6, t7, t8, t9"

COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (behavior_type = {code}) AS type_{code}" for code in (1, 2, 3, 4)
)

INTENT_SCORE = "(type_1 + 2 * type_2 + 3 * type_3 - type_4)"
FEATURE_EXPRS = f"""
    type_1::DOUBLE AS t1, (2 * type_2)::DOUBLE AS t2, (2 * type_3)::DOUBLE AS t3, type_4::DOUBLE AS t4,
    {INTENT_SCORE}::DOUBLE AS t5,
    (type_1 + 1) / (type_1 + type_2 + type_3 + type_4 + 1) AS t6,
    (type_2 + 1) / (type_1 + type_2 + type_3 + type_4 + 1) AS t7,
    (type_3 + 1) / (type_1 + type_2 + type_3 + type_4 + 1) AS t8,
    (type_4 + 1) / (type_1 + type_2 + type_3 + type_4 + 1) AS t9"""

EVENT_HOUR = """
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])')
          AND NOT starts_with(event_time, '0000')
         THEN try_strptime(event_time, '%Y-%m-%d %H') END"""
IS_VALID = f"""
    coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type BETWEEN 1 AND 4
             AND {EVENT_HOUR} IS NOT NULL, false)"""
IS_IN_CATALOG = "item_id IN (SELECT item_id FROM item_catalog)"

DISTINCT_EVENT_DAYS = "SELECT DISTINCT time_day FROM events"
LOG_AND_FEED = "(FROM behavior_log UNION ALL BY NAME FROM behavior_feed)"


def select_events(source: str = "behavior_log", condition: str = IS_IN_CATALOG) -> str:
    """Build a query for the valid, deduplicated events in `source` that match `condition`."""
    return f"""
    SELECT DISTINCT user_id, item_id, behavior_type, {EVENT_HOUR} AS event_hour, event_hour::DATE AS time_day
    FROM {source} WHERE {IS_VALID} AND {condition}"""


WITH_EVENTS = f"WITH events AS MATERIALIZED ({select_events()})"


def days(*dates: str) -> str:
    """Build a VALUES clause with one row per date."""
    return "VALUES " + ", ".join(f"(DATE '{day}')" for day in dates)


def select_examples(
    label_days_sql: str, lookback: int = 3, source: str = "events"
) -> str:
    """Build a query for the labelled window totals of `source`, for each day in `label_days_sql`."""
    return f"""
    SELECT totals.*, coalesce(purchases, 0) AS label_purchases, (purchases IS NOT NULL)::DOUBLE AS label
    FROM (SELECT label_day, user_id, item_id, {COUNT_EXPRS}
          FROM {source} JOIN ({label_days_sql}) days(label_day) ON time_day BETWEEN label_day - {lookback} AND label_day - 1
          GROUP BY ALL) totals
    LEFT JOIN (SELECT time_day AS label_day, user_id, item_id, count(*) AS purchases
               FROM {source} WHERE behavior_type = 4 GROUP BY ALL) USING (label_day, user_id, item_id)"""


def totals_subquery(label_day: str, lookback: int = 3) -> str:
    """Wrap `select_examples` for a single day in a subquery that drops the `label_day` column."""
    return f"(SELECT * EXCLUDE (label_day) FROM ({select_examples(days(label_day), lookback)}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def purchase_metrics(hits: str, predicted: str, actual: str) -> str:
    """Build the buy_precision, buy_recall and buy_f1 column expressions."""
    return f"""
    {safe_divide(hits, predicted)} AS buy_precision, {safe_divide(hits, actual)} AS buy_recall,
    {safe_divide(f"2 * {hits}", f"{predicted} + {actual}")} AS buy_f1"""


def parse_count(column: str) -> str:
    """Build an expression that parses a string column as a count, returning null for invalid values."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[0-9]{{1,9}}(\.0)? *') THEN trim({column})::DOUBLE::BIGINT END"


def parse_count_columns(purchase_column: str) -> str:
    """Build expressions that parse type_1..type_4 of a prepared table, reading type_4 from `purchase_column`."""
    columns = ("type_1", "type_2", "type_3", purchase_column)
    return ", ".join(
        f"{parse_count(column)} AS type_{code}"
        for code, column in enumerate(columns, 1)
    )


HAS_IDS_AND_COUNTS = "user_id IS NOT NULL AND item_id IS NOT NULL AND type_1 + type_2 + type_3 + type_4 IS NOT NULL"
PARSED_SAMPLES = f"""(
    SELECT row_id, sample_name, user_id, item_id, {parse_count_columns("type_4_x")}, {parse_count("labels")} AS label
    FROM sampled_examples)"""
POOLED_EXAMPLES = f"""(
    SELECT * REPLACE (label::DOUBLE AS label), {FEATURE_EXPRS} FROM {PARSED_SAMPLES}
    WHERE sample_name IN ('train', 'test') AND {HAS_IDS_AND_COUNTS} AND type_4 < 20 AND label IN (0, 1))"""
