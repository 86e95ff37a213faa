"""Conversion of logged actions to events: validation, deduplication and catalogue filtering.

An action is a raw row (user_id, item_id, behavior_type, event_time) in which any field may be null or
malformed. An event is a valid action with its time parsed into `event_hour` and `time_day`.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.times import event_day, is_hour_in_days, is_valid_hour_string
from cartcast.operators.joins import Dimension
from cartcast.operators.layout import PairLayout
from cartcast.schema import (
    ACTION_COLUMNS,
    CODES,
    COUNT_COLUMNS,
    EVENT_COLUMNS,
    PAIR_KEY,
)


def _key_checks() -> dict[str, Column]:
    return {
        "missing_user": F.col("user_id").isNotNull(),
        "missing_item": F.col("item_id").isNotNull(),
        "missing_code": F.col("behavior_type").isNotNull(),
        "unknown_code": F.col("behavior_type").isin(*CODES),
    }


def rejection_reason() -> Column:
    """Return the name of the first validation check that an action fails, or null if it is valid."""
    event_time = F.col("event_time")
    checks = {
        **_key_checks(),
        "missing_time": event_time.isNotNull(),
        "bad_time": is_valid_hour_string(event_time),
    }
    return F.coalesce(
        *[F.when(~is_valid, reason) for reason, is_valid in checks.items()]
    )


def dedupe_events(log: DataFrame) -> DataFrame:
    """Select and deduplicate the action columns. Nulls are treated as equal."""
    return log.select(ACTION_COLUMNS).distinct()


def listed_items(catalog: DataFrame) -> Dimension:
    """Build a `Dimension` of catalogue item ids, sized to choose a join strategy."""
    return Dimension.of_keys(catalog, ["item_id"])


def restrict_to_catalog(
    df: DataFrame,
    catalog: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    layout: PairLayout | None = None,
) -> DataFrame:
    """Semi-join `df` to the catalogue, optionally applying `aggregate`. Duplicate listings cause no fan-out.

    `aggregate` must process each item independently. A small catalogue is broadcast and joined first. A large one
    is joined after aggregation, so the input rows are never shuffled for the join. The aggregated rows also avoid
    a shuffle if `aggregate` leaves them partitioned and sharded by `layout`.
    """
    catalog_dim = listed_items(catalog)
    if catalog_dim.is_small:
        return aggregate(catalog_dim.join(df, "left_semi").select(df.columns))
    aggregated = aggregate(catalog_dim.prefilter(df))
    joined = (
        layout.restrict(aggregated, catalog_dim)
        if layout
        else catalog_dim.join(aggregated, "left_semi", skewed_like=df)
    )
    return joined.select(aggregated.columns)


def restricted_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct actions on catalogue items, without further validation."""
    return restrict_to_catalog(log.select(ACTION_COLUMNS), catalog, dedupe_events)


def _parse_timed_actions(actions: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    parsed_cols = {
        "event_hour": event_time.try_cast("timestamp_ntz"),
        "time_day": event_time.try_cast("date"),
    }
    return (
        actions.filter(reduce(and_, _key_checks().values()))
        .withColumns(parsed_cols)
        .drop("event_time")
    )


def valid_events(actions: DataFrame) -> DataFrame:
    """Parse valid actions into events, keeping duplicates and extra columns."""
    return _parse_timed_actions(
        actions.filter(is_valid_hour_string(F.col("event_time")))
    )


def summarize_events(
    log: DataFrame,
    catalog: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    days: Sequence[date] | None = None,
    layout: PairLayout | None = None,
) -> DataFrame:
    """Apply `aggregate` to events on catalogue items, optionally filtered to `days`. See `restrict_to_catalog`."""
    actions = log.select(ACTION_COLUMNS)
    if days is None:
        return restrict_to_catalog(valid_events(actions), catalog, aggregate, layout)
    events = _parse_timed_actions(actions.filter(is_hour_in_days("event_time", days)))
    return restrict_to_catalog(events, catalog, aggregate, layout)


def catalog_events(
    log: DataFrame, catalog: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the events on catalogue items, optionally filtered to `days`.

    Duplicates are kept to save a shuffle, since the counting operators ignore them.
    """
    return summarize_events(
        log, catalog, lambda events: events.select(EVENT_COLUMNS), days
    )


def behavior_indicators() -> dict[str, Column]:
    """Return type_1..type_4 as 0/1 indicator columns. A null or unknown code gives all zeros."""
    return {
        name: F.col("behavior_type").eqNullSafe(code).cast("bigint")
        for code, name in zip(CODES, COUNT_COLUMNS)
    }


def one_hot_behavior(actions: DataFrame) -> DataFrame:
    """One-hot encode each action's behaviour and add its day. Invalid actions are kept."""
    day = event_day(F.col("event_time")).alias("time_day")
    indicators = [
        indicator.alias(name) for name, indicator in behavior_indicators().items()
    ]
    return actions.select(*PAIR_KEY, "event_time", day, *indicators)
