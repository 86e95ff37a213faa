"""Checksums of a job's inputs, stored with its outputs so that a rerun can tell which are still up to date.

A checksum takes a single scan, does not shuffle the input rows and is independent of row order.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import example_days
from cartcast.functions.times import event_day, is_hour_in_days
from cartcast.operators.catalog import dedupe_catalog
from cartcast.schema import ACTION_COLUMNS


def _checksum_expr(columns: Sequence[str]) -> Column:
    return F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20)"))
    )


def compute_table_checksum(df: DataFrame) -> str:
    return df.agg(_checksum_expr(df.columns)).first()[0]


def compute_daily_checksums(df: DataFrame, day: Column) -> dict[date, str]:
    """Compute a checksum for each day that has rows."""
    return dict(df.groupBy(day).agg(_checksum_expr(df.columns)).dropna().collect())


def catalog_digest(catalog: DataFrame) -> str:
    return f"catalog {compute_table_checksum(dedupe_catalog(catalog))}"


def event_digests(
    log: DataFrame, catalog: DataFrame, days: Sequence[date] | None = None
) -> dict[date, str]:
    """Compute a combined log and catalog checksum for each day in the log, optionally restricted to `days`."""
    actions_df = (
        log.select(ACTION_COLUMNS)
        if days is None
        else log.select(ACTION_COLUMNS).filter(is_hour_in_days("event_time", days))
    )
    catalog_checksum = catalog_digest(catalog)
    log_checksums = compute_daily_checksums(actions_df, event_day(F.col("event_time")))
    return {
        day: f"log {checksum}, {catalog_checksum}"
        for day, checksum in log_checksums.items()
    }


def compute_window_checksums(
    checksums: Mapping[date, str],
    label_days: Sequence[date],
    lookback: int,
    *settings: object,
) -> dict[date, str]:
    """Compute a checksum for each label day, covering that day, its lookback window and any settings."""
    return {
        day: repr([*settings, *map(checksums.get, example_days([day], lookback))])
        for day in label_days
    }
