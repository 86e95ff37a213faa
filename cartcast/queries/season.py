"""Date constants for the 2014 shopping season and input loaders shared by the named queries."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import days_before, example_days, shift_date
from cartcast.operators.counts import count_log_events
from cartcast.operators.events import catalog_events, summarize_events
from cartcast.operators.prepared import prepared_examples, select_samples
from cartcast.settings import LOOKBACK_DAYS
from cartcast.sources.tables import load_table

TARGET_DAY = date(2014, 12, 19)
EARLIER_LABEL_DAY, LABEL_DAY, TEST_DAY = days_before(TARGET_DAY, 3)
FEED_DAYS = [shift_date(TARGET_DAY, offset) for offset in range(7)]
EVENT_LABEL_DAY = date(2014, 11, 28)

TRAINING_DAYS = example_days([LABEL_DAY], LOOKBACK_DAYS)
SCORING_DAYS = days_before(TARGET_DAY, LOOKBACK_DAYS)

POOLED_SAMPLES = ("train", "test")


def load_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "behavior_log"), load_table(
        spark, data_dir, "item_catalog"
    )


def load_catalog_events(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    return catalog_events(*load_log_and_catalog(spark, data_dir), days)


def load_event_summary(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] | None,
    summarize: Callable[..., DataFrame],
    *settings
) -> DataFrame:
    """Load events and apply `summarize(events, *settings)`, which must process each item independently."""
    return summarize_events(
        *load_log_and_catalog(spark, data_dir),
        lambda events: summarize(events, *settings),
        days
    )


def load_daily_counts(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] | None = None,
    sharded: bool = False,
) -> DataFrame:
    return count_log_events(
        *load_log_and_catalog(spark, data_dir), days, sharded=sharded
    )


def load_sample_rows(
    spark: SparkSession, data_dir: str, sample_names: Sequence[str] = POOLED_SAMPLES
) -> DataFrame:
    return select_samples(load_table(spark, data_dir, "sampled_examples"), sample_names)


def load_sample_examples(
    spark: SparkSession, data_dir: str, sample_names: Sequence[str] = POOLED_SAMPLES
) -> DataFrame:
    return prepared_examples(load_sample_rows(spark, data_dir, sample_names))
