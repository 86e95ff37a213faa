"""Data quality audits that profile the inputs and count the rows dropped by each cleaning step."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import days_before
from cartcast.functions.features import event_total
from cartcast.functions.masks import behavior_masks, mask_counts
from cartcast.functions.numbers import readable_count
from cartcast.operators.catalog import dedupe_catalog
from cartcast.operators.events import rejection_reason
from cartcast.operators.frames import union_all
from cartcast.operators.prepared import COLUMN_RENAMES
from cartcast.schema import COUNT_COLUMNS, DAY_PAIR_KEY, EVENT_COLUMNS, PAIR_KEY
from cartcast.session import materialize, estimate_num_partitions
from cartcast.settings import LOOKBACK_DAYS, TRAINING_PURCHASE_CAP


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its total and non-null row counts."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count(f"`{name}`").alias("non_null_rows"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compute_dedupe_impact(events: DataFrame) -> DataFrame:
    """Compute raw, distinct and duplicated event counts and the maximum copies of an event, per day and behaviour."""
    occurrences = F.col("count")
    return (
        events.groupBy(EVENT_COLUMNS)
        .count()
        .groupBy("time_day", "behavior_type")
        .agg(
            F.sum(occurrences).alias("raw_rows"),
            F.count("*").alias("distinct_events"),
            F.count_if(occurrences > 1).alias("repeated_events"),
            F.max(occurrences).alias("max_copies"),
        )
    )


def _aggregate_pair_stats(
    log_df: DataFrame, label_day: date, lookback: int
) -> DataFrame:
    """Count rows, events, active days and purchases per pair. Invalid rows share a null key with no events."""
    parsed_event = F.struct(
        *PAIR_KEY,
        "behavior_type",
        F.col("event_time").try_cast("timestamp_ntz").alias("event_hour"),
    )
    events = log_df.select(
        F.when(rejection_reason().isNull(), parsed_event).alias("event")
    ).select("event.*")
    daily_df = (
        events.withColumn("time_day", F.col("event_hour").cast("date"))
        .groupBy(DAY_PAIR_KEY)
        .agg(F.count("*").alias("rows"), *behavior_masks())
        .withColumns(mask_counts())
        .select(*DAY_PAIR_KEY, "rows", event_total().alias("events"), "type_4")
    )
    day = F.col("time_day")
    purchases = F.col("type_4")
    # Repartition first: a pair's days are spread across tasks, so map-side aggregation would only buffer every row twice.
    repartitioned_df = daily_df.repartition(estimate_num_partitions(log_df), *PAIR_KEY)
    return repartitioned_df.groupBy(PAIR_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("events").alias("events"),
        F.count("*").alias("days"),
        F.sum(F.when(day.isin(days_before(label_day, lookback)), purchases)).alias(
            "window_purchases"
        ),
        F.sum(F.when(day == label_day, purchases)).alias("label_purchases"),
    )


def stage_attrition(
    log_df: DataFrame,
    catalog_df: DataFrame,
    label_day: date,
    lookback: int = LOOKBACK_DAYS,
    cap: int = TRAINING_PURCHASE_CAP,
) -> DataFrame:
    """Count the rows remaining after each stage, from the raw log to the positive examples of `label_day`.

    All stages are aggregated per item in a single pass, so the catalog join processes only one row per item.
    """
    is_under_cap = F.col("window_purchases") < cap
    all_item_aggs = {
        "raw": F.sum("rows"),
        "valid": F.sum(F.when(F.col("events") > 0, F.col("rows"))),
        "distinct": F.sum("events"),
    }
    catalog_item_aggs = {
        "in_catalog": F.sum("events"),
        "daily_rows": F.sum("days"),
        "window_pairs": F.count("window_purchases"),
        "under_cap": F.count_if(is_under_cap),
        "positives": F.count_if(is_under_cap & (F.col("label_purchases") > 0)),
    }
    stage_aggs = all_item_aggs | catalog_item_aggs

    def build_stage_struct(stage_no: int, stage: str) -> Column:
        stage_count = (
            F.when(F.col("is_listed"), F.col(stage))
            if stage in catalog_item_aggs
            else F.col(stage)
        )
        row_count = F.zeroifnull(F.sum(stage_count)).alias("row_count")
        return F.struct(
            F.lit(stage_no).alias("stage_no"), F.lit(stage).alias("stage"), row_count
        )

    return (
        _aggregate_pair_stats(log_df, label_day, lookback)
        .groupBy("item_id")
        .agg(*[agg_expr.alias(stage) for stage, agg_expr in stage_aggs.items()])
        .join(
            dedupe_catalog(catalog_df).withColumn("is_listed", F.lit(True)),
            "item_id",
            "left",
        )
        .agg(
            F.array(
                *[
                    build_stage_struct(stage_no, stage)
                    for stage_no, stage in enumerate(stage_aggs, 1)
                ]
            ).alias("stages")
        )
        .select(F.inline("stages"))
    )


def _count_overlapping_rows(
    examples_df: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return partial sums of `copies` for the rows in `sample_a` whose `keys` also occur in `sample_b`.

    Keys are first grouped by the set of samples they occur in, so only the few distinct sets are exploded.
    """
    sample_set = F.sort_array(F.collect_set("sample_a").over(Window.partitionBy(*keys)))
    return (
        examples_df.groupBy(*keys, "sample_a")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("samples", sample_set)
        .groupBy("sample_a", "samples")
        .agg(F.sum("copies").alias(output_column))
        .select("sample_a", F.explode("samples").alias("sample_b"), output_column)
    )


def compute_sample_overlap(prepared_df: DataFrame) -> DataFrame:
    """Compare samples pairwise, counting the rows of one whose user-item pair or full example occurs in the other."""
    numeric_columns = [*COUNT_COLUMNS, "label"]
    examples_df = materialize(
        prepared_df.withColumnsRenamed({**COLUMN_RENAMES, "sample_name": "sample_a"})
        .select(
            "sample_a",
            *PAIR_KEY,
            *[readable_count(F.col(name)).alias(name) for name in numeric_columns],
        )
        .dropna()
        .groupBy("sample_a", *PAIR_KEY, *numeric_columns)
        .agg(F.count("*").alias("copies"))
    )
    keys_by_metric = {
        "rows_a": [],
        "same_pair_rows": PAIR_KEY,
        "identical_rows": [*PAIR_KEY, *numeric_columns],
    }
    overlap_df = union_all(
        *[
            _count_overlapping_rows(examples_df, keys, metric)
            for metric, keys in keys_by_metric.items()
        ]
    )
    return (
        overlap_df.filter(F.col("sample_a") != F.col("sample_b"))
        .groupBy("sample_a", "sample_b")
        .agg(*[F.zeroifnull(F.sum(metric)).alias(metric) for metric in keys_by_metric])
    )
