"""Operators for deliveries: actions from the live feed with a `received_at` ingestion timestamp."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.times import hours_since_epoch, start_of_hour
from cartcast.operators.events import rejection_reason
from cartcast.operators.frames import with_columns_evaluated_once

LATE_THRESHOLD_HOURS = 72


def with_arrival_status(
    deliveries: DataFrame, late_after_hours: int = LATE_THRESHOLD_HOURS
) -> DataFrame:
    """Add the ingestion lag `lag_hours` and an `arrival` status: "malformed", "early", "timely" or "late"."""
    lag = F.col("lag_hours")
    arrival_status = (
        F.when(lag.isNull(), "malformed")
        .when(lag < 0, "early")
        .when(lag < late_after_hours, "timely")
        .otherwise("late")
    )
    hours = hours_since_epoch(F.col("received_at")) - hours_since_epoch(
        F.col("event_time").try_cast("timestamp_ntz")
    )
    with_lag = with_columns_evaluated_once(
        deliveries, {"lag_hours": F.when(rejection_reason().isNull(), hours)}
    )
    return with_lag.withColumn("arrival", arrival_status)


def hourly_delivery_metrics(
    deliveries: DataFrame, late_after_hours: int = LATE_THRESHOLD_HOURS
) -> DataFrame:
    """Compute delivery counts by arrival status and the maximum lag for each ingestion hour."""
    counts = [
        F.count_if(F.col("arrival") == status).alias(status)
        for status in ("malformed", "early", "timely", "late")
    ]
    return (
        with_arrival_status(deliveries, late_after_hours)
        .groupBy(start_of_hour(F.col("received_at")).alias("received_hour"))
        .agg(
            F.count("*").alias("deliveries"),
            *counts,
            F.max("lag_hours").alias("max_lag_hours")
        )
    )


def split_by_receipt_date(deliveries: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split all deliveries into at most `max_batches` consecutive ingestion date ranges with similar row counts."""
    received_date = F.col("received_at").cast("date")
    day_counts = sorted(deliveries.groupBy(received_date).count().collect())
    total = sum(count for _, count in day_counts)
    running_total = 0
    days_by_batch = defaultdict(list)
    for day, count in day_counts:
        days_by_batch[(running_total + count // 2) * max_batches // total].append(day)
        running_total += count
    return [
        deliveries.filter(received_date.between(days[0], days[-1]))
        for days in days_by_batch.values()
    ]
