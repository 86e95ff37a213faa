"""Ingestion jobs that load landed files into typed tables and quarantine invalid rows with a reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.events import rejection_reason, restricted_log, valid_events
from cartcast.operators.frames import union_all
from cartcast.schema import ACTION_COLUMNS, EVENT_DDL, PAIR_KEY
from cartcast.session import materialize
from cartcast.sources.batch_table import BatchTable
from cartcast.sources.landing import LandedFiles
from cartcast.sources.records import (
    METRIC_LABELS,
    select_invalid_records,
    select_valid_records,
    parse_actions,
    parse_catalog_records,
    parse_run_lines,
)
from cartcast.sources.tables import require_columns, write_table


class ValidationResult(NamedTuple):
    """The rows written by a job, split by whether they passed validation."""

    accepted: DataFrame
    quarantined: DataFrame


def load_behavior_files(
    spark: SparkSession, files: LandedFiles, output_dir: str
) -> ValidationResult:
    """Incrementally load new behavior files into `events` and `event_quarantine`.

    Writing `loaded_files` last commits the batch. If the job is interrupted before that, the next run reuses
    the batch ID and overwrites any partial output.
    """
    events = BatchTable(
        spark, f"{output_dir}/events", f"file_name string, {EVENT_DDL}", ["time_day"]
    )
    quarantine = BatchTable(
        spark,
        f"{output_dir}/event_quarantine",
        "file_name string, line string, reason string",
    )
    manifest = BatchTable(spark, f"{output_dir}/loaded_files", "file_name string")

    for new_files in files.without(manifest.read()) if manifest.batches() else [files]:
        batch_id = manifest.next_batch()
        parsed = materialize(parse_actions(new_files))
        if not parsed.isEmpty():
            events.write(valid_events(select_valid_records(parsed)), batch_id)
            quarantine.write(select_invalid_records(parsed), batch_id)
            manifest.write(parsed.select("file_name").distinct(), batch_id)
    batches = manifest.batches()
    return ValidationResult(
        *[
            table.read_batches(batches).drop("batch_id")
            for table in (events, quarantine)
        ]
    )


def load_catalog_files(files: LandedFiles, output_dir: str) -> ValidationResult:
    """Overwrite `catalog` with one row per item in the files, and `catalog_quarantine` with their invalid lines."""
    parsed = materialize(parse_catalog_records(files))
    items = (
        select_valid_records(parsed)
        .groupBy("item_id")
        .agg(F.count("*").alias("listings"))
    )
    return ValidationResult(
        write_table(items, f"{output_dir}/catalog"),
        write_table(select_invalid_records(parsed), f"{output_dir}/catalog_quarantine"),
    )


def import_saved_runs(files: LandedFiles, output_dir: str) -> DataFrame:
    """Parse legacy result files into `run_pairs` and `run_metrics`, and return the latter (one row per file).

    If a metric appears more than once in a file, its last value is used.
    """
    lines = materialize(parse_run_lines(files))
    pairs = write_table(
        lines.select("file_name", *PAIR_KEY).dropna().distinct(),
        f"{output_dir}/run_pairs",
    )
    last_metrics = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("position"))).alias(name)
        for name in METRIC_LABELS
    ]
    combined = union_all(
        lines, pairs.select("file_name", F.lit(True).alias("is_stored")), files.names()
    )
    metrics = combined.groupBy("file_name").agg(
        F.count("user_id").alias("pair_lines"),
        F.count("is_stored").alias("distinct_pairs"),
        F.count_if("is_bad").alias("bad_lines"),
        *last_metrics,
    )
    return write_table(metrics, f"{output_dir}/run_metrics")


def screen_log(log: DataFrame, output_dir: str) -> ValidationResult:
    """Split the log into `clean_log` and `log_quarantine`, and count the latter by reason in `quarantine_reasons`."""
    require_columns(log, ACTION_COLUMNS, "the behaviour log")
    validated = log.withColumn("reason", rejection_reason())
    is_valid = F.col("reason").isNull()
    accepted = write_table(
        validated.filter(is_valid).drop("reason"), f"{output_dir}/clean_log"
    )
    quarantined = write_table(
        validated.filter(~is_valid), f"{output_dir}/log_quarantine"
    )
    write_table(
        quarantined.groupBy("reason").agg(F.count("*").alias("row_count")),
        f"{output_dir}/quarantine_reasons",
    )
    return ValidationResult(accepted, quarantined)


def store_restricted_log(
    log: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `restricted_log` with the deduplicated, unvalidated actions on catalog items."""
    return write_table(restricted_log(log, catalog), f"{output_dir}/restricted_log")
