"""Jobs that apply catalogue updates and late-arriving actions to stored tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import example_days
from cartcast.functions.times import is_hour_in_days
from cartcast.operators.catalog import (
    LISTING_DDL,
    changed_listings,
    initial_listings,
    update_rejection_reason,
)
from cartcast.operators.counts import count_log_events, daily_counts
from cartcast.operators.events import catalog_events, valid_events
from cartcast.operators.joins import lookup
from cartcast.operators.windows import compute_rolling_totals
from cartcast.plans.ingest import ValidationResult
from cartcast.schema import ACTION_COLUMNS, COUNT_COLUMNS, PAIR_KEY, TOTALS_DDL
from cartcast.session import materialize
from cartcast.settings import LOOKBACK_DAYS
from cartcast.sources.batch_table import KeyedTable
from cartcast.sources.day_table import DayTable
from cartcast.sources.digests import event_digests, compute_window_checksums
from cartcast.sources.tables import TABLE_SCHEMAS

REJECTED_UPDATE_DDL = f"{TABLE_SCHEMAS['catalog_updates']}, reason string"
EXAMPLE_DDL = f"label_day date, {TOTALS_DDL}, label double"


def merge_catalog_updates(
    catalog: DataFrame, updates: DataFrame, output_dir: str
) -> ValidationResult:
    """Upsert updates into the stored `listings`, initializing the table from the catalogue on the first run.

    Each item retains its latest update, including tombstones for removals, so updates may arrive out of order
    and across any number of runs. Rejected updates are written to `update_quarantine`.
    """
    spark = catalog.sparkSession
    listings = KeyedTable(spark, f"{output_dir}/listings", LISTING_DDL, ["item_id"])
    quarantine = KeyedTable(
        spark, f"{output_dir}/update_quarantine", REJECTED_UPDATE_DDL, ["update_id"]
    )
    if not listings.changes.batches():
        listings.upsert(initial_listings(catalog), 0)

    rejected = updates.withColumn("reason", update_rejection_reason()).dropna(
        subset="reason"
    )
    quarantine.upsert(rejected.distinct(), quarantine.changes.next_batch())
    listings.upsert(
        changed_listings(listings.read(), updates), listings.changes.next_batch()
    )
    return ValidationResult(listings.read().drop("updated_at"), quarantine.read())


def relabel_examples(
    log: DataFrame,
    late_actions: DataFrame,
    catalog: DataFrame,
    label_days: list[date],
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Update the stored `examples` with all `late_actions` received so far, and return the changed rows.

    Label days that are missing or stale for this log, catalogue and lookback are first built without late actions.
    Only pairs with a late action are then recomputed. `change_kind` is "added", "relabelled" or "recounted".
    """
    days = example_days(label_days, lookback)
    keys = ["label_day", *PAIR_KEY]
    table = DayTable(
        log.sparkSession, f"{output_dir}/examples", EXAMPLE_DDL, "label_day"
    )
    checksums = compute_window_checksums(
        event_digests(log, catalog, days), label_days, lookback
    )
    if stale_days := table.outdated(label_days, checksums):
        table.build_days(
            compute_rolling_totals(
                count_log_events(log, catalog, days), stale_days, lookback
            ),
            stale_days,
            checksums,
        )

    late_events = materialize(catalog_events(late_actions, catalog, days).distinct())
    logged_actions = log.select(ACTION_COLUMNS).filter(
        is_hour_in_days("event_time", days)
    )
    affected_events = valid_events(
        lookup(logged_actions, late_events, PAIR_KEY, "left_semi")
    ).unionByName(late_events)
    recomputed = compute_rolling_totals(
        daily_counts(affected_events), label_days, lookback
    )
    stored = (
        table.read(label_days)
        .select(*keys, F.array(*COUNT_COLUMNS), "label")
        .toDF(*keys, "old_counts", "old_label")
    )
    change_kind = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("old_label") != F.col("label"), "relabelled")
        .when(F.col("old_counts") != F.array(*COUNT_COLUMNS), "recounted")
    )
    changes = materialize(
        recomputed.join(stored, keys, "left")
        .select(
            *keys,
            *COUNT_COLUMNS,
            "old_label",
            "label",
            change_kind.alias("change_kind"),
        )
        .dropna(subset="change_kind")
    )
    table.upsert(changes, keys)
    return changes.withColumnRenamed("label", "new_label")
