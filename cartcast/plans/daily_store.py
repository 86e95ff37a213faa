"""Daily counts table shared by all experiments, and the jobs that maintain it."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.features import event_total
from cartcast.operators.catalog import membership_changes
from cartcast.operators.counts import (
    count_log_events,
    daily_masks,
    distinct_days,
    merge_masks,
    select_days,
)
from cartcast.operators.deliveries import split_by_receipt_date
from cartcast.operators.events import (
    restrict_to_catalog,
    summarize_events,
    valid_events,
)
from cartcast.operators.joins import FIELD_BYTES, Dimension
from cartcast.schema import (
    ACTION_COLUMNS,
    COUNT_COLUMNS,
    DAY_PAIR_KEY,
    MASKS_DDL,
    TOTALS_DDL,
)
from cartcast.session import run_concurrently, materialize
from cartcast.sources.day_table import DayTable
from cartcast.sources.digests import catalog_digest, event_digests

LARGE_DAY_FRACTION = 0.1

# Size of a (day, user, item) key as estimated by `Dimension.of`: one word of row overhead plus one per field.
KEY_BYTES = (1 + len(DAY_PAIR_KEY)) * FIELD_BYTES


class DailyCountsStore:
    """The `daily_counts` table in `output_dir`: type_1..type_4 per (day, user, item), partitioned by day.

    Each row also stores the hour bitmasks behind its counts, which prevent double counting,
    and `logged_events`, the number of its events that came from the log rather than the feed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = f"time_day date, {TOTALS_DDL}, {MASKS_DDL}, logged_events int"
        self.table = DayTable(spark, f"{output_dir}/daily_counts", schema)

    def counts(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the daily counts for `days` (default: all days)."""
        return self.table.read(days).select(*DAY_PAIR_KEY, *COUNT_COLUMNS)

    def counts_with_merge_status(self) -> DataFrame:
        """Return all daily counts with their feed `merge_status`: "inserted", "updated" or "unchanged"."""
        logged = F.col("logged_events")
        status = (
            F.when(logged == 0, "inserted")
            .when(logged < event_total(), "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            *DAY_PAIR_KEY, *COUNT_COLUMNS, status.alias("merge_status")
        )

    def holds_whole_log(self) -> bool:
        return self.table.folder.is_finished()

    def rebuild(
        self, log: DataFrame, catalog: DataFrame, days: Sequence[date] | None = None
    ) -> None:
        """Recompute counts from the log and overwrite the partitions for `days` (default: the whole table)."""
        if days is not None and self.table.days():
            self._recount(log, catalog, days, event_digests(log, catalog, days))
            return
        daily = _with_logged_event_count(
            summarize_events(log, catalog, daily_masks, days)
        )
        write = (
            self.table.replace_all
            if days is None
            else partial(self.table.replace_days, days=days)
        )
        tasks = [partial(event_digests, log, catalog, days), partial(write, daily)]
        digests, _ = run_concurrently(log.sparkSession, call, tasks)
        self.table.record_sources(digests)

    def refresh(
        self, log: DataFrame, catalog: DataFrame, days: Sequence[date] | None = None
    ) -> None:
        """Recompute missing or stale partitions among `days` (default: all days).

        A partition is stale if it was built from a different log or catalog. Raises `RuntimeError` rather than
        discard events that were merged from the feed.
        """
        if not self.table.days():
            self.rebuild(log, catalog, days)
            return
        digests = event_digests(log, catalog, days)
        if stale_days := self.table.outdated(
            [*digests, *self.table.days()] if days is None else days, digests
        ):
            if self._has_feed_events(stale_days):
                raise RuntimeError(
                    f"{self.table.folder.path} is outdated: rebuild it and merge the feed again"
                )
            self._recount(log, catalog, stale_days, digests)
        if days is None:
            self.table.folder.mark_finished()

    def merge(self, actions: DataFrame, catalog: DataFrame, batches: int = 1) -> None:
        """Idempotently upsert new, late or redelivered actions, rewriting only the affected partitions.

        Actions with a `received_at` column can be split on it into `batches`, which are written sequentially.
        """
        self._require_whole_log()
        for masks in _compute_masks_by_batch(actions, catalog, batches):
            self._merge_batch(_with_zero_logged_events(masks))

    def merge_feed(self, feed: DataFrame, catalog: DataFrame, batches: int = 3) -> None:
        """Merge the feed in batches by receipt time. Safe to rerun after an interruption."""
        self.merge(feed, catalog, batches)

    def restate(
        self,
        log: DataFrame,
        old_catalog: DataFrame,
        updates: DataFrame,
        deliveries: DataFrame | None = None,
    ) -> DataFrame:
        """Backfill the items that `updates` adds to the catalog and delete those it removes.

        If the store contains feed events, the merged `deliveries` are also required. Returns the changed items'
        daily counts, with `change_kind` set to "insert" or "delete".
        """
        self._require_whole_log()
        self.table.recover()
        if deliveries is None and self._has_feed_events():
            raise ValueError(
                f"{self.table.folder.path} has taken in the feed, so restating needs its deliveries"
            )
        changed_items = Dimension.of(
            materialize(membership_changes(old_catalog, updates)), ["item_id"]
        )
        changed_ids = Dimension.of(changed_items.table.select("item_id"), ["item_id"])
        is_insert = F.col("change_kind") == "insert"

        def compute_item_masks(actions: DataFrame) -> DataFrame:
            candidate_rows, _ = changed_ids.split(
                valid_events(actions.select(ACTION_COLUMNS))
            )
            return daily_masks(candidate_rows)

        daily = _with_logged_event_count(compute_item_masks(log))
        if deliveries is not None:
            daily = _merge_daily_counts(
                daily, _with_zero_logged_events(compute_item_masks(deliveries))
            )
        changes = materialize(
            changed_items.join(
                daily if changed_items.is_small else materialize(daily), "inner"
            )
        )
        inserts = changes.filter(is_insert).drop("change_kind")
        candidate_rows, _ = changed_ids.split(
            self.table.read().select("time_day", "item_id")
        )
        # After deduplication each item has one row per day, so the join key is not skewed.
        stale_keys = candidate_rows.distinct().join(changed_ids.table, "item_id")
        days = distinct_days(
            stale_keys.select("time_day").union(inserts.select("time_day"))
        )

        def apply_item_changes(existing: DataFrame) -> tuple[DataFrame, DataFrame]:
            affected, unaffected = changed_ids.split(existing)
            return unaffected, changed_ids.join(affected, "left_anti").unionByName(
                inserts
            )

        self.table.amend_days(days, apply_item_changes)

        retained_ids = changed_ids.join(old_catalog.select("item_id"), "left_anti")
        old_digest, new_digest = map(
            catalog_digest,
            (
                old_catalog,
                retained_ids.union(
                    changed_items.table.filter(is_insert).select("item_id")
                ),
            ),
        )
        self.table.record_sources(
            {
                day: digest.replace(old_digest, new_digest)
                for day, digest in self.table.sources().items()
            }
        )
        return changes.select(*DAY_PAIR_KEY, *COUNT_COLUMNS, "change_kind")

    def _merge_batch(self, incoming: DataFrame) -> None:
        rows_per_day = dict(incoming.groupBy("time_day").count().collect())
        # Most actions fall on a few days, which are merged in full. The rest are few enough to look up by key.
        large_days = [
            day
            for day, n_rows in rows_per_day.items()
            if n_rows > LARGE_DAY_FRACTION * sum(rows_per_day.values())
        ]
        small_days = [day for day in rows_per_day if day not in large_days]
        n_keys = sum(rows_per_day[day] for day in small_days)
        lookup_keys = Dimension(
            select_days(incoming, small_days).select(DAY_PAIR_KEY),
            DAY_PAIR_KEY,
            n_keys,
            n_keys * KEY_BYTES,
        )

        def upsert(existing: DataFrame) -> tuple[DataFrame, DataFrame]:
            affected, unaffected = lookup_keys.split(select_days(existing, small_days))
            return unaffected, _merge_daily_counts(
                select_days(existing, large_days).unionByName(affected), incoming
            )

        self.table.amend_days(sorted(rows_per_day), upsert)

    def _recount(
        self,
        log: DataFrame,
        catalog: DataFrame,
        days: Sequence[date],
        digests: Mapping[date, str],
    ) -> None:
        self.table.build_days(
            _with_logged_event_count(summarize_events(log, catalog, daily_masks, days)),
            days,
            digests,
        )

    def _has_feed_events(self, days: Sequence[date] | None = None) -> bool:
        return (
            not self.table.read(days)
            .filter(F.col("logged_events") < event_total())
            .isEmpty()
        )

    def _require_whole_log(self) -> None:
        """Require a full load, since a correction to an unloaded day would be mistaken for that day's complete data."""
        if not self.holds_whole_log():
            raise RuntimeError(
                f"count the whole log into {self.table.folder.path} before correcting it"
            )


def load_or_compute_daily_counts(
    log: DataFrame,
    catalog: DataFrame,
    days: Sequence[date],
    store_dir: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Return materialized counts for `days`, from the refreshed store in `store_dir` if given, else from the log."""
    if store_dir is None:
        return materialize(count_log_events(log, catalog, days, dedupe))
    if not dedupe:
        raise ValueError(
            "a store counts each event once, so it cannot be used when repeats count"
        )
    store = DailyCountsStore(log.sparkSession, store_dir)
    store.refresh(log, catalog, days)
    return store.counts(days)


def _compute_masks_by_batch(
    actions: DataFrame, catalog: DataFrame, batches: int
) -> list[DataFrame]:
    """Return materialized hour bitmasks for each batch, computed in one pass over the actions and the catalog.

    With multiple batches, each (day, user, item) key has one row per receipt date.
    """
    if batches == 1:
        return [materialize(summarize_events(actions, catalog, daily_masks))]
    events = valid_events(
        actions.select(*ACTION_COLUMNS, F.col("received_at").cast("date"))
    )
    masks = restrict_to_catalog(
        events, catalog, lambda df: daily_masks(df, "received_at").drop(*COUNT_COLUMNS)
    )
    # Each batch is read several times, and filtering a shared checkpoint would rescan the other batches every time.
    return [
        materialize(batch.drop("received_at"))
        for batch in split_by_receipt_date(materialize(masks), batches)
    ]


def _with_logged_event_count(daily: DataFrame) -> DataFrame:
    return daily.withColumn("logged_events", event_total())


def _with_zero_logged_events(daily: DataFrame) -> DataFrame:
    return daily.withColumn("logged_events", F.lit(0))


def _merge_daily_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    masks = existing.drop(*COUNT_COLUMNS).unionByName(incoming.drop(*COUNT_COLUMNS))
    return merge_masks(masks, F.max("logged_events").alias("logged_events"))
