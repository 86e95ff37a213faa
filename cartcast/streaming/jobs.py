"""Streaming jobs. Each consumes the streaming `feed` and incrementally maintains one table in its output directory.

Results do not depend on the arrival order of the feed's files.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.counts import daily_masks, distinct_days, select_days
from cartcast.operators.deliveries import (
    LATE_THRESHOLD_HOURS,
    hourly_delivery_metrics,
    with_arrival_status,
)
from cartcast.operators.events import (
    listed_items,
    rejection_reason,
    summarize_events,
    valid_events,
)
from cartcast.operators.examples import with_features
from cartcast.plans.nightly import deploy_model
from cartcast.schema import (
    ACTION_COLUMNS,
    DAY_PAIR_KEY,
    DELIVERY_DDL,
    EVENT_COLUMNS,
    EVENT_DDL,
    FEATURES_DDL,
    PAIR_KEY,
    PAIR_DDL,
    SCORE_DDL,
    TOTALS_DDL,
    build_ddl,
)
from cartcast.session import run_concurrently, materialize
from cartcast.settings import (
    LOOKBACK_DAYS,
    NIGHTLY,
    SCORING_PURCHASE_CAP,
    ExperimentConfig,
)
from cartcast.sources.batch_table import BatchTable, KeyedTable
from cartcast.sources.day_table import DayTable
from cartcast.streaming.aggregations import (
    event_labels,
    track_open_carts,
    compute_sliding_totals,
)
from cartcast.streaming.history import (
    MaskHistory,
    expand_days_by_offsets,
    filter_batch_to_catalog,
    filter_new_events,
)
from cartcast.streaming.runner import StreamJob

LABEL_HORIZON_DAYS = 6


@dataclass(frozen=True)
class _MaterializedView:
    """Definition of a table that `derive` computes from each pair's daily masks.

    An event affects the rows whose `day_column` equals the event's day plus one of `offsets`.
    """

    name: str
    schema: str
    keys: list[str]
    derive: Callable[[DataFrame], DataFrame] = lambda daily_df: daily_df
    day_column: str = "time_day"
    offsets: range = range(1)
    delete_where: Column | bool = False


def _build_view_upsert_job(
    feed: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    view: _MaterializedView,
    late_after_hours: int | None,
) -> StreamJob:
    """Build a job that appends each micro-batch to `<name>_masks` and upserts the view rows it may affect.

    If `late_after_hours` is set, early and late deliveries are routed to `<name>_untimely` instead.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/{view.name}"
    table = KeyedTable(spark, path, view.schema, view.keys)
    history = MaskHistory(spark, f"{path}_masks")
    untimely_table = BatchTable(
        spark, f"{path}_untimely", f"{DELIVERY_DDL}, lag_hours bigint, arrival string"
    )
    catalog_dim = listed_items(catalog)
    span_days = len(view.offsets) - 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = []
        if late_after_hours is not None:
            classified_df = with_arrival_status(batch_df, late_after_hours)
            arrival = F.col("arrival")
            writes.append(
                partial(
                    untimely_table.write,
                    classified_df.filter(arrival.isin("early", "late")),
                )
            )
            batch_df = classified_df.filter(arrival == "timely")
        masks_df = materialize(
            filter_batch_to_catalog(
                valid_events(batch_df.select(ACTION_COLUMNS)), catalog_dim, daily_masks
            )
        )
        days = distinct_days(masks_df)
        view_df = view.derive(
            history.merged_with(
                masks_df,
                batch_id,
                expand_days_by_offsets(days, range(-span_days, span_days + 1)),
            )
        )
        updates_df = select_days(
            view_df, expand_days_by_offsets(days, view.offsets), view.day_column
        )
        writes += [
            partial(table.upsert, updates_df, delete_where=view.delete_where),
            partial(history.table.append, masks_df),
        ]
        run_concurrently(spark, lambda write: write(batch_id), writes)

    return StreamJob(
        spark,
        output_dir,
        table,
        {view.name: feed.writeStream.foreachBatch(process_batch)},
    )


def _build_aggregation_upsert_job(
    agg_df: DataFrame,
    output_dir: str,
    name: str,
    schema: str,
    keys: list[str],
    delete_where: Column | bool = False,
) -> StreamJob:
    """Build a job that upserts the updated rows of a stateful aggregation into the table `name`."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/{name}", schema, keys)
    writer = agg_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, delete_where)
    )
    return StreamJob(
        agg_df.sparkSession, output_dir, table, {name: writer.outputMode("update")}
    )


def extend_restricted_log(
    feed: DataFrame, log: DataFrame, catalog: DataFrame, output_dir: str
) -> StreamJob:
    """Append events for catalogue items to `live_events`, deduplicated against the log and earlier deliveries.

    Each day of the log is copied to `logged_events` when first needed. Invalid deliveries are routed to
    `feed_quarantine`.
    """
    spark = feed.sparkSession
    catalog_dim = listed_items(catalog)
    log_table = DayTable(spark, f"{output_dir}/logged_events", EVENT_DDL)
    live_table = DayTable(
        spark, f"{output_dir}/live_events", f"{EVENT_DDL}, batch_id bigint"
    )
    quarantine_table = BatchTable(
        spark, f"{output_dir}/feed_quarantine", f"{DELIVERY_DDL}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = valid_events(batch_df.select(ACTION_COLUMNS))
        incoming_df = materialize(
            filter_batch_to_catalog(valid_df, catalog_dim, lambda df: df.distinct())
        )
        days = distinct_days(incoming_df)
        if missing_days := log_table.unfinished(days):
            log_table.replace_days(
                summarize_events(
                    log, catalog_dim.table, lambda df: df.distinct(), missing_days
                ),
                missing_days,
            )
        history_df = live_table.read(days).filter(F.col("batch_id") < batch_id)
        live_table.append(
            filter_new_events(
                incoming_df,
                log_table.read(days).unionByName(history_df.select(EVENT_COLUMNS)),
            ),
            batch_id,
        )
        quarantine_table.write(
            batch_df.withColumn("reason", rejection_reason()).dropna(subset="reason"),
            batch_id,
        )

    return StreamJob(
        spark,
        output_dir,
        live_table,
        {"live_events": feed.writeStream.foreachBatch(process_batch)},
    )


def keep_daily_counts(
    feed: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    late_after_hours: int = LATE_THRESHOLD_HOURS,
) -> StreamJob:
    """Keep `live_daily_counts` current from timely deliveries. The others go to `live_daily_counts_untimely`."""
    view = _MaterializedView(
        "live_daily_counts", f"time_day date, {TOTALS_DDL}", DAY_PAIR_KEY
    )
    return _build_view_upsert_job(feed, catalog, output_dir, view, late_after_hours)


def _build_candidate_view(
    name: str,
    extra_ddl: str,
    add_columns: Callable[[DataFrame], DataFrame],
    lookback: int,
    cap: int,
) -> _MaterializedView:
    return _MaterializedView(
        name,
        f"target_day date, {TOTALS_DDL}, {extra_ddl}",
        ["target_day", *PAIR_KEY],
        derive=lambda daily_df: add_columns(compute_sliding_totals(daily_df, lookback)),
        day_column="target_day",
        offsets=range(1, lookback + 1),
        delete_where=F.col("type_4") >= cap,
    )


def keep_window_features(
    feed: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    lookback: int = LOOKBACK_DAYS,
    cap: int = SCORING_PURCHASE_CAP,
    late_after_hours: int = LATE_THRESHOLD_HOURS,
) -> StreamJob:
    """Maintain `window_features` per target day and pair. A row is deleted once its purchase count reaches `cap`."""
    view = _build_candidate_view(
        "window_features", FEATURES_DDL, with_features, lookback, cap
    )
    return _build_view_upsert_job(feed, catalog, output_dir, view, late_after_hours)


def keep_scores(
    feed: DataFrame,
    log: DataFrame,
    catalog: DataFrame,
    first_target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = NIGHTLY,
    late_after_hours: int | None = None,
) -> StreamJob:
    """Maintain `live_scores` per target day and pair, rescoring the pairs in each micro-batch.

    The model is first fitted on the log and saved alongside the stream's checkpoint, so a restart reuses
    the same model. Events are included regardless of lateness unless `late_after_hours` is set.
    """
    deployment = deploy_model(log, catalog, first_target_day, output_dir, experiment)
    score_fn = deployment.model.score_by_counts
    view = _build_candidate_view(
        "live_scores", SCORE_DDL, score_fn, deployment.lookback, deployment.cap
    )
    return _build_view_upsert_job(feed, catalog, output_dir, view, late_after_hours)


def keep_event_labels(
    feed: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    horizon: int = LABEL_HORIZON_DAYS,
    late_after_hours: int = LATE_THRESHOLD_HOURS,
) -> StreamJob:
    """Maintain `live_event_labels`: each on-time event, flagged if its pair has a purchase in the next `horizon` days.

    Events are labelled immediately, and their labels are updated when a purchase arrives.
    """
    view = _MaterializedView(
        "live_event_labels",
        f"{PAIR_DDL}, behavior_type int, event_hour timestamp_ntz, purchase_day date, flag int",
        [*PAIR_KEY, "behavior_type", "event_hour"],
        derive=lambda daily_df: event_labels(daily_df, horizon),
        offsets=range(-horizon, 1),
    )
    return _build_view_upsert_job(feed, catalog, output_dir, view, late_after_hours)


def keep_open_carts(feed: DataFrame, catalog: DataFrame, output_dir: str) -> StreamJob:
    """Maintain `open_carts`: pairs with a cart event and no purchase since. State is kept only for catalogue items."""
    carts_df = track_open_carts(
        listed_items(catalog).filter_stream(valid_events(feed), "delivery_id")
    )
    schema = f"{PAIR_DDL}, open_carts bigint, first_cart_hour timestamp_ntz, last_cart_hour timestamp_ntz"
    return _build_aggregation_upsert_job(
        carts_df, output_dir, "open_carts", schema, PAIR_KEY, F.col("open_carts") == 0
    )


def keep_feed_health(
    feed: DataFrame, output_dir: str, late_after_hours: int = LATE_THRESHOLD_HOURS
) -> StreamJob:
    """Maintain delivery metrics in `feed_health`. State is one row per hour, so no watermark is needed."""
    metric_columns = [
        "deliveries",
        "malformed",
        "early",
        "timely",
        "late",
        "max_lag_hours",
    ]
    schema = f"received_hour timestamp_ntz, {build_ddl(metric_columns, 'bigint')}"
    metrics_df = hourly_delivery_metrics(feed, late_after_hours)
    return _build_aggregation_upsert_job(
        metrics_df, output_dir, "feed_health", schema, ["received_hour"]
    )
