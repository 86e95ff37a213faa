"""Window aggregation and labelling tests on a log that is small enough to verify by hand."""

from collections import Counter

import pytest

from cartcast.days import days_before
from cartcast.operators.conversions import (
    converted_events,
    flag_events,
    unconverted_events,
)
from cartcast.operators.counts import daily_counts, timestamp_counts
from cartcast.operators.events import catalog_events, dedupe_events, restricted_log
from cartcast.operators.examples import (
    order_pairs,
    scoring_candidates,
    training_examples,
    with_features,
)
from cartcast.operators.windows import (
    label_day_purchases,
    build_labelled_daily_rows,
    label_pairs,
    labelled_totals,
    compute_rolling_activity,
    compute_rolling_totals,
    window_totals,
)
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS, PAIR_KEY, TOTALS_DDL
from cartcast.session import create_small_df
from tests.support import make_log_df, december, make_catalog_df, rows

LABEL_DAY = december(17)
USER_BEHAVIOR_ROWS = [
    (1, 10, 1, "2014-12-14 09"),
    (1, 10, 1, "2014-12-14 09"),  # duplicate event
    (1, 10, 1, "2014-12-14 10"),
    (1, 10, 3, "2014-12-16 23"),  # the last hour of the window
    (1, 10, 4, "2014-12-17 00"),  # the first hour of the label day
    (1, 10, 4, "2014-12-17 08"),
    (1, 20, 2, "2014-12-15 12"),
    (1, 20, 1, "2014-12-17 12"),  # active on the label day without a purchase
    (2, 10, 4, "2014-12-16 11"),  # purchased in the window only
    (2, 99, 1, "2014-12-15 08"),  # item not in the catalog
    (3, 30, 4, "2014-12-17 15"),  # purchased but not a candidate
    (3, 20, 1, "2014-12-13 23"),  # an hour before the window
]


@pytest.fixture
def log(spark):
    return make_log_df(spark, *USER_BEHAVIOR_ROWS)


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, 10, 10, 20, 30, None)


@pytest.fixture
def events(log, catalog):
    return catalog_events(log, catalog)


def test_row_counts_after_each_stage(log, catalog, events):
    stage_dfs = [
        log,
        dedupe_events(log),
        restricted_log(log, catalog),
        timestamp_counts(events),
        daily_counts(events),
    ]
    assert [df.count() for df in stage_dfs] == [12, 11, 10, 10, 8]


def test_daily_counts_deduplicates_unless_disabled(events):
    is_first_day = "time_day = DATE '2014-12-14'"
    assert rows(daily_counts(events).filter(is_first_day), *COUNT_COLUMNS) == [
        (2, 0, 0, 0)
    ]
    assert rows(
        daily_counts(events, dedupe=False).filter(is_first_day), *COUNT_COLUMNS
    ) == [(3, 0, 0, 0)]


def test_training_table(events):
    assert rows(with_features(training_examples(events, LABEL_DAY))) == [
        (1, 10, 2, 0, 1, 0, 2, 1.0, 2, 0, 2, 0, 5, 0.75, 0.25, 0.5, 0.25),
        (1, 20, 0, 1, 0, 0, 0, 0.0, 0, 2, 0, 0, 2, 0.5, 1.0, 0.5, 0.5),
        (2, 10, 0, 0, 0, 1, 0, 0.0, 0, 0, 0, 1, -1, 0.5, 0.5, 0.5, 1.0),
    ]


@pytest.mark.parametrize("lookback", [1, 3, 4])
def test_window_labelling_methods_are_equivalent(events, lookback):
    daily_df = daily_counts(events)
    expected = rows(labelled_totals(events, LABEL_DAY, lookback))
    assert rows(labelled_totals(daily_df, LABEL_DAY, lookback)) == expected
    assert (
        rows(compute_rolling_totals(daily_df, [LABEL_DAY], lookback).drop("label_day"))
        == expected
    )
    purchases_df = label_day_purchases(daily_df, LABEL_DAY)
    assert (
        rows(label_pairs(window_totals(daily_df, LABEL_DAY, lookback), purchases_df))
        == expected
    )


def test_label_day_events_do_not_leak_into_features(events):
    def collect_features(df):
        return rows(
            with_features(training_examples(df, LABEL_DAY)), *PAIR_KEY, *FEATURE_COLUMNS
        )

    assert collect_features(events) == collect_features(
        events.filter("time_day < DATE '2014-12-17'")
    )


def test_purchase_caps_are_exclusive(spark, catalog):
    purchases = [
        (count, 10, 4, f"2014-12-16 {hour:02}")
        for count in (4, 5, 19, 20)
        for hour in range(count)
    ]
    events_df = catalog_events(make_log_df(spark, *purchases), catalog)
    assert rows(training_examples(events_df, LABEL_DAY), "type_4") == [
        (4,),
        (5,),
        (19,),
    ]
    assert rows(scoring_candidates(events_df, LABEL_DAY), "type_4") == [(4,)]


def test_daily_rows_are_labelled_per_label_day(events):
    labelled_df = build_labelled_daily_rows(
        daily_counts(events), [december(16), LABEL_DAY]
    )
    assert labelled_df.count() == 7
    assert rows(
        labelled_df.filter("label = 1"), "label_day", "time_day", *PAIR_KEY
    ) == [
        (LABEL_DAY, december(14), 1, 10),
        (LABEL_DAY, december(16), 1, 10),
    ]


def test_actions_fan_out_per_purchase_unless_disabled(log, catalog):
    actions_df = restricted_log(log, catalog)
    flagged_df = flag_events(actions_df, LABEL_DAY, lookback=3)
    assert rows(converted_events(flagged_df)) == [(1, 10)] * 6
    assert (
        rows(
            converted_events(
                flag_events(actions_df, LABEL_DAY, lookback=3, fan_out=False)
            )
        )
        == [(1, 10)] * 3
    )
    assert rows(unconverted_events(flagged_df)) == [(1, 20), (2, 10)]


def test_pairs_are_sorted_numerically(spark):
    pairs_df = make_log_df(
        spark, (10, 9, 1, ""), (9, 100, 1, ""), (9, 20, 1, "")
    ).select(PAIR_KEY)
    assert order_pairs(pairs_df).collect() == [(9, 20), (9, 100), (10, 9)]


def test_days_before_rejects_zero_lookback():
    with pytest.raises(ValueError, match="at least one day"):
        days_before(LABEL_DAY, 0)


@pytest.mark.parametrize("lookback", [1, 3, 6])
def test_rolling_activity_handles_gaps_duplicate_days_and_null_users(spark, lookback):
    visits = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 4),
        (1, 8),
        (1, 15),
        (2, 3),
        (None, 3),
        (None, 5),
    ]
    records = [(december(day), user, 10, day, 1, 0, day % 3) for user, day in visits]
    expected = []
    for user, label_day in {
        (user, day + offset) for user, day in visits for offset in range(lookback + 1)
    }:
        window_days = [
            day
            for visitor, day in visits
            if visitor == user and label_day - lookback <= day < label_day
        ]
        label_day_visits = visits.count((user, label_day))
        counts = (
            sum(window_days),
            len(window_days),
            0,
            sum(day % 3 for day in window_days),
        )
        label_purchases = label_day_visits * (label_day % 3)
        expected.append(
            (
                december(label_day),
                user,
                10,
                *counts,
                label_purchases,
                bool(window_days),
                label_day_visits > 0,
                float(label_purchases > 0),
            )
        )
    activity_df = compute_rolling_activity(
        create_small_df(spark, records, f"time_day date, {TOTALS_DDL}"), lookback
    )
    assert Counter(rows(activity_df)) == Counter(expected)
