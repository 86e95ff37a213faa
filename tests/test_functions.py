from datetime import date

import pytest
from pyspark.sql import functions as F

from cartcast.functions.features import feature_columns, purchase_label
from cartcast.functions.masks import mask_hours
from cartcast.functions.numbers import readable_count, readable_id, readable_label
from cartcast.functions.times import event_day, hours_since_epoch, is_hour_in_days
from cartcast.schema import COUNT_COLUMNS, build_ddl
from cartcast.session import session_settings, create_small_df
from cartcast.settings import FeatureWeights
from tests.awkward_shop import EDGE_CASE_TIMES
from tests.support import december, rows


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_event_day_parses_only_valid_hours_in_exact_format(spark):
    days = {
        text: day
        for text, day in apply_to_values(spark, event_day, EDGE_CASE_TIMES).items()
        if day
    }
    assert days == {
        "0001-01-01 00": date(1, 1, 1),
        "1969-12-31 23": date(1969, 12, 31),
        "2016-02-29 12": date(2016, 2, 29),
        "2015-03-08 02": date(2015, 3, 8),
    }


def test_is_hour_in_days_matches_only_valid_hours_of_given_days(spark):
    texts = [
        *EDGE_CASE_TIMES,
        "2014-12-15 23",
        "2014-12-16 00",
        "2014-12-16 23",
        "2014-12-17 00",
    ]
    matches = apply_to_values(
        spark, lambda _: is_hour_in_days("value", [december(16)]), texts
    )
    assert {text for text, matched in matches.items() if matched} == {
        "2014-12-16 00",
        "2014-12-16 23",
    }


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_hours_and_days_are_independent_of_session_time_zone(spark, zone):
    texts = ["1969-12-31 23", "2015-03-08 01", "2015-03-08 02"]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        epoch_hours = apply_to_values(
            spark, lambda column: hours_since_epoch(column.cast("timestamp_ntz")), texts
        )
        days = apply_to_values(spark, event_day, texts)
    assert [epoch_hours[text] for text in texts] == [-1, 396049, 396050]
    assert days == {text: date.fromisoformat(text[:10]) for text in texts}


# The malformed numbers below are synthetic test data.
@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            readable_count,
            {"3": 3, "3.0": 3, " 3 ": 3, "007": 7},
            [None, "", "x", "-1", "2.5", "３", "3\n", "9" * 10],
        ),
        (readable_label, {"0": 0.0, " 1.0 ": 1.0}, [None, "2", "0.5", "NaN"]),
        (
            readable_id,
            {"0042": 42, "9" * 18: 10**18 - 1},
            [None, "", " 1", "1.0", "-1", "1\n", "9" * 19],
        ),
    ],
)
def test_parses_numeric_strings_and_returns_null_for_invalid_values(
    spark, function, readable, unreadable
):
    assert apply_to_values(
        spark, function, [*readable, *unreadable]
    ) == readable | dict.fromkeys(unreadable)


def test_feature_columns_with_default_and_custom_weights(spark):
    totals = create_small_df(spark, [(4, 1, 2, 2)], build_ddl(COUNT_COLUMNS, "bigint"))
    assert rows(totals.select(*feature_columns().values())) == [
        (4, 2, 4, 2, 10, 0.5, 0.2, 0.3, 0.3)
    ]
    custom_weights = FeatureWeights(counts=(0, 1, 5, 1), intent=(0, 0, 1, -3))
    assert rows(totals.select(*feature_columns(custom_weights).values())) == [
        (0, 1, 10, 2, -4, 0.5, 0.2, 0.3, 0.3)
    ]


def test_null_purchase_count_gets_negative_label(spark):
    assert apply_to_values(spark, purchase_label, [None, 0, 1, 7], "bigint") == {
        None: 0.0,
        0: 0.0,
        1: 1.0,
        7: 1.0,
    }


def test_mask_hours_decodes_bitmask(spark):
    assert apply_to_values(spark, mask_hours, [0, 5, 2**23], "int") == {
        0: [],
        5: [0, 2],
        2**23: [23],
    }
