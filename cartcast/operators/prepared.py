"""Parse and validate externally prepared example tables that store numbers as strings.

A labelled table stores the purchases in the window as `type_4_x`, those on the label day as `type_4_y` and the
target as `labels`. `coerce_numeric` renames them to `type_4`, `label_purchases` and `label`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.numbers import readable_count, readable_label
from cartcast.operators.examples import filter_repeat_buyers
from cartcast.operators.frames import with_columns_evaluated_once
from cartcast.schema import COUNT_COLUMNS, PAIR_KEY
from cartcast.settings import SCORING_PURCHASE_CAP, TRAINING_PURCHASE_CAP

COLUMN_RENAMES = {
    "type_4_x": "type_4",
    "type_4_y": "label_purchases",
    "labels": "label",
}


def _cast_to_string(name: str) -> Column:
    """Cast a column to string so that already typed tables go through the same validation."""
    return F.col(name).cast("string")


def coerce_numeric(prepared: DataFrame) -> DataFrame:
    """Parse the count columns and any label columns as numbers. Invalid values become null."""
    renamed = prepared.withColumnsRenamed(COLUMN_RENAMES)
    purchases = _cast_to_string("label_purchases")
    optional_cols = {
        # Pairs with no activity on the label day were exported with an empty count.
        "label_purchases": F.when(purchases != "", readable_count(purchases)).otherwise(
            0
        ),
        "label": readable_label(_cast_to_string("label")),
    }
    parsed_cols = {
        name: readable_count(_cast_to_string(name)) for name in COUNT_COLUMNS
    }
    parsed_cols |= {
        name: column
        for name, column in optional_cols.items()
        if name in renamed.columns
    }
    return with_columns_evaluated_once(renamed, parsed_cols)


def _is_complete(parsed: DataFrame) -> Column:
    required_cols = [
        *PAIR_KEY,
        *COUNT_COLUMNS,
        *(["label"] if "label" in parsed.columns else []),
    ]
    return reduce(and_, [F.col(name).isNotNull() for name in required_cols])


def mark_incomplete(parsed: DataFrame) -> DataFrame:
    """Add `is_complete`, true when both ids, the four counts and the label (if present) are non-null."""
    return parsed.withColumn("is_complete", _is_complete(parsed))


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Drop rows with a null in any required column (see `mark_incomplete`)."""
    return parsed.filter(_is_complete(parsed))


def count_dropped_rows(prepared: DataFrame, purchase_cap: int) -> DataFrame:
    """Return the `row_count` dropped from a prepared table for each `reason`: "incomplete" or "capped"."""
    parsed = coerce_numeric(prepared)
    reason = F.when(~_is_complete(parsed), "incomplete").when(
        F.col("type_4") >= purchase_cap, "capped"
    )
    return (
        parsed.groupBy(reason.alias("reason"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )


def select_samples(prepared: DataFrame, sample_names: Sequence[str]) -> DataFrame:
    """Return the rows that belong to the named samples."""
    return prepared.filter(F.col("sample_name").isin(list(sample_names)))


def prepared_examples(
    prepared: DataFrame, purchase_cap: int = TRAINING_PURCHASE_CAP
) -> DataFrame:
    """Parse a labelled table and return the complete rows that are eligible for training."""
    return filter_repeat_buyers(drop_incomplete(coerce_numeric(prepared)), purchase_cap)


def prepared_candidates(
    prepared: DataFrame, purchase_cap: int = SCORING_PURCHASE_CAP
) -> DataFrame:
    """Parse an unlabelled table and return the complete rows that are eligible for scoring."""
    return prepared_examples(prepared, purchase_cap)
