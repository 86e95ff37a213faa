"""Parsers for landing zone files: behaviour logs, catalogues and saved runs. None of these formats quote fields.

Spark's CSV reader maps all files in a directory to a single header by position. Column order varies between
these files, so each line is parsed against the header of its own file.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.numbers import ID_DIGITS, readable_id
from cartcast.functions.times import is_valid_hour_string
from cartcast.operators.frames import with_columns_evaluated_once
from cartcast.schema import CODES, PAIR_KEY
from cartcast.sources.landing import LandedFiles

# Maps each output column to the prefix of its metric line at the end of a saved run.
METRIC_LABELS = {
    "weighted_f1": "test f1:",
    "weighted_precision": "test weightedPrecision:",
    "weighted_recall": "test weightedRecall:",
}


def _parse_behavior_type(text: Column) -> Column:
    return F.when(text.isin([str(code) for code in CODES]), text.try_cast("int"))


def _parse_event_time(text: Column) -> Column:
    return F.when(is_valid_hour_string(text), text)


def parse_records(
    files: LandedFiles, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse the named columns of each line. Each parser must return null for an invalid field.

    Invalid records get a rejection `reason` and retain their raw text in `line`. Both are null for valid records.
    """
    positions = {name: F.col("layout")[name] for name in parsers}
    split_df = files.records(list(parsers)).withColumn("fields", F.split("line", ","))
    parsed_columns = {
        name: parse(F.get("fields", positions[name] - 1))
        for name, parse in parsers.items()
    }
    typed_df = with_columns_evaluated_once(
        split_df, {"field_count": F.array_size("fields"), **parsed_columns}
    )
    reason = F.coalesce(
        *[
            F.when(position == 0, f"no_{name}_column")
            for name, position in positions.items()
        ],
        F.when(F.col("field_count") != F.col("layout.width"), "wrong_field_count"),
        *[F.when(F.col(name).isNull(), f"bad_{name}") for name in parsers],
    )
    invalid_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return typed_df.withColumn("reason", reason).select(
        "file_name", *parsers, invalid_line, "reason"
    )


def parse_actions(files: LandedFiles) -> DataFrame:
    """Parse behaviour log files, renaming their `time` column to `event_time`."""
    parsers = {
        "user_id": readable_id,
        "item_id": readable_id,
        "behavior_type": _parse_behavior_type,
        "time": _parse_event_time,
    }
    return parse_records(files, parsers).withColumnRenamed("time", "event_time")


def parse_catalog_records(files: LandedFiles) -> DataFrame:
    """Parse item IDs from catalogue files."""
    return parse_records(files, {"item_id": readable_id})


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of successfully parsed records."""
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def select_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, raw line and rejection reason of records that failed to parse."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def parse_run_lines(files: LandedFiles) -> DataFrame:
    """Parse saved run files, skipping headers. Each line yields a pair or one metric, or is flagged `is_bad`."""
    line = F.col("line")
    is_pair = line.rlike(rf"\A{ID_DIGITS},{ID_DIGITS}\z")
    id_columns = {
        name: F.when(
            is_pair, F.substring_index(line, ",", delimiter_count).try_cast("bigint")
        )
        for name, delimiter_count in zip(PAIR_KEY, (1, -1))
    }
    value = F.substring_index(line, ":", -1).try_cast("double")
    metric_columns = {
        name: F.when(line.rlike(rf"\A{label}[0-9]+\.[0-9]+\z"), value)
        for name, label in METRIC_LABELS.items()
    }
    parsed_df = (
        files.lines()
        .filter(line != ",".join(PAIR_KEY))
        .withColumns(id_columns | metric_columns)
    )
    return parsed_df.withColumn(
        "is_bad", F.coalesce("user_id", *METRIC_LABELS).isNull()
    ).drop("line")
