"""Read and write CSV exports whose files share the same header and use standard quoting.

Columns are selected by name, so extra ones, such as a single unnamed index, do not misalign the data. Files whose
header differs from the first fail the job; read those with `cartcast.sources.landing`.

Empty fields are read as null. Records with the wrong field count or an unparseable value are never silently dropped:
they are written with a reason to the table at `quarantine`, or fail the job if it is not set. Quoted line breaks
require `multi_line`, which prevents a file from being split across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartcast.functions.numbers import readable_count
from cartcast.functions.times import is_date_in_days
from cartcast.operators.frames import with_columns_evaluated_once
from cartcast.schema import COUNT_COLUMNS, DAY_PAIR_KEY, PAIR_KEY
from cartcast.session import materialize
from cartcast.sources.tables import build_overwrite_writer, require_columns, write_table

HOUR_FORMAT = "yyyy-MM-dd HH"
CSV_OPTIONS = {"header": True, "escape": '"'}
CORRUPT_RECORD_COLUMN = "_malformed_line"

# Spark reads a quoted empty string as null unless it is mapped to a sentinel value.
EMPTY_STRING_SENTINEL = "\0empty\0"

Parser = Callable[[Column], Column]


def _parse_bigint(text: Column) -> Column:
    return text.try_cast("bigint")


def _parse_date(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"), text.try_cast("date")
    )


ID_PARSERS = dict.fromkeys(PAIR_KEY, _parse_bigint)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` as CSV with a header. The output round-trips through this module's readers."""
    build_overwrite_writer(df).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def _read_as_strings(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all fields as strings, capturing lines with the wrong field count in `CORRUPT_RECORD_COLUMN`."""
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line,
        "emptyValue": EMPTY_STRING_SENTINEL,
        "enforceSchema": False,
    }
    columns = [*spark.read.csv(path, **options).columns, CORRUPT_RECORD_COLUMN]
    # Spark only checks the field count if it parses every column, and then it also validates unnamed column headers.
    header = [
        "" if name == f"_c{index}" else name for index, name in enumerate(columns)
    ]
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.option("columnPruning", False).csv(
        path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, **options
    )
    return raw_df.toDF(*columns).replace(EMPTY_STRING_SENTINEL, "")


def _parse_columns(
    raw_df: DataFrame,
    path: str,
    parsers: Mapping[str, Parser],
    quarantine: str | None,
    required: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """Parse the columns in `parsers` and return the valid records. If `required`, these columns must not be empty.

    With a `wanted` filter, matching rows are materialized along with all invalid ones, so the files are parsed once.
    """
    require_columns(raw_df, list(parsers), path)
    source_columns = raw_df.drop(CORRUPT_RECORD_COLUMN).columns
    parsed_df = with_columns_evaluated_once(
        raw_df.withColumn(
            "_texts", F.struct(*[F.col(f"`{name}`") for name in source_columns])
        ),
        {name: parse(F.col(name)) for name, parse in parsers.items()},
    )
    parse_failures = {
        name: F.col(name).isNull() & ((F.col("_texts")[name] != "") | required)
        for name in parsers
    }
    reason = F.coalesce(
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "wrong_field_count"),
        *[F.when(failed, f"bad_{name}") for name, failed in parse_failures.items()],
    )
    line = F.coalesce(
        CORRUPT_RECORD_COLUMN, F.to_csv("_texts", {"escape": CSV_OPTIONS["escape"]})
    )
    if wanted is not None:
        flagged_df = parsed_df.select(
            *parsers,
            reason.alias("_reason"),
            F.when(reason.isNotNull(), line).alias("_line"),
        )
        reason, line = F.col("_reason"), F.col("_line")
        parsed_df = materialize(flagged_df.filter(wanted | reason.isNotNull()))
    if quarantine:
        write_table(
            parsed_df.select(line.alias("line"), reason.alias("reason")).dropna(
                subset="reason"
            ),
            quarantine,
        )
        on_invalid = F.lit(False)
    else:
        on_invalid = F.raise_error(
            F.concat_ws(
                ": ", F.lit(f"{path} has a line for the quarantine"), reason, line
            )
        )
    return parsed_df.filter(F.when(reason.isNull(), True).otherwise(on_invalid)).drop(
        CORRUPT_RECORD_COLUMN, "_texts"
    )


def read_behavior_log(
    spark: SparkSession,
    path: str,
    time_format: str = HOUR_FORMAT,
    quarantine: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read actions from CSV, including parseable but invalid ones. Times are normalized to `HOUR_FORMAT` strings."""
    event_time = F.col("time")
    if time_format != HOUR_FORMAT:
        parsed_time = F.from_csv(
            event_time,
            "at timestamp_ntz",
            {"timestampNTZFormat": time_format, "sep": "\t"},
        )["at"]
        event_time = F.coalesce(
            F.substring(parsed_time.cast("string"), 1, len(HOUR_FORMAT)), event_time
        )
    parsers = ID_PARSERS | {"behavior_type": lambda text: text.try_cast("int")}
    actions_df = _parse_columns(
        _read_as_strings(spark, path, multi_line), path, parsers, quarantine
    )
    return actions_df.select(*parsers, event_time.alias("event_time"))


def read_item_catalog(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the `item_id` column of a CSV catalog."""
    return _parse_columns(
        _read_as_strings(spark, path, multi_line),
        path,
        {"item_id": _parse_bigint},
        quarantine,
    ).select("item_id")


def read_daily_counts(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    multi_line: bool = False,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read daily counts from CSV. The day, both IDs and all four counts are required.

    If `days` is given, only those days are returned, materialized for reuse. Records for all days are still validated.
    """
    parsers = (
        {"time_day": _parse_date}
        | ID_PARSERS
        | dict.fromkeys(COUNT_COLUMNS, readable_count)
    )
    day_filter = None if days is None else is_date_in_days("time_day", days)
    daily_df = _parse_columns(
        _read_as_strings(spark, path, multi_line),
        path,
        parsers,
        quarantine,
        required=True,
        wanted=day_filter,
    )
    return daily_df.select(*DAY_PAIR_KEY, *COUNT_COLUMNS)


def read_example_table(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a prepared example table and parse its IDs. Counts and labels remain strings for `operators.prepared`."""
    raw_df = _read_as_strings(spark, path, multi_line)
    parsers = ID_PARSERS | (
        {"row_id": _parse_bigint} if "row_id" in raw_df.columns else {}
    )
    return _parse_columns(raw_df, path, parsers, quarantine).drop(
        "_c0", EMPTY_STRING_SENTINEL
    )
