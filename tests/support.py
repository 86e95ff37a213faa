"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartcast.schema import ACTION_DDL
from cartcast.session import create_small_df
from cartcast.sources.tables import TABLE_SCHEMAS, get_table_path


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `tables_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(get_table_path(tables_dir, name)).create_view(name)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return _sort_records(
        [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    )


def _sort_records(records: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            round(value, 9) if isinstance(value, float) else value,
        )

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_records(list(zip(*table.to_pydict().values())))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(result.toArrow(), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of each write or checkpoint in the block, since a returned DataFrame no longer shows them."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with (
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
        patch.object(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        ),
    ):
        yield plans


def get_operators_before_shuffle(plan: str, scan: str) -> list[str]:
    """Return the plan operators from a scan up to, but not including, its first shuffle."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    index = next(index for index, line in enumerate(lines) if scan in line)
    operators = []
    while index >= 0 and not lines[index][depths[index] :].startswith("Exchange "):
        operators.append(lines[index][depths[index] :])
        index = max((i for i in range(index) if depths[i] < depths[index]), default=-1)
    return operators


def get_operators_before_shuffle_per_scan(plan: str, scan: str) -> list[list[str]]:
    """Apply `get_operators_before_shuffle` to each occurrence of the scan in the plan."""
    parts = plan.split(scan)
    marked_plans = [
        scan.join(parts[:index]) + "<scan>" + scan.join(parts[index:])
        for index in range(1, len(parts))
    ]
    return [
        get_operators_before_shuffle(marked_plan, "<scan>")
        for marked_plan in marked_plans
    ]


def make_log_df(spark: SparkSession, *records: tuple) -> DataFrame:
    """A log of (user_id, item_id, behavior_type, event_time)."""
    return create_small_df(spark, records, ACTION_DDL)


def make_catalog_df(spark: SparkSession, *item_ids: int | None) -> DataFrame:
    return create_small_df(
        spark, [(item_id,) for item_id in item_ids], "item_id bigint"
    )


def december(day: int) -> date:
    return date(2014, 12, day)


def list_data_files(folder: str) -> set[Path]:
    """Return the Spark part files under a folder. A rewritten file gets a new name."""
    return set(Path(folder).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` instead of running if its arguments satisfy `when`."""
    original = getattr(owner, method)

    def crash_or_call(*args):
        if when(*args):
            raise SimulatedCrash
        return original(*args)

    with patch.object(owner, method, crash_or_call):
        yield


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
