"""Table writes must be idempotent, regardless of where or how often a job crashes and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cartcast.session import create_small_df
from cartcast.sources.batch_table import BatchTable, KeyedTable
from cartcast.sources.day_table import COPY_CONF, DayTable
from cartcast.sources.folders import Folder
from cartcast.sources.tables import (
    checkpoint_stage,
    create_table_as,
    run_sql_with_views,
    write_table,
)
from tests.support import SimulatedCrash, list_data_files, december, rows, stopping

DAILY_DDL = "time_day date, key int, value int"
KEY_VALUE_DDL = "key int, value int"


def make_daily_df(spark, *records):
    return create_small_df(
        spark, [(december(day), *rest) for day, *rest in records], DAILY_DDL
    )


def make_key_value_df(spark, *records):
    return create_small_df(spark, records, KEY_VALUE_DDL)


@pytest.fixture
def table(spark, output_dir):
    day_table = DayTable(spark, output_dir, DAILY_DDL)
    day_table.replace_all(
        make_daily_df(spark, (1, 1, 10), (2, 1, 20), (2, 2, 21), (3, 1, 30))
    )
    return day_table


def test_replace_days_overwrites_or_clears_only_target_partitions(
    spark, table, output_dir
):
    unchanged_files = list_data_files(f"{output_dir}/time_day=2014-12-01")
    table.replace_days(
        make_daily_df(spark, (1, 9, 9), (2, 1, 22), (4, 1, 40)),
        [december(2), december(3), december(4)],
    )
    expected = rows(make_daily_df(spark, (1, 1, 10), (2, 1, 22), (4, 1, 40)))
    assert rows(table.read()) == expected
    assert rows(spark.read.parquet(output_dir), "time_day", "key", "value") == expected
    assert list_data_files(f"{output_dir}/time_day=2014-12-01") == unchanged_files
    assert not list_data_files(f"{output_dir}/_staging")
    assert table.unfinished([december(day) for day in range(1, 6)]) == [december(5)]


def test_upsert_replaces_only_matching_keys(spark, table):
    table.upsert(make_daily_df(spark, (2, 2, 0), (2, 3, 0)), ["time_day", "key"])
    assert rows(table.read([december(2)]), "key", "value") == [(1, 20), (2, 0), (3, 0)]


def test_update_days_does_not_modify_shared_session_config(spark, table):
    with stopping(
        Folder,
        "mark_finished",
        lambda _: any(spark.conf.get(key, None) for key in COPY_CONF),
    ):
        table.update_days([december(2)], lambda df: df.withColumn("value", F.lit(0)))
    assert rows(table.read([december(2)]), "key", "value") == [(1, 0), (2, 0)]


def test_crash_during_staging_leaves_table_unchanged(table):
    original_rows = rows(table.read())
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: "_staging" in folder.path
    ):
        table.update_days([december(2)], lambda df: df.withColumn("value", F.lit(0)))
    table.recover()
    assert rows(table.read()) == original_rows


def test_partition_lost_during_publish_is_recovered_exactly_once(
    spark, table, output_dir
):
    def increment_value(df):
        return df.withColumn("value", F.col("value") + 1)

    with pytest.raises(SimulatedCrash), stopping(
        DayTable, "_write_days", lambda *_: True
    ):
        table.update_days([december(2)], increment_value)
    # Simulate the worst case: a crash after the old files are deleted but before the new ones are published.
    for file in list_data_files(f"{output_dir}/time_day=2014-12-02"):
        file.unlink()

    reopened_table = DayTable(spark, output_dir, DAILY_DDL)
    reopened_table.update_days([december(2)], increment_value)
    reopened_table.recover()
    assert rows(reopened_table.read([december(2)]), "value") == [(22,), (23,)]


def test_batch_writes_are_atomic_and_idempotent(spark, output_dir):
    table = BatchTable(spark, output_dir, KEY_VALUE_DDL)
    assert rows(table.read()) == []
    table.write(make_key_value_df(spark, (1, 1)), 0)
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda _: True
    ):
        table.write(make_key_value_df(spark, (2, 2)), 1)
    assert (rows(table.read()), table.next_batch()) == ([(1, 1)], 1)
    for _ in range(2):
        table.write(make_key_value_df(spark, (2, 2)), 1)
    assert rows(table.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("snapshot_every", [1, 2, 100])
def test_keyed_table_returns_latest_version_per_key(spark, output_dir, snapshot_every):
    table = KeyedTable(spark, output_dir, KEY_VALUE_DDL, ["key"], snapshot_every)
    is_negative = F.col("value") < 0
    table.upsert(
        make_key_value_df(spark, (1, 10), (2, 20), (3, 30), (4, 40)), 0, is_negative
    )
    for _ in range(2):
        table.upsert(
            make_key_value_df(spark, (1, None), (2, -1), (3, -1)), 1, is_negative
        )
    table.upsert(make_key_value_df(spark, (3, 33), (5, -1)), 2, is_negative)
    assert rows(table.read()) == [(1, None), (3, 33), (4, 40)]
    assert table.snapshots.batches() == {1: [0, 1, 2], 2: [1], 100: []}[snapshot_every]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_checkpoint_stage_recomputes_only_until_committed(
    spark, output_dir, file_format
):
    def run_stage(*records):
        return checkpoint_stage(
            Folder(spark, output_dir),
            KEY_VALUE_DDL,
            lambda: make_key_value_df(spark, *records),
            (),
            file_format,
        )

    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda _: True
    ):
        run_stage((0, 0))
    assert rows(run_stage((1, None), (2, 2))) == [(1, None), (2, 2)]
    assert rows(run_stage((3, 3))) == [(1, None), (2, 2)]


def test_write_table_overwrites_existing_table(spark, output_dir):
    write_table(make_key_value_df(spark, (1, 1)), output_dir, ["key"])
    assert rows(write_table(make_key_value_df(spark, (2, 2)), output_dir, ["key"])) == [
        (2, 2)
    ]


def test_tables_and_views_can_be_queried_by_name(spark, output_dir):
    for value in (1, 2):
        create_table_as(
            make_key_value_df(spark, (1, value)),
            "saved_for_test",
            os.path.relpath(output_dir),
        )
    assert list_data_files(output_dir)
    query = "SELECT saved.value + extra.value FROM saved_for_test saved JOIN extra USING (key)"
    assert rows(
        run_sql_with_views(spark, query, extra=make_key_value_df(spark, (1, 40)))
    ) == [(42,)]
