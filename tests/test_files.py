"""Test file ingestion and export. All file contents, including the corrupted lines, are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartcast.operators.prepared import prepared_candidates, prepared_examples
from cartcast.plans.ingest import (
    import_saved_runs,
    load_behavior_files,
    load_catalog_files,
    screen_log,
)
from cartcast.plans.prepare import (
    datasets_from_counts,
    prepare_datasets,
    prepare_from_files,
    write_training_table,
)
from cartcast.schema import COUNT_COLUMNS, PAIR_KEY, PAIR_DDL
from cartcast.session import session_settings, create_small_df
from cartcast.sources import landing
from cartcast.sources.csv import (
    read_behavior_log,
    read_daily_counts,
    read_example_table,
    read_item_catalog,
    write_csv,
)
from cartcast.sources.folders import Folder
from cartcast.sources.landing import LINES_PER_CHUNK, ArchivedFiles, FolderFiles
from cartcast.sources.submission import read_submission, write_submission
from tests.support import (
    SimulatedCrash,
    make_log_df,
    list_data_files,
    december,
    make_catalog_df,
    get_physical_plan,
    rows,
    stopping,
    stored_plans,
)

LOG_FILES = {
    "plain.csv": "user_id,item_id,behavior_type,time\n1,10,1,2014-12-16 09\n1,10,1,2014-12-16 09\n1,10\n\n",
    "indexed [1]+%.csv": "\r\n,time,item_id,user_id,behavior_type\r\n0,2014-12-17 10,010,1,4\r\n1,2014-12-17 24,10,1,4",
    "no_time.csv": "user_id,item_id,behavior_type\n1,10,1\n",
}
LATE_ARRIVING_FILE = {
    "later {a}*.csv": "time,user_id,item_id,behavior_type\n2014-12-18 00,2,10,3\ntime,user_id,item_id,behavior_type"
}


def write_landing_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(params=["folder", "archive"])
def landed(spark, request, tmp_path):
    """Return a factory that builds `FolderFiles` or `ArchivedFiles` from a mapping of file name to contents."""

    def make_source(files: dict[str, str], source_name: str = "log"):
        if request.param == "folder":
            return FolderFiles(
                spark, [write_landing_files(tmp_path / f"landed {source_name}", files)]
            )
        return ArchivedFiles(
            create_small_df(spark, files.items(), "file_name string, file_text string")
        )

    return make_source


def test_load_uses_per_file_headers_and_quarantines_bad_lines(
    spark, landed, output_dir
):
    events, quarantined = load_behavior_files(spark, landed(LOG_FILES), output_dir)
    view = (1, 10, 1, december(16))
    purchase = (1, 10, 4, december(17))
    assert rows(events, *PAIR_KEY, "behavior_type", "time_day") == [
        view,
        view,
        purchase,
    ]
    assert [
        (Path(name).name, line, reason) for name, line, reason in rows(quarantined)
    ] == [
        ("indexed [1]+%.csv", "1,2014-12-17 24,10,1,4", "bad_time"),
        ("no_time.csv", "1,10,1", "no_time_column"),
        ("plain.csv", "1,10", "wrong_field_count"),
    ]
    assert list_data_files(f"{output_dir}/events/batch_id=0/time_day=2014-12-17")


def test_load_is_idempotent_across_reruns_and_restarts(spark, landed, output_dir):
    load_behavior_files(spark, landed(LOG_FILES), output_dir)
    files = landed(LOG_FILES | LATE_ARRIVING_FILE)
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: "loaded_files" in folder.path
    ):
        load_behavior_files(spark, files, output_dir)
    for _ in range(2):
        events, quarantined = load_behavior_files(spark, files, output_dir)
        assert (events.count(), quarantined.count()) == (4, 4)


def test_loads_all_new_files_in_batches(spark, tmp_path, output_dir, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_GROUP", 2)
    for files in (LATE_ARRIVING_FILE, LOG_FILES):
        folder = write_landing_files(tmp_path / "log", files)
        events, quarantined = load_behavior_files(
            spark, FolderFiles(spark, [folder]), output_dir
        )
    assert (events.count(), quarantined.count()) == (4, 4)
    assert list_data_files(f"{output_dir}/loaded_files/batch_id=2")


def test_large_file_preserves_header_and_line_order_across_tasks(
    spark, landed, output_dir
):
    n_lines = 2 * LINES_PER_CHUNK + 5
    catalog_text = "area,item_id\n" + "".join(
        f"north,{item}\n" for item in range(n_lines)
    )
    run_text = "".join(f"test f1:0.{number}\n" for number in range(n_lines, 0, -1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        items, quarantined = load_catalog_files(
            landed({"long.csv": catalog_text}, "catalog"), output_dir
        )
        metrics = import_saved_runs(landed({"long.csv": run_text}, "run"), output_dir)
    assert rows(items) == [(item, 1) for item in range(n_lines)]
    assert quarantined.isEmpty()
    assert rows(metrics, "weighted_f1") == [(0.1,)]


def test_catalog_load_overwrites_previous_load(landed, output_dir):
    load_catalog_files(landed({"old.csv": "item_id\n1\nx\n"}, "old"), output_dir)
    items, quarantined = load_catalog_files(
        landed({"new.csv": "item_id\n42\n0042\n-1"}, "new"), output_dir
    )
    assert rows(items) == [(42, 2)]
    assert rows(quarantined, "line", "reason") == [("-1", "bad_item_id")]


def test_saved_run_is_split_into_pairs_and_metrics(spark, landed, output_dir):
    text = "user_id,item_id\r\n1,10\r\n01,10\r\n2,20\r\n\r\ntest f1:0.9\r\ntest f1:0.8\r\ntest weightedRecall:nan"
    metrics = import_saved_runs(landed({"run.csv": text}), output_dir)
    assert rows(metrics.drop("file_name")) == [(3, 2, 1, 0.8, None, None)]
    assert rows(spark.read.parquet(f"{output_dir}/run_pairs"), *PAIR_KEY) == [
        (1, 10),
        (2, 20),
    ]


def test_preparation_resumes_at_first_unfinished_stage(spark, landed, output_dir):
    sources = landed(LOG_FILES | LATE_ARRIVING_FILE), landed(
        {"items.csv": "item_id\n10\n"}, "catalog"
    )
    with pytest.raises(SimulatedCrash), stopping(
        Folder, "mark_finished", lambda folder: folder.path.endswith("/test.csv")
    ):
        prepare_from_files(spark, *sources, december(19), output_dir)
    partial_files = list_data_files(f"{output_dir}/2014-12-19/test.csv")
    committed_files = list_data_files(output_dir) - partial_files
    for file in partial_files:
        file.write_text("user_id,item_id\n7,")

    assert rows(prepare_from_files(spark, *sources, december(19), output_dir)) == [
        ("predict", 1, 10, 1, 0, 0, 1, None, None),
        ("predict", 2, 10, 0, 0, 1, 0, None, None),
        ("test", 1, 10, 1, 0, 0, 1, 0, 0.0),
        ("train", 1, 10, 1, 0, 0, 0, 1, 1.0),
    ]
    assert committed_files < list_data_files(output_dir)
    [train_file] = list_data_files(f"{output_dir}/2014-12-19/train.csv")
    assert train_file.read_text().startswith(
        "user_id,item_id,type_1,type_2,type_3,type_4,label_purchases,label\n"
    )


def test_preparation_rerun_with_new_file_or_setting_matches_fresh_run(
    spark, landed, output_dir, tmp_path
):
    catalog = landed({"items.csv": "item_id\n10\n"}, "catalog")
    previous_rows = rows(
        prepare_from_files(spark, landed(LOG_FILES), catalog, december(19), output_dir)
    )
    log = landed(LOG_FILES | LATE_ARRIVING_FILE)
    for run_index, settings in enumerate([{}, {"dedupe": False}, {"lookback": 1}]):
        rerun_rows, fresh_rows = (
            rows(
                prepare_from_files(
                    spark, log, catalog, december(19), folder, **settings
                )
            )
            for folder in (output_dir, f"{tmp_path}/new {run_index}")
        )
        assert previous_rows != rerun_rows == fresh_rows
        previous_rows = rerun_rows


def test_duplicates_are_counted_only_when_dedupe_is_disabled(spark, output_dir):
    log = make_log_df(spark, (1, 10, 1, "2014-12-14 09"), (1, 10, 4, "2014-12-17 09"))
    catalog = make_catalog_df(spark, 10, 10)
    for dedupe, count in ((False, 2), (True, 1)):
        datasets = prepare_datasets(
            log.union(log), catalog, december(19), output_dir, dedupe
        )
        assert rows(datasets.filter("dataset = 'train'")) == [
            ("train", 1, 10, count, 0, 0, 0, count, 1.0)
        ]
        training_table = write_training_table(
            log.union(log), catalog, december(17), output_dir, dedupe=dedupe
        )
        assert rows(training_table, "type_1", "label_purchases", "label") == [
            (count, count, 1.0)
        ]


def test_builds_datasets_from_external_daily_counts(spark, tmp_path, output_dir):
    lines = [
        "0,1,10,2014-12-18,2.0,0,1,0",
        "1,1,10,2014-12,1,0,0,0",
        "2,1,10,2014-12-18,1,,0,0",
        "3,1",
    ]
    text = "\n".join([",user_id,item_id,time_day,type_1,type_2,type_3,type_4", *lines])
    datasets = datasets_from_counts(
        spark,
        write_landing_files(tmp_path / "daily", {"daily.csv": text}),
        december(19),
        output_dir,
    )
    assert rows(datasets, "dataset", *COUNT_COLUMNS) == [
        ("long_predict", 2, 0, 1, 0),
        ("predict", 2, 0, 1, 0),
    ]
    reasons = ["bad_time_day", "bad_type_2", "wrong_field_count"]
    assert rows(spark.read.parquet(f"{output_dir}/counts_quarantine")) == list(
        zip(lines[1:], reasons)
    )


def test_single_counts_scan_builds_datasets_and_quarantines_bad_lines_from_all_days(
    spark, tmp_path, output_dir
):
    valid_lines = [
        "2014-12-18,1,10,2,0,0,0",
        "2014-12-18,1,10,2,0,0,0",
        "2014-11-20,1,10,5,0,0,0",
    ]
    expected_quarantine = [
        (",1,10,1,0,0,0", "bad_time_day"),
        *[("2014-11-20,,10,1,0,0,0", "bad_user_id")] * 2,
    ]
    lines = [
        "time_day,user_id,item_id,type_1,type_2,type_3,type_4",
        *valid_lines,
        *[line for line, _ in expected_quarantine],
    ]
    path = write_landing_files(tmp_path / "daily", {"daily.csv": "\n".join(lines)})
    with stored_plans(spark) as plans:
        datasets = datasets_from_counts(spark, path, december(19), output_dir)
    assert sum(plan.count("FileScan csv") for plan in plans) == 1
    assert rows(datasets, "dataset", "type_1") == [("long_predict", 4), ("predict", 4)]
    assert (
        rows(spark.read.parquet(f"{output_dir}/counts_quarantine"))
        == expected_quarantine
    )

    write_landing_files(tmp_path / "daily", {"daily.csv": lines[0]})
    assert datasets_from_counts(spark, path, december(19), output_dir).isEmpty()
    assert spark.read.parquet(f"{output_dir}/counts_quarantine").isEmpty()


def test_screen_log_splits_clean_and_quarantined_without_losing_rows(spark, output_dir):
    log = make_log_df(
        spark,
        (1, 10, 1, "1970-01-01 00"),
        (None, None, 9, ""),
        (1, 10, 5, None),
        (1, 10, 5, None),
    )
    clean, quarantined = screen_log(log, output_dir)
    assert Counter(rows(clean) + rows(quarantined.drop("reason"))) == Counter(rows(log))
    assert rows(spark.read.parquet(f"{output_dir}/quarantine_reasons")) == [
        ("missing_user", 1),
        ("unknown_code", 2),
    ]
    with pytest.raises(ValueError, match="lacks the columns behavior_type"):
        screen_log(log.drop("behavior_type"), output_dir)


def test_csv_export_is_read_by_column_name(spark, tmp_path):
    text = ',area,time,item_id,user_id,behavior_type\n0,"say ""hi"", ok",2014-12-16 09,10,1,1\n1,,2014-12-16 9,,2,9\n'
    path = write_landing_files(tmp_path / "log", {"log.csv": text})
    assert rows(read_behavior_log(spark, path)) == [
        (1, 10, 1, "2014-12-16 09"),
        (2, None, 9, "2014-12-16 9"),
    ]
    assert rows(read_item_catalog(spark, path)) == [(None,), (10,)]
    with pytest.raises(ValueError, match="lacks the columns time_day"):
        read_daily_counts(spark, path)


def test_csv_round_trip_preserves_edge_case_ids_and_text(spark, output_dir):
    texts = ['say "hi", ok', "back\\slash\\", " padded ", "two\nlines", "", None]
    log = make_log_df(
        spark,
        *[(2**63 - 1, -(2**63), None, text) for text in texts],
        (-5, None, -1, "2014-12-16 09"),
    )
    write_csv(log.withColumnRenamed("event_time", "time"), output_dir)
    assert rows(read_behavior_log(spark, output_dir, multi_line=True)) == rows(log)


def test_malformed_csv_line_is_quarantined_or_fails_job(spark, tmp_path, output_dir):
    reason_by_line = {
        "1,x,1,,": "bad_item_id",
        "2,10,view,,": "bad_behavior_type",
        "3,10,1,": "wrong_field_count",
    }
    reason_by_line["4,10,1,,north,east"] = "wrong_field_count"
    text = "\n".join(
        ["user_id,item_id,behavior_type,time,area", "0,10,1,,", *reason_by_line]
    )
    path = write_landing_files(tmp_path / "log", {"log.csv": text})
    assert rows(read_behavior_log(spark, path, quarantine=output_dir), "user_id") == [
        (0,)
    ]
    assert dict(rows(spark.read.parquet(output_dir))) == reason_by_line
    with pytest.raises(SparkRuntimeException, match="bad_item_id: 1,x,1"):
        read_behavior_log(spark, path).count()


def test_csv_log_supports_custom_time_format(spark, tmp_path):
    text = "user_id,item_id,behavior_type,time\n1,10,1,08/03/2015 02:59\n1,10,1,soon"
    path = write_landing_files(tmp_path / "log", {"log.csv": text})
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert rows(
            read_behavior_log(spark, path, "dd/MM/yyyy HH:mm"), "event_time"
        ) == [("2015-03-08 02",), ("soon",)]


def test_daily_counts_are_read_from_csv(spark, tmp_path, output_dir):
    text = "time_day,user_id,item_id,type_1,type_2,type_3,type_4\n2014-12-16,1,10,2.0,0,1,0\nsoon,1,10,1,0,0,0\n"
    path = write_landing_files(tmp_path / "daily", {"daily.csv": text})
    assert rows(read_daily_counts(spark, path, output_dir)) == [
        (december(16), 1, 10, 2, 0, 1, 0)
    ]
    assert rows(spark.read.parquet(output_dir)) == [
        ("soon,1,10,1,0,0,0", "bad_time_day")
    ]


def test_reads_prepared_csv_with_index_column_and_numeric_strings(spark, tmp_path):
    labelled_csv = (
        ",user_id,item_id,type_1,type_2,type_3,type_4_x,type_4_y,labels\r\n"
        + "".join(
            f"{index},{index},10,{count},0,0,0,,0.0\r\n"
            for index, count in enumerate(["3", "3.0", "x", ""])
        )
    )
    examples = prepared_examples(
        read_example_table(
            spark,
            write_landing_files(tmp_path / "labelled", {"train.csv": labelled_csv}),
        )
    )
    assert rows(examples) == [(0, 10, 3, 0, 0, 0, 0, 0.0), (1, 10, 3, 0, 0, 0, 0, 0.0)]

    unlabelled_csv = (
        ",user_id,item_id,type_1,type_2,type_3,type_4\n0,1,10,1,0,0,4\n1,2,10,1,0,0,5\n"
    )
    candidates = prepared_candidates(
        read_example_table(
            spark, write_landing_files(tmp_path / "new", {"score.csv": unlabelled_csv})
        )
    )
    assert rows(candidates, *PAIR_KEY, *COUNT_COLUMNS) == [(1, 10, 1, 0, 0, 4)]


@pytest.fixture
def guesses(spark):
    records = [
        (1, 10, 2, 1.0),
        (1, 9, 100, 1.0),
        (1, 9, 20, 1.0),
        (1, 9, 20, 0.0),
        (1, 9, 20, 1.0),
    ]
    return create_small_df(
        spark,
        [*records, (2, 1, 1, float("nan"))],
        f"run_id bigint, {PAIR_DDL}, prediction double",
    )


def read_data_file_bytes(folder: str) -> list[bytes]:
    return [file.read_bytes() for file in sorted(list_data_files(folder))]


def test_submission_writes_one_sorted_file_per_run(guesses, output_dir):
    write_submission(guesses, output_dir, by=["run_id"])
    assert read_data_file_bytes(f"{output_dir}/run_id=1") == [
        b"user_id,item_id\r\n9,20\r\n9,100\r\n10,2\r\n"
    ]
    assert read_data_file_bytes(f"{output_dir}/run_id=2") == [b"user_id,item_id\r\n"]
    assert {file.suffix for file in list_data_files(output_dir)} == {".csv"}


def test_submission_is_replaced_only_with_overwrite_flag(guesses, output_dir):
    write_submission(guesses.filter("false"), output_dir)
    with pytest.raises(FileExistsError):
        write_submission(guesses, output_dir)
    assert read_data_file_bytes(output_dir) == [b"user_id,item_id\r\n"]
    write_submission(guesses, output_dir, header=False, overwrite=True)
    assert read_data_file_bytes(output_dir) == [b"9,20\r\n9,100\r\n10,2\r\n"]


def test_submission_never_overwrites_folder_with_unrelated_files(guesses, tmp_path):
    path = write_landing_files(tmp_path / "shared", {"notes.txt": "keep"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_submission(guesses, path, overwrite=True)


def test_submission_is_sorted_and_formatted_before_single_partition_write(
    spark, output_dir
):
    pairs = [
        (None, None),
        (None, 1),
        (-5, None),
        *[divmod(number, 7) for number in range(10_000)],
    ]
    predictions = create_small_df(
        spark, [(*pair, 1.0) for pair in pairs[::-1]], f"{PAIR_DDL}, prediction double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with stored_plans(spark) as plans:
            write_submission(predictions, output_dir)
    expected_csv = "".join(
        f"{user},{item}\r\n" for user, item in [PAIR_KEY, *pairs]
    ).replace("None", "")
    assert read_data_file_bytes(output_dir) == [expected_csv.encode()]
    assert [file.suffix for file in list_data_files(output_dir)] == [".csv"]
    single_partition_plan, parallel_plan = plans[-1].split(
        "Exchange SinglePartition", 1
    )
    assert (
        "user_id" not in single_partition_plan
        and "rangepartitioning(user_id" in parallel_plan
    )


def test_multi_partition_run_is_written_as_one_file_and_read_in_parallel(
    spark, output_dir
):
    permuted_id = F.col("id") * 7919 % 20_000
    predictions = spark.range(0, 40_000, numPartitions=16).select(
        F.floor(permuted_id / 7), permuted_id % 7, F.lit(1.0)
    )
    pairs = [divmod(number, 7) for number in range(20_000)]
    write_submission(predictions.toDF(*PAIR_KEY, "prediction"), output_dir)
    assert read_data_file_bytes(output_dir) == [
        "".join(f"{user},{item}\r\n" for user, item in [PAIR_KEY, *pairs]).encode()
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        submission = read_submission(spark, output_dir)
        assert rows(submission) == [
            (*pair, line_no) for line_no, pair in enumerate(pairs, 1)
        ]
    assert re.search(
        r"windowspecdefinition\(_cell#\d+, offset", get_physical_plan(submission)
    )
