import argparse
import inspect
from datetime import datetime

import pytest

from cartcast.cli import COMMANDS, OPTIONS, build_parser, main, parse_experiment
from cartcast.schema import DELIVERY_DDL, PAIR_KEY
from cartcast.session import create_small_df
from cartcast.sources.batch_table import KeyedTable
from cartcast.sources.submission import read_submission
from tests.planted_shop import get_pairs_purchased_on, make_synthetic_log_and_catalog
from tests.support import data_dir, list_data_files, rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_required_job_parameter_has_cli_option(command, capsys):
    parameters = inspect.signature(COMMANDS[command]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= {"spark", *OPTIONS}
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"usage: cartcast {command}" in capsys.readouterr().out


def test_parse_experiment_applies_overrides_to_preset():
    experiment = parse_experiment("long,negative_ratio=10,trees=50,step=0.2")
    assert (experiment.lookback, experiment.negative_ratio) == (5, 10)
    assert (
        experiment.boosting.trees,
        experiment.boosting.depth,
        experiment.boosting.step,
    ) == (50, 6, 0.2)
    for invalid_spec in ("medium", "long,leaves=3", "long,boosting=1"):
        with pytest.raises(argparse.ArgumentTypeError):
            parse_experiment(invalid_spec)


def test_builds_submission_from_csv_exports(spark, tmp_path):
    log, catalog = make_synthetic_log_and_catalog(spark)
    log.withColumnRenamed("event_time", "time").write.csv(
        f"{tmp_path}/log.csv", header=True
    )
    catalog.write.csv(f"{tmp_path}/items.csv", header=True)
    input_args = ["--log", f"{tmp_path}/log.csv", "--catalog", f"{tmp_path}/items.csv"]

    main(["daily-counts", *input_args, "--output-dir", f"{tmp_path}/store"])
    predict_args = [
        "--target-day",
        "2014-12-19",
        "--experiment",
        "short,trees=2",
        "--store-dir",
        f"{tmp_path}/store",
    ]
    main(["predict", *input_args, *predict_args, "--output-dir", f"{tmp_path}/run"])
    assert rows(
        read_submission(spark, f"{tmp_path}/run/submission"), *PAIR_KEY
    ) == get_pairs_purchased_on(19)
    assert not list_data_files(f"{tmp_path}/run/daily_counts")


def test_stream_command_processes_available_files_and_exits(
    spark, tmp_path, output_dir
):
    delivery = (1, datetime(2014, 12, 19, 8, 30), 1, 10, 1, "2014-12-19 06")
    create_small_df(spark, [delivery], DELIVERY_DDL).write.parquet(f"{tmp_path}/feed")
    main(
        ["stream-feed-health", "--feed", f"{tmp_path}/feed", "--output-dir", output_dir]
    )
    assert rows(
        KeyedTable.open(spark, f"{output_dir}/feed_health").read(),
        "timely",
        "max_lag_hours",
    ) == [(1, 2)]


def test_run_command_writes_output_under_query_name(spark, output_dir):
    main(
        [
            "run",
            "--query",
            "stage_attrition",
            "--data-dir",
            data_dir("sf0.001"),
            "--output-dir",
            output_dir,
        ]
    )
    assert spark.read.parquet(f"{output_dir}/stage_attrition").count() == 8
