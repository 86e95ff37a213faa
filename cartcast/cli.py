"""Command-line interface: `python -m cartcast <command> --help`.

Each command maps to a job function. Job parameters listed in `OPTIONS` are exposed as options of the same name.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartcast import settings
from cartcast.operators.prepared import prepared_examples
from cartcast.plans import (
    corrections,
    cycle,
    experiments,
    ingest,
    nightly,
    predict,
    prepare,
)
from cartcast.plans.daily_store import DailyCountsStore
from cartcast.queries import get_queries_by_name
from cartcast.session import build_session
from cartcast.sources import csv
from cartcast.sources.landing import FolderFiles
from cartcast.sources.tables import write_table
from cartcast.streaming import jobs
from cartcast.streaming.runner import StreamJob, read_feed

PRESETS = {
    "short": settings.SHORT_WINDOW,
    "long": settings.LONG_WINDOW,
    "nightly": settings.NIGHTLY,
}


@dataclass(frozen=True)
class Inputs:
    """Reads a command's input tables. Malformed CSV rows are written to `csv_quarantine` in the output directory."""

    spark: SparkSession
    output_dir: str | None
    multi_line: bool

    def table(
        self, path: str, csv_reader: Callable[..., DataFrame] | None = None
    ) -> DataFrame:
        if csv_reader is None or not path.rstrip("/").endswith(".csv"):
            return self.spark.read.parquet(path)
        path_slug = re.sub(r"[\W_]+", "-", path).strip("-")[-100:]
        quarantine_path = f"{self.output_dir}/csv_quarantine/{path_slug}"
        return csv_reader(
            self.spark, path, quarantine=quarantine_path, multi_line=self.multi_line
        )


Loader = Callable[[Inputs, Any], Any]


@dataclass(frozen=True)
class Option:
    """A CLI option. `load` converts the parsed value to the job argument; `parsing` holds `add_argument` kwargs."""

    help: str
    load: Loader = lambda inputs, value: value
    parsing: dict[str, Any] = field(default_factory=dict)


def parse_experiment(text: str) -> settings.ExperimentConfig:
    """Parse a preset name with numeric experiment or model overrides, such as "long,negative_ratio=10,trees=50"."""
    preset, *overrides = text.split(",")
    if preset not in PRESETS:
        raise argparse.ArgumentTypeError(f"{preset} is none of {', '.join(PRESETS)}")
    experiment = PRESETS[preset]
    for name, _, value in (override.partition("=") for override in overrides):
        if isinstance(experiment_value := getattr(experiment, name, None), int | float):
            experiment = replace(experiment, **{name: type(experiment_value)(value)})
        elif isinstance(
            model_value := getattr(experiment.boosting, name, None), int | float
        ):
            experiment = replace(
                experiment,
                boosting=replace(
                    experiment.boosting, **{name: type(model_value)(value)}
                ),
            )
        else:
            raise argparse.ArgumentTypeError(
                f"an experiment has no number called {name}"
            )
    return experiment


def _csv_or_parquet_loader(csv_reader: Callable[..., DataFrame]) -> Loader:
    return lambda inputs, path: inputs.table(path, csv_reader)


def _load_landing_files(inputs: Inputs, path: str) -> FolderFiles:
    return FolderFiles(inputs.spark, [path])


_load_parquet = Inputs.table
_load_examples = _csv_or_parquet_loader(csv.read_example_table)
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATE_LIST_ARG = {**_DATE_ARG, "nargs": "+"}

OPTIONS = {
    "log": Option(
        "behaviour log: Parquet, or CSV if the path ends in .csv",
        _csv_or_parquet_loader(csv.read_behavior_log),
    ),
    "catalog": Option(
        "catalogue of target items, Parquet or CSV",
        _csv_or_parquet_loader(csv.read_item_catalog),
    ),
    "daily": Option(
        "daily counts, Parquet or CSV", _csv_or_parquet_loader(csv.read_daily_counts)
    ),
    "labelled": Option(
        "sampled tables, Parquet or CSV",
        lambda inputs, paths: [_load_examples(inputs, path) for path in paths],
        {"nargs": "+"},
    ),
    "examples": Option(
        "labelled table, Parquet or CSV",
        lambda inputs, path: prepared_examples(_load_examples(inputs, path)),
    ),
    "unlabelled": Option("table to score, Parquet or CSV", _load_examples),
    "updates": Option("catalogue updates, Parquet", _load_parquet),
    "deliveries": Option("stored deliveries of the feed, Parquet", _load_parquet),
    "late_actions": Option(
        "all actions that came after the log was cut, Parquet", _load_parquet
    ),
    "feed": Option(
        "landing folder of deliveries, Parquet",
        lambda inputs, path: read_feed(inputs.spark, path),
    ),
    "files": Option("folder of landed files", _load_landing_files),
    "log_files": Option("folder of landed behaviour files", _load_landing_files),
    "catalog_files": Option("folder of landed catalogue files", _load_landing_files),
    "deployment": Option(
        "output folder of deploy-model",
        lambda inputs, path: nightly.Deployment.load(inputs.spark, path),
    ),
    "counts_csv": Option("daily counts as headed CSV"),
    "labelled_csv": Option("sampled table as headed CSV"),
    "unlabelled_csv": Option("table to score as headed CSV"),
    "data_dir": Option("folder of the shop's tables, as <name>.parquet"),
    "output_dir": Option("folder for everything the job writes"),
    "store_dir": Option("output folder of daily-counts, to reuse its counts"),
    "table_name": Option("name of the catalog table to create"),
    "query": Option(
        "name of the query",
        parsing={"choices": sorted(get_queries_by_name()), "metavar": "NAME"},
    ),
    "label_day": Option("day whose purchases are the labels", parsing=_DATE_ARG),
    "label_days": Option("days whose purchases are the labels", parsing=_DATE_LIST_ARG),
    "target_day": Option("day to predict", parsing=_DATE_ARG),
    "target_days": Option("days to predict", parsing=_DATE_LIST_ARG),
    "first_target_day": Option("first day the model is to predict", parsing=_DATE_ARG),
    "test_day": Option("day on which the models are compared", parsing=_DATE_ARG),
    "days": Option(
        "days to replace instead of the whole store", parsing=_DATE_LIST_ARG
    ),
    "lookback": Option("days in a window", parsing={"type": int}),
    "cap": Option(
        "purchases in a window at which a pair is left out", parsing={"type": int}
    ),
    "ratios": Option("negatives per positive", parsing={"type": int, "nargs": "+"}),
    "late_after_hours": Option(
        "hours after which a delivery is too late", parsing={"type": int}
    ),
    "experiment": Option(
        f"one of {', '.join(PRESETS)}, with any changes: long,negative_ratio=10,trees=50",
        parsing={"type": parse_experiment},
    ),
    "fan_out": Option(
        "repeat an action once per purchase",
        parsing={"action": argparse.BooleanOptionalAction},
    ),
    "dedupe": Option(
        "count a repeated action once",
        parsing={"action": argparse.BooleanOptionalAction},
    ),
    "rescore": Option(
        "replace days that are already scored", parsing={"action": "store_true"}
    ),
}


def count_days(
    log: DataFrame, catalog: DataFrame, output_dir: str, days: list[date] | None = None
) -> None:
    """Aggregate the behaviour log into the `daily_counts` store."""
    DailyCountsStore(log.sparkSession, output_dir).rebuild(log, catalog, days)


def merge_feed(deliveries: DataFrame, catalog: DataFrame, output_dir: str) -> None:
    """Merge new, late-arriving and redelivered actions into the `daily_counts` store."""
    DailyCountsStore(catalog.sparkSession, output_dir).merge_feed(deliveries, catalog)


def restate_counts(
    log: DataFrame,
    catalog: DataFrame,
    updates: DataFrame,
    output_dir: str,
    deliveries: DataFrame | None = None,
) -> None:
    """Restate the `daily_counts` store after catalogue updates. Requires the deliveries if merge-feed has run."""
    DailyCountsStore(log.sparkSession, output_dir).restate(
        log, catalog, updates, deliveries
    )


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a named query and show its first rows, or write the result to the output directory under the query name."""
    result_df = get_queries_by_name()[query](spark, data_dir)
    if output_dir:
        write_table(result_df, f"{output_dir}/{query}")
    else:
        result_df.show()


def list_queries() -> None:
    """Print the name and summary of each query."""
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(query).splitlines()[0]}"
            for name, query in get_queries_by_name().items()
        )
    )


COMMANDS: dict[str, Callable] = {
    "load-behavior-files": ingest.load_behavior_files,
    "load-catalog-files": ingest.load_catalog_files,
    "import-saved-runs": ingest.import_saved_runs,
    "screen-log": ingest.screen_log,
    "restrict-log": ingest.store_restricted_log,
    "daily-counts": count_days,
    "merge-feed": merge_feed,
    "merge-catalog-updates": corrections.merge_catalog_updates,
    "restate-counts": restate_counts,
    "relabel-examples": corrections.relabel_examples,
    "prepare-from-files": prepare.prepare_from_files,
    "prepare-datasets": prepare.prepare_datasets,
    "datasets-from-counts": prepare.datasets_from_counts,
    "training-table": prepare.write_training_table,
    "candidate-table": prepare.write_candidate_table,
    "experiment-tables": prepare.write_experiment_tables,
    "backfill": prepare.backfill_training_table,
    "event-labels": prepare.save_event_labels,
    "sample": experiments.write_samples,
    "predict": predict.predict_from_log,
    "predict-from-counts": predict.predict_from_counts,
    "predict-from-day-rows": predict.predict_from_day_rows,
    "predict-from-prepared": predict.predict_from_prepared,
    "predict-from-csv": predict.predict_from_csv,
    "run-night": cycle.run_night,
    "deploy-model": nightly.deploy_model,
    "score-days": nightly.score_days,
    "sweep-ratios": experiments.sweep_sampling_ratios,
    "walk-forward": experiments.walk_forward,
    "backtest-history": experiments.backtest_history_model,
    "cold-pairs": experiments.propose_cold_pairs,
    "backtest-cold-pairs": experiments.backtest_cold_pairs,
    "stream-restricted-log": jobs.extend_restricted_log,
    "stream-daily-counts": jobs.keep_daily_counts,
    "stream-window-features": jobs.keep_window_features,
    "stream-event-labels": jobs.keep_event_labels,
    "stream-open-carts": jobs.keep_open_carts,
    "stream-feed-health": jobs.keep_feed_health,
    "stream-scores": jobs.keep_scores,
    "run": run_query,
    "list": list_queries,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Next-day purchase prediction on Spark."
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow quoted line breaks in CSV inputs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if option := OPTIONS.get(parameter.name):
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, help=option.help, **option.parsing
                )
        if signature.return_annotation is StreamJob:
            subparser.add_argument(
                "--every", help='interval to keep running at, such as "10 minutes"'
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args["command"]]
    parameters = inspect.signature(job).parameters
    spark = build_session(f"cartcast {args['command']}") if parameters else None
    inputs = Inputs(spark, args.get("output_dir"), args["multi_line"])
    provided_options = {
        name: value
        for name, value in args.items()
        if name in OPTIONS and value is not None
    }
    job_kwargs = {"spark": spark, "multi_line": inputs.multi_line}
    job_kwargs |= {
        name: OPTIONS[name].load(inputs, value)
        for name, value in provided_options.items()
    }
    result = job(
        **{name: value for name, value in job_kwargs.items() if name in parameters}
    )
    if isinstance(result, StreamJob):
        result.run(args["every"])
