"""End-to-end nightly pipeline: ingest deliveries, retrain, publish predictions and evaluate earlier submissions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import purchase_metrics
from cartcast.models.boosting import fit_purchase_model
from cartcast.models.tally import aggregate_examples
from cartcast.operators.examples import experiment_totals, predicted_pairs
from cartcast.operators.frames import union_all
from cartcast.operators.sampling import rebalance
from cartcast.plans.daily_store import DailyCountsStore
from cartcast.schema import PAIR_KEY, SCORE_DDL, TOTALS_DDL
from cartcast.session import create_small_df
from cartcast.settings import SHORT_WINDOW, ExperimentConfig
from cartcast.sources.day_table import DayTable
from cartcast.sources.folders import Folder
from cartcast.sources.submission import write_submission
from cartcast.sources.tables import write_table


def run_night(
    log: DataFrame,
    deliveries: DataFrame,
    catalog: DataFrame,
    target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = SHORT_WINDOW,
) -> DataFrame:
    """Predict purchases on `target_day` from the log and the deliveries received before it, and return the scores.

    The output directory persists across runs. It contains `daily_counts`, `published_scores` partitioned by target
    day, and `nights/target_day=<day>` with that run's `model`, `submission` and metrics for all earlier
    submissions (`grades`).

    Runs must be in date order. A completed run is never modified, and an interrupted one resumes when rerun.
    """
    spark = log.sparkSession
    runs_root = Folder(spark, output_dir) / "nights"
    store = DailyCountsStore(spark, output_dir)
    schema = f"target_day date, {TOTALS_DDL}, {SCORE_DDL}"
    scores = DayTable(spark, f"{output_dir}/published_scores", schema, "target_day")
    run_dir = runs_root / f"target_day={target_day}"
    if run_dir.is_finished():
        return scores.read([target_day])
    if any(
        run_day > target_day.isoformat()
        for run_day in runs_root.partition_values("target_day")
    ):
        raise ValueError(
            f"{output_dir} already holds deliveries that were not known before {target_day}"
        )
    published_days = sorted(
        map(date.fromisoformat, runs_root.partition_values("target_day", finished=True))
    )
    run_dir.create()

    input_days = experiment.input_days(target_day)
    received_day = F.col("received_at").cast("date")
    store.refresh(log, catalog, input_days if store.holds_whole_log() else None)
    is_new = received_day >= published_days[-1] if published_days else F.lit(True)
    store.merge(deliveries.filter(is_new & (received_day < target_day)), catalog)

    if scores.unfinished([target_day]):
        examples, candidates = experiment_totals(
            store.counts(input_days), target_day, experiment
        )
        model = fit_purchase_model(
            aggregate_examples(rebalance(examples, experiment)), experiment.boosting
        )
        model.save(spark, (run_dir / "model").path)
        scores.replace_days(
            model.score(candidates).withColumn("target_day", F.lit(target_day)),
            [target_day],
        )
    write_submission(
        scores.read([target_day]), (run_dir / "submission").path, overwrite=True
    )
    write_table(
        _evaluate_submissions(
            scores.read(published_days), store.counts(published_days), published_days
        ),
        (run_dir / "grades").path,
    )
    run_dir.mark_finished()
    return scores.read([target_day])


def _evaluate_submissions(
    scores: DataFrame, daily: DataFrame, target_days: list[date]
) -> DataFrame:
    """Evaluate each target day's submitted pairs against all known purchases on that day."""
    predictions = predicted_pairs(scores, "target_day").withColumn(
        "is_picked", F.lit(True)
    )
    purchases = daily.filter(F.col("type_4") > 0).select(
        F.col("time_day").alias("target_day"), *PAIR_KEY, "type_4"
    )
    date_spine = create_small_df(
        scores.sparkSession, [(day,) for day in target_days], "target_day date"
    )
    return (
        union_all(
            predictions.join(purchases, ["target_day", *PAIR_KEY], "full"), date_spine
        )
        .groupBy("target_day")
        .agg(
            F.count("is_picked").alias("predicted"),
            F.count("type_4").alias("bought"),
            F.count_if(F.col("is_picked") & (F.col("type_4") > 0)).alias("hits"),
        )
        .withColumns(
            purchase_metrics(F.col("hits"), F.col("predicted"), F.col("bought"))
        )
    )
