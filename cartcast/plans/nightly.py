"""Nightly batch scoring with a single saved model."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import window_days
from cartcast.models.boosting import PurchaseModel, fit_purchase_model
from cartcast.models.tally import aggregate_examples
from cartcast.operators.counts import count_log_events
from cartcast.operators.examples import experiment_totals, scoring_candidates
from cartcast.operators.sampling import rebalance
from cartcast.schema import SCORE_DDL, TOTALS_DDL
from cartcast.session import materialize
from cartcast.settings import NIGHTLY, ExperimentConfig
from cartcast.sources.day_table import DayTable
from cartcast.sources.folders import Folder

CANDIDATES_FILE = "candidates.json"


@dataclass(frozen=True)
class Deployment:
    """A saved model with the lookback and purchase cap used to select its scoring candidates."""

    model: PurchaseModel
    lookback: int
    cap: int

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "Deployment":
        folder = Folder(spark, output_dir) / "deployment"
        model = PurchaseModel.load(spark, (folder / "model").path)
        return cls(model, **json.loads(folder.read_text(CANDIDATES_FILE)))


def deploy_model(
    log: DataFrame,
    catalog: DataFrame,
    first_target_day: date,
    output_dir: str,
    experiment: ExperimentConfig = NIGHTLY,
) -> Deployment:
    """Load the `deployment` in `output_dir`. If there is none, fit one on the days before `first_target_day`."""
    spark = log.sparkSession
    folder = Folder(spark, output_dir) / "deployment"
    if not folder.is_finished():
        daily = count_log_events(log, catalog, experiment.input_days(first_target_day))
        examples, _ = experiment_totals(daily, first_target_day, experiment)
        model = fit_purchase_model(
            aggregate_examples(rebalance(examples, experiment)), experiment.boosting
        )
        model.save(spark, (folder / "model").path)
        candidate_config = {
            "lookback": experiment.scoring_lookback,
            "cap": experiment.scoring_cap,
        }
        folder.write_text(CANDIDATES_FILE, json.dumps(candidate_config))
        folder.mark_finished()
    return Deployment.load(spark, output_dir)


def score_days(
    log: DataFrame,
    catalog: DataFrame,
    deployment: Deployment,
    target_days: list[date],
    output_dir: str,
    rescore: bool = False,
) -> DataFrame:
    """Score each target day's candidates into `nightly_scores` sequentially, and return those days' scores.

    Completed partitions are skipped unless `rescore` is set, in which case they are overwritten.
    """
    schema = f"target_day date, {TOTALS_DDL}, {SCORE_DDL}"
    scores = DayTable(
        log.sparkSession, f"{output_dir}/nightly_scores", schema, "target_day"
    )
    if pending_days := target_days if rescore else scores.unfinished(target_days):
        daily = materialize(
            count_log_events(
                log, catalog, window_days(pending_days, deployment.lookback)
            )
        )
        for day in pending_days:
            candidates = scoring_candidates(
                daily, day, deployment.lookback, deployment.cap
            )
            scores.replace_days(
                deployment.model.score(candidates).withColumn("target_day", F.lit(day)),
                [day],
            )
    return scores.read(target_days)
