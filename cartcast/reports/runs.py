"""Reports that compare past runs with the ground truth and with each other.

`runs` has one row per `run_id` with its `target_day`, and `predictions` holds their output. A run's predicted
pairs are the distinct user-item pairs it predicts will be purchased. Predictions whose `run_id` is not in `runs`
are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import purchase_metrics
from cartcast.operators.counts import distinct_days
from cartcast.operators.events import catalog_events
from cartcast.operators.examples import predicted_pairs
from cartcast.operators.joins import lookup
from cartcast.schema import PAIR_KEY, PURCHASE
from cartcast.session import materialize


def _get_predicted_pairs_by_run(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    return lookup(
        predicted_pairs(predictions, "run_id"),
        runs.select("run_id", "target_day"),
        ["run_id"],
    )


def evaluate_run_predictions(
    runs: DataFrame, predictions: DataFrame, log: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate each run's predicted pairs against all purchases of catalog items on its target day."""
    target_days = distinct_days(runs, "target_day")
    purchases = catalog_events(
        log.filter(F.col("behavior_type") == PURCHASE), catalog, target_days
    )
    purchased_pairs = materialize(
        purchases.select(F.col("time_day").alias("target_day"), *PAIR_KEY).distinct()
    )
    run_counts = (
        _get_predicted_pairs_by_run(runs, predictions)
        .join(
            purchased_pairs.withColumn("is_hit", F.lit(True)),
            ["target_day", *PAIR_KEY],
            "left",
        )
        .groupBy("run_id")
        .agg(F.count("*").alias("predicted"), F.count("is_hit").alias("hits"))
    )
    daily_purchase_counts = purchased_pairs.groupBy("target_day").agg(
        F.count("*").alias("bought")
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .join(daily_purchase_counts, "target_day", "left")
        .select("run_id", "target_day", "predicted", "bought", "hits")
        .fillna(0)
        .withColumns(
            purchase_metrics(F.col("hits"), F.col("predicted"), F.col("bought"))
        )
    )


def compute_run_agreement(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute shared and exclusive prediction counts and Jaccard similarity between runs with the same target day.

    To avoid a self-join on predictions, predicted pairs are counted by the set of runs that predicted them,
    and only the distinct sets are exploded.
    """
    overlap_counts = materialize(
        _get_predicted_pairs_by_run(runs, predictions)
        .groupBy("target_day", *PAIR_KEY)
        .agg(F.sort_array(F.collect_list("run_id")).alias("pickers"))
        .groupBy("pickers")
        .count()
        .withColumn("run_a", F.explode("pickers"))
        .withColumn(
            "run_b",
            F.explode(F.filter("pickers", lambda run_id: run_id >= F.col("run_a"))),
        )
        .groupBy("run_a", "run_b")
        .agg(F.sum("count").alias("shared_picks"))
    )
    run_counts = (
        overlap_counts.filter(F.col("run_a") == F.col("run_b"))
        .select("run_a", "shared_picks")
        .toDF("run_id", "picks")
    )
    runs_with_counts = runs.join(run_counts, "run_id", "left").select(
        "run_id", "target_day", F.zeroifnull("picks")
    )
    runs_a, runs_b = (
        runs_with_counts.toDF(f"run_{suffix}", "target_day", f"picks_{suffix}")
        for suffix in "ab"
    )
    shared_count = F.zeroifnull("shared_picks")
    only_a = F.col("picks_a") - shared_count
    only_b = F.col("picks_b") - shared_count
    return (
        runs_a.join(runs_b, "target_day")
        .filter(F.col("run_a") < F.col("run_b"))
        .join(overlap_counts, ["run_a", "run_b"], "left")
        .select(
            "run_a",
            "run_b",
            "target_day",
            shared_count.alias("shared_picks"),
            only_a.alias("only_a"),
            only_b.alias("only_b"),
            F.try_divide(shared_count, shared_count + only_a + only_b).alias("jaccard"),
        )
    )


def select_by_majority_vote(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the pairs predicted by more than half of each target day's runs, ignoring runs with no predictions."""
    voting_runs = runs.join(predictions.select("run_id").distinct(), "run_id")
    voter_counts = voting_runs.groupBy("target_day").agg(F.count("*").alias("voters"))
    vote_counts = (
        _get_predicted_pairs_by_run(runs, predictions)
        .groupBy("target_day", *PAIR_KEY)
        .agg(F.count("*").alias("votes"))
    )
    return lookup(vote_counts, materialize(voter_counts), ["target_day"]).filter(
        2 * F.col("votes") > F.col("voters")
    )
