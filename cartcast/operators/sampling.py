"""Deterministic class rebalancing, holdout splits and folds, independent of input order and partitioning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import uniform_draw
from cartcast.operators.ordering import number_rows, slice_by_uniform_draw
from cartcast.schema import PAIR_KEY
from cartcast.session import materialize
from cartcast.settings import HOLDOUT_FRACTION, SEED, ExperimentConfig

FOLDS = 5


class ClassSizes(NamedTuple):
    positives: int
    negatives: int

    def negative_share(self, ratio: int) -> float:
        """Return the sampling fraction that leaves `ratio` negatives per positive."""
        return (
            min(1.0, ratio * self.positives / self.negatives) if self.negatives else 1.0
        )


def count_classes(examples: DataFrame, *keys: str) -> DataFrame:
    """Count `positives` and `negatives`, optionally grouped by `keys`."""
    label = F.col("label")
    return examples.groupBy(*keys).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )


def downsample_negatives(
    examples: DataFrame,
    ratios: Sequence[int],
    keys: Sequence[str] = PAIR_KEY,
    seed: int = SEED,
) -> DataFrame:
    """For each `ratio`, keep all positives and sample about that many negatives per positive.

    `keys` identify an example. All ratios share one random draw, so a larger sample contains the smaller ones.
    The examples are counted first, so materialize them if they are expensive to compute.
    """
    class_sizes = ClassSizes(*count_classes(examples).first())
    draw = F.when(F.col("label") == 1, -1.0).otherwise(
        uniform_draw("sample", seed, keys)
    )
    ratio_tags = [
        F.when(draw < class_sizes.negative_share(ratio), ratio) for ratio in ratios
    ]
    tagged = examples.select(F.explode(F.array(*ratio_tags)).alias("ratio"), "*")
    return tagged.filter(F.col("ratio").isNotNull())


def rebalance(examples: DataFrame, experiment: ExperimentConfig) -> DataFrame:
    """Downsample negatives to the experiment's ratio. Examples are keyed by `label_day` and pair."""
    keys = ["label_day", *PAIR_KEY]
    return downsample_negatives(
        materialize(examples), [experiment.negative_ratio], keys, experiment.seed
    ).drop("ratio")


def split_examples(
    examples: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `side`, either "fit" or "holdout". The split is by pair, so no pair appears in both sets."""
    is_holdout = uniform_draw("holdout", seed, PAIR_KEY) < holdout_fraction
    return examples.withColumn("side", F.when(is_holdout, "holdout").otherwise("fit"))


def assign_folds(
    examples: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str] = ("label",),
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign `fold` round-robin in random order within each stratum, so its fold sizes differ by at most one row.

    `keys` identify an example. The examples are read twice, so materialize them if they are expensive to compute.
    """
    draw = uniform_draw("fold", seed, keys)
    numbered = number_rows(
        slice_by_uniform_draw(examples, draw), strata, [draw, *keys], "fold"
    )
    return numbered.withColumn("fold", ((F.col("fold") - 1) % folds).cast("int"))
