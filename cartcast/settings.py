"""Feature, model and experiment configuration, including the production presets."""

from dataclasses import dataclass
from datetime import date

from cartcast.days import days_before
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS

LOOKBACK_DAYS = 3
SEED = 42
HOLDOUT_FRACTION = 0.3
MAX_CATEGORIES = 20

# A user-item pair with this many purchases in its lookback window is treated as reseller activity.
TRAINING_PURCHASE_CAP = 20
SCORING_PURCHASE_CAP = 5


@dataclass(frozen=True)
class FeatureWeights:
    """Weights of view, favourite, cart and purchase events in t1..t4 and in the intent score t5."""

    counts: tuple[int, ...] = (1, 2, 2, 1)
    intent: tuple[int, ...] = (1, 2, 3, -1)


FEATURE_WEIGHTS = FeatureWeights()


@dataclass(frozen=True)
class GBTConfig:
    """Configuration for a gradient-boosted tree model.

    Inputs with at most `max_categories` distinct values are categorical; None disables label and input
    indexing. `unseen_category` is "keep" to score values not seen in training, or "skip" to drop their rows.
    """

    trees: int = 30
    depth: int = 3
    step: float = 0.1
    seed: int = SEED
    inputs: tuple[str, ...] = tuple(FEATURE_COLUMNS)
    weights: FeatureWeights = FEATURE_WEIGHTS
    max_categories: int | None = MAX_CATEGORIES
    unseen_category: str = "keep"


SMALL_GBT_CONFIG = GBTConfig()
LARGE_GBT_CONFIG = GBTConfig(trees=100, depth=6)
COUNT_GBT_CONFIG = GBTConfig(
    trees=100, depth=3, seed=10, inputs=tuple(COUNT_COLUMNS), max_categories=None
)


@dataclass(frozen=True)
class ExperimentConfig:
    """Configuration for building training examples and scoring candidates from the log, and for the model.

    Training examples are pooled over the `pooled_days` days before the target day.
    """

    pooled_days: int = 1
    lookback: int = LOOKBACK_DAYS
    scoring_lookback: int = LOOKBACK_DAYS
    training_cap: int = TRAINING_PURCHASE_CAP
    scoring_cap: int = SCORING_PURCHASE_CAP
    negative_ratio: int = 10
    holdout_share: float = HOLDOUT_FRACTION
    seed: int = SEED
    boosting: GBTConfig = SMALL_GBT_CONFIG

    def label_days(self, target_day: date) -> list[date]:
        """Return the days whose purchases provide the training labels."""
        return days_before(target_day, self.pooled_days)

    def input_days(self, target_day: date) -> list[date]:
        """Return the log days needed to build examples and candidates. All precede the target day."""
        return days_before(
            target_day, max(self.pooled_days + self.lookback, self.scoring_lookback)
        )


NIGHTLY = ExperimentConfig()
SHORT_WINDOW = ExperimentConfig(pooled_days=2)
LONG_WINDOW = ExperimentConfig(
    lookback=5, scoring_lookback=4, negative_ratio=20, boosting=LARGE_GBT_CONFIG
)
