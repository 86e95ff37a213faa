"""Synthetic shop data with one learnable rule: a user who adds an item to the cart buys it the next day."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_log_df, make_catalog_df

ITEM_IDS = range(20)
FIRST_DAY, LAST_DAY = 11, 18

# Enough users that every combination of counts remains after sampling and the holdout split.
USER_IDS = range(8_000)


def generate_synthetic_actions() -> list[tuple]:
    """Generate actions through the day after `LAST_DAY`, including some duplicate and invalid rows."""
    rng = random.Random(3)
    actions = [
        (None, 1, 3, "2014-12-18 10"),
        (1, 1, 9, "2014-12-18 10"),
        (1, 1, 3, "2014-12-18 24"),
    ]
    for user in USER_IDS:
        item, day = rng.choice(ITEM_IDS), rng.randint(FIRST_DAY, LAST_DAY)
        actions += [
            (user, item, 1, f"2014-12-{day} {rng.randrange(4):02}")
            for _ in range(rng.randint(1, 4))
        ]
        if rng.random() < 0.2:
            actions.append((user, item, 2, f"2014-12-{day} 12"))
        if rng.random() < 0.15:
            actions += [
                (user, item, 3, f"2014-12-{day} 20"),
                (user, item, 4, f"2014-12-{day + 1} 08"),
            ]
    return actions


def make_synthetic_log_and_catalog(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the synthetic behavior log and item catalog DataFrames."""
    return make_log_df(spark, *generate_synthetic_actions()), make_catalog_df(
        spark, *ITEM_IDS
    )


def get_pairs_purchased_on(day: int) -> list[tuple]:
    return sorted(
        (user, item)
        for user, item, behavior_type, event_time in generate_synthetic_actions()
        if behavior_type == 4 and f"-{day} " in event_time
    )
