"""Fixed-size sketches that estimate distinct counts and heavy hitters without shuffling the keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.schema import PAIR_KEY
from cartcast.session import get_shuffle_partitions
from cartcast.settings import LOOKBACK_DAYS

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
CARDINALITY_COLUMNS = ("users", "items", "pairs")

# A frequent-items sketch that tracks m keys over n rows has a count error of at most this factor times n / m.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def build_daily_hll_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of users, items and pairs, with one row per day."""
    keys = ("user_id", "item_id", F.xxhash64(*PAIR_KEY))
    sketches = [
        F.hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
        for name, key in zip(CARDINALITY_COLUMNS, keys)
    ]
    return events.groupBy("time_day").agg(*sketches)


def estimate_window_cardinality(
    sketches: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct users, items and pairs in each target day's lookback window, omitting empty windows."""
    target_day = F.explode(
        F.sequence(F.date_add("time_day", 1), F.date_add("time_day", lookback))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in CARDINALITY_COLUMNS
    ]
    return (
        sketches.withColumn("target_day", target_day)
        .groupBy("target_day")
        .agg(*estimates)
    )


def find_heavy_hitters(
    df: DataFrame,
    key_cols: dict[str, str],
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> DataFrame:
    """Find the ids that account for at least `min_share` of all rows. `key_cols` maps each key kind to its column.

    Counts are off by at most `max_error` times the row count, so ids just below the threshold may also be returned.
    Sketches are merged in two stages, so no task has to merge one from every input partition.
    """
    capacity = math.ceil(FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    k = math.ceil(1 / (min_share - 2 * max_error)) + 1
    merge_group = F.spark_partition_id() % math.isqrt(get_shuffle_partitions(df))
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {capacity})").alias(kind)
        for kind, name in key_cols.items()
    ]
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    )
    return (
        df.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(F.count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", list(key_cols), "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(F.sum("all_rows").alias("all_rows"), top_k.alias("top"))
        .select("key_kind", "all_rows", F.inline("top").alias("key_id", "approx_rows"))
        .filter(
            F.col("key_id").isNotNull()
            & (F.col("approx_rows") >= (min_share - max_error) * F.col("all_rows"))
        )
        .drop("all_rows")
    )
