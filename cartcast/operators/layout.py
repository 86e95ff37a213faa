"""Partition events into tasks of bounded size, co-locating all events of each user-item pair.

Aggregating a log during the scan needs a hash table that grows with the file split, and Spark sizes later tasks by
compressed bytes. Here the task count scales with the row count, so a larger log uses more tasks, not more memory.

Events are partitioned by item and shard. Most items have one shard, while hot items are sharded by user. One shuffle
thus serves the join with a large catalogue and every later aggregation or window keyed by `keys_with_shard`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import HOT_KEY_SAMPLE, Dimension, hot_hashes
from cartcast.schema import PAIR_KEY
from cartcast.session import (
    materialize,
    estimate_num_partitions,
    get_shuffle_partitions,
    create_small_df,
)

COPIES_COLUMN = "_copies"
SHARD_COLUMN = "_shard"

# Several shards can hash to the same task, so each must be well below a task's share of the log.
SHARDS_PER_TASK = 8


def keys_with_shard(df: DataFrame, keys: list[str]) -> list[str]:
    """Append the shard column, if present, to `keys`, which must include the pair key.

    Each pair belongs to one shard, so no group is split.
    """
    return [*keys, SHARD_COLUMN] if SHARD_COLUMN in df.columns else keys


@dataclass(frozen=True)
class PairLayout:
    """The partitioning scheme for the pairs in a log. It affects only row placement, never results."""

    n_tasks: int
    hot_items: dict[int, int]
    hot_pairs: list[int]

    @classmethod
    def of(cls, log: DataFrame) -> "PairLayout":
        """Build a layout by counting and sampling `log` in one scan."""
        flagged = log.withColumn("is_drawn", F.rand(seed=0) < HOT_KEY_SAMPLE)
        in_sample = F.col("is_drawn")
        # Null the ids of unsampled rows so they collapse into a single count, aggregated before the shuffle.
        counts = materialize(
            flagged.groupBy(
                in_sample, *[F.when(in_sample, log[key]).alias(key) for key in PAIR_KEY]
            ).count()
        )
        n_tasks = estimate_num_partitions(counts, "count")
        sample = counts.filter(in_sample)
        n_shards = max(n_tasks, get_shuffle_partitions(log)) * SHARDS_PER_TASK
        hot_items = (
            hot_hashes(sample, ["item_id"], n_shards, "count") if n_tasks > 1 else {}
        )
        return cls(
            n_tasks,
            hot_items,
            list(hot_hashes(sample, PAIR_KEY, n_tasks, "count")) if hot_items else [],
        )

    def gather_events(self, events: DataFrame) -> DataFrame:
        """Shard and repartition events so each pair is in one task. `_copies` is the number of input rows per row.

        A pair has at most 96 distinct events a day, so only duplicates can make it fill a task. Those are aggregated
        before repartitioning.
        """
        projected = events.select(*PAIR_KEY, "behavior_type", "event_hour")
        weighted = projected.withColumn(COPIES_COLUMN, F.lit(1))
        if self.hot_pairs:
            is_hot = F.xxhash64(*PAIR_KEY).isin(self.hot_pairs)
            hot_counts = (
                projected.filter(is_hot)
                .groupBy(projected.columns)
                .agg(F.count("*").alias(COPIES_COLUMN))
            )
            weighted = weighted.filter(~is_hot).unionByName(hot_counts)
        shard = F.pmod(F.xxhash64("user_id"), F.col("_shards")).alias(SHARD_COLUMN)
        partitioned = self._deal(
            self._with_shard_count(weighted).select(*weighted.columns, shard)
        )
        return partitioned.withColumn("time_day", F.col("event_hour").cast("date"))

    def restrict(self, summary: DataFrame, items: Dimension) -> DataFrame:
        """Semi-join an aggregate of the `gather_events` output to `items`, shuffling only the items."""
        shard = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias(
            SHARD_COLUMN
        )
        item_shards = self._deal(
            self._with_shard_count(items.table).select("item_id", shard)
        )
        return summary.join(
            item_shards.hint(items.shuffled_join_hint(self.n_tasks)),
            ["item_id", SHARD_COLUMN],
            "left_semi",
        )

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        shard_counts = F.broadcast(
            create_small_df(
                df.sparkSession, self.hot_items.items(), "_key bigint, _shards bigint"
            )
        )
        return (
            df.withColumn("_key", F.xxhash64("item_id"))
            .join(shard_counts, "_key", "left")
            .fillna(1, "_shards")
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_tasks, "item_id", SHARD_COLUMN)
