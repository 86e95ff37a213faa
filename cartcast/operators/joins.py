"""Skew-aware joins for keys that may be hot, such as a best-selling item or a crawler's user id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cartcast.session import materialize, get_shuffle_partitions, create_small_df

BROADCAST_BYTES_SETTING = "spark.cartcast.broadcastBytes"
FIELD_BYTES = 8
HOT_KEY_SAMPLE = 0.01

# Defaults used when the broadcast threshold is not configured. A broadcast is built on the driver heap, where it
# takes several times its own size and shares memory with other broadcasts.
DEFAULT_BROADCAST_BYTES = 32 * 2**20
HEAP_PER_BROADCAST_BYTE = 256

# A stream cannot be sampled in advance, so every key gets a fixed number of salts.
STREAM_SALTS = 8

# The Bloom filter is a table of 64-bit cells in which each key sets three bits. The false positive rate is 1% at
# 4 keys per cell; above 24 it is too high for the filter to be worth broadcasting.
BLOOM_CELL_BYTES = 3 * FIELD_BYTES
BLOOM_KEYS_PER_CELL = (4, 24)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "inner",
    few_match: bool = False,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join `rows` to `dimension` without sending all rows of a hot key to one task.

    The dimension's size is estimated first. It is broadcast if it fits within `spark.cartcast.broadcastBytes`;
    otherwise `rows` is sampled and its hot keys are salted. Either side may therefore be read twice, so
    materialize expensive inputs.

    `how` is "inner" or "left", which require unique dimension keys, or "left_semi" or "left_anti", which allow
    duplicates. Set `few_match` on an inner or semi join to apply a Bloom filter before any shuffle.
    Disable `may_be_hot` if each key has only a few rows: `rows` is then read once and not salted.
    """
    sized_dim = (
        Dimension.of_keys if how in ("left_semi", "left_anti") else Dimension.of
    )(dimension, keys)
    candidates = (
        sized_dim.prefilter(rows) if few_match and not sized_dim.is_small else rows
    )
    if may_be_hot or sized_dim.is_small:
        return sized_dim.join(candidates, how)
    table = sized_dim.table.hint(
        sized_dim.shuffled_join_hint(get_shuffle_partitions(rows))
    )
    # A large key set is already deduplicated, so an inner join is equivalent. Spark would run a semi join once per
    # branch of a union.
    return candidates.join(table, keys, "inner" if how == "left_semi" else how)


@dataclass(frozen=True)
class Dimension:
    """A lookup table with size statistics that are computed once and reused across joins."""

    table: DataFrame
    keys: list[str]
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: list[str]) -> "Dimension":
        row_bytes = _estimate_bytes(F.struct("*"), table.schema)
        return cls(
            table,
            keys,
            *table.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
        )

    @classmethod
    def of_keys(cls, table: DataFrame, keys: list[str]) -> "Dimension":
        """Build a key-only dimension, dropping duplicates and nulls only if it is too large to broadcast as is."""
        key_dim = cls.of(table.select(keys), keys)
        return (
            key_dim
            if key_dim.is_small
            else cls.of(materialize(key_dim.table.dropna().distinct()), keys)
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= self._limit

    @property
    def _limit(self) -> int:
        spark = self.table.sparkSession
        heap_budget = (
            spark._jvm.Runtime.getRuntime().maxMemory() // HEAP_PER_BROADCAST_BYTE
        )
        return int(
            spark.conf.get(
                BROADCAST_BYTES_SETTING, str(min(DEFAULT_BROADCAST_BYTES, heap_budget))
            )
        )

    def join(
        self, rows: DataFrame, how: str, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join as in `lookup`. Pass `skewed_like` to detect hot keys from a DataFrame cheaper to read than `rows`."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys = F.broadcast(_hot_keys(skewed_like or rows, self.keys))
        key_hash = F.xxhash64(*self.keys)
        left, right = (
            df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
            for df in (rows, self.table)
        )
        # Salt by input partition, so duplicate rows are spread out and a retried task produces the same salts.
        n_salts = F.coalesce("_salts", F.lit(1))
        left = left.select(
            *rows.columns, F.pmod(F.spark_partition_id(), n_salts).alias("_salt")
        )
        return self._salted_join(left, right, n_salts, how)

    def filter_stream(self, stream: DataFrame, unique_col: str) -> DataFrame:
        """Semi-join a stream to the table, salting by `unique_col` if the table is too large to broadcast."""
        if self.is_small:
            return self.join(stream, "left_semi")
        salted = self.prefilter(stream).withColumn(
            "_salt", F.pmod(F.hash(unique_col), F.lit(STREAM_SALTS))
        )
        return self._salted_join(salted, self.table, F.lit(STREAM_SALTS), "left_semi")

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Drop most unmatched rows without a shuffle, if a Bloom filter can be broadcast. All matches are kept."""
        return self._bloom_join(rows, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches without a shuffle."""
        join = self.join if self.is_small else self._bloom_join
        return join(rows, "left_semi"), join(rows, "left_anti")

    def shuffled_join_hint(self, partitions: int) -> str:
        """Choose the join hint for a partition count. A hash join avoids a sort if a table partition fits in memory."""
        return "shuffle_hash" if self.n_bytes <= self._limit * partitions else "merge"

    def _bloom_join(self, rows: DataFrame, how: str) -> DataFrame:
        min_keys_per_cell, max_keys_per_cell = BLOOM_KEYS_PER_CELL
        n_cells = min(
            self.n_rows // min_keys_per_cell + 1, self._limit // BLOOM_CELL_BYTES
        )
        if self.n_rows >= max_keys_per_cell * n_cells:
            return rows if how == "left_semi" else rows.limit(0)
        hashed = F.xxhash64(*self.keys)
        cell_index = F.pmod(F.shiftright(hashed, 18), F.lit(n_cells))
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.shiftright(hashed, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6, 12)
        )
        bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_filter = self.table.groupBy(cell_index.alias("_cell")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        might_contain = (cell_index == F.col("_cell")) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return rows.join(F.broadcast(bloom_filter), might_contain, how)

    def _salted_join(
        self, salted_rows: DataFrame, table: DataFrame, n_salts: Column, how: str
    ) -> DataFrame:
        replicated = table.select(
            *self.table.columns,
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
        )
        strategy = self.shuffled_join_hint(get_shuffle_partitions(table))
        return salted_rows.join(
            replicated.hint(strategy), [*self.keys, "_salt"], how
        ).drop("_salt")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: one word plus any variable-length or nested data."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value).cast("long") * FIELD_BYTES
    elif data_type.typeName() in ("array", "map"):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return F.lit(FIELD_BYTES).cast("long")
    return F.zeroifnull(payload_bytes).cast("long") + FIELD_BYTES


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    salt_counts = hot_hashes(rows, keys, get_shuffle_partitions(rows))
    return create_small_df(
        rows.sparkSession, salt_counts.items(), "_key bigint, _salts int"
    )


def hot_hashes(
    rows: DataFrame, keys: list[str], partitions: int, weight: str | None = None
) -> dict[int, int]:
    """Map the `xxhash64` of each key that exceeds one partition's share of rows to the number of partitions it needs.

    There are always fewer such keys than `partitions`, which bounds the result. It is estimated from a sample and
    affects only a job's partitioning, never its output. If `rows` is already an aggregated sample, `weight`
    names the column holding the row counts.
    """
    if partitions == 1:
        return {}
    key_hash = F.xxhash64(*keys).alias("_key")
    if weight is None:
        key_counts = (
            rows.select(key_hash).sample(HOT_KEY_SAMPLE, seed=0).rollup("_key").count()
        )
    else:
        key_counts = (
            rows.select(key_hash, weight)
            .rollup("_key")
            .agg(F.sum(weight).alias("count"))
        )
    top_keys = key_counts.orderBy(F.desc("count")).limit(partitions + 1).collect()
    counts = dict(top_keys)
    total = counts.pop(None, 0)
    salt_counts = {
        key: -(-count * partitions // total) for key, count in counts.items()
    }
    return {key: n_salts for key, n_salts in salt_counts.items() if n_salts > 1}
