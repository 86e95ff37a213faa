"""Parquet tables written in numbered batches, such as file loads or streaming micro-batches.

Each batch has its own partition directory. Rewriting a batch overwrites it and readers only see completed
batches, so a restart neither loses nor duplicates rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.session import create_small_df
from cartcast.sources.folders import Folder
from cartcast.sources.tables import conform_to_schema, build_overwrite_writer

BATCHES_PER_SNAPSHOT = 100
LAYOUT_FILE = "_layout.json"


class BatchTable:
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def batches(self, after: int = -1) -> list[int]:
        """Return the completed batch IDs greater than `after`, in ascending order."""
        batch_ids = sorted(map(int, self.folder.partition_values("batch_id")))
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id > after and self._batch_folder(batch_id).is_finished()
        ]

    def next_batch(self) -> int:
        """Return the ID that follows the last completed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        target = self._batch_folder(batch_id)
        build_overwrite_writer(
            conform_to_schema(df, self.schema, target.path), self.partition_by
        ).parquet(target.path)
        target.mark_finished()

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return create_small_df(self.spark, [], schema)
        paths = [self._batch_folder(batch_id).path for batch_id in batch_ids]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return conform_to_schema(df, schema, self.folder.path)

    def read(self) -> DataFrame:
        """Read all completed batches."""
        return self.read_batches(self.batches()).drop("batch_id")

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, so its cost is independent of table size, and `read` selects the
    latest version of each key. A full snapshot is written every `snapshot_every` batches; earlier changes
    and snapshots are no longer read after that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.folder = Folder(spark, path)
        self.keys = keys
        self.snapshot_every = snapshot_every
        self.changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, is_deleted boolean"
        )
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored schema and keys."""
        return cls(
            spark, path, **json.loads(Folder(spark, path).read_text(LAYOUT_FILE))
        )

    def upsert(
        self, df: DataFrame, batch_id: int, delete_where: Column | bool = False
    ) -> None:
        """Upsert rows by key, writing tombstones for those that match `delete_where`.

        Batch IDs must start at 0, and keys must be unique within a batch.
        """
        if batch_id == 0:
            self.folder.write_text(
                LAYOUT_FILE,
                json.dumps({"schema": self.snapshots.schema, "keys": self.keys}),
            )
        self.changes.write(
            df.withColumn("is_deleted", F.lit(delete_where).eqNullSafe(True)), batch_id
        )
        if len(self._current_batches()[1]) >= self.snapshot_every:
            self.snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys."""
        snapshot_ids, change_ids = self._current_batches()
        snapshot_df = self.snapshots.read_batches(snapshot_ids)
        versions_df = snapshot_df.withColumn("is_deleted", F.lit(False)).unionByName(
            self.changes.read_batches(change_ids)
        )
        # Keys are unique within a batch, so deduplicating before the shuffle would remove almost no rows.
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        )
        latest_df = (
            versions_df.repartition(*self.keys)
            .withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
        )
        return latest_df.filter(~F.col("is_deleted")).select(
            snapshot_df.drop("batch_id").columns
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self.snapshots.batches()[-1:]
        return snapshot_ids, self.changes.batches(after=max(snapshot_ids, default=-1))
