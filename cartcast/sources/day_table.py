"""A plain Parquet table partitioned by day, for incremental loads and corrections."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.counts import distinct_days, select_days
from cartcast.session import create_small_df, with_session_conf
from cartcast.sources.folders import Folder
from cartcast.sources.tables import conform_to_schema, build_overwrite_writer

DAYS_TO_PUBLISH = "days_to_publish"
SOURCES_FILE = "_sources.json"
UNKNOWN_SOURCE = "unknown"

# A task copying existing files touches few days, so keeping a writer open for each avoids sorting rows by day.
# Spark reads this setting both when planning and when executing a write, so it must not change in a shared session.
COPY_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

Transform = Callable[[DataFrame], DataFrame]


class DayTable:
    """A table whose day partitions are overwritten in full and then marked complete, so writes are safe to retry.

    Existing partitions are replaced from a staged copy. If the job is interrupted while publishing that copy,
    the next write republishes it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str = "time_day"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.day_column = day_column
        self._staging = self.folder / "_staging"

    def days(self, finished: bool = False) -> list[date]:
        """Return the stored days in ascending order. A completed partition may be empty."""
        return sorted(
            map(
                date.fromisoformat,
                self.folder.partition_values(self.day_column, finished),
            )
        )

    def unfinished(self, days: Sequence[date]) -> list[date]:
        """Return the subset of `days` whose partitions are missing or incomplete."""
        self.recover()
        return sorted(set(days) - set(self.days(finished=True)))

    def sources(self) -> dict[date, str]:
        """Return the recorded source of each day. Days that had no input are omitted."""
        if not (self.folder / SOURCES_FILE).exists():
            return dict.fromkeys(self.days(), UNKNOWN_SOURCE)
        recorded_sources = json.loads(self.folder.read_text(SOURCES_FILE))
        return {
            date.fromisoformat(day): source for day, source in recorded_sources.items()
        }

    def record_sources(self, sources: Mapping[date, str]) -> None:
        self.folder.write_text(
            SOURCES_FILE,
            json.dumps({str(day): sources[day] for day in sorted(sources)}, indent=0),
        )

    def outdated(self, days: Sequence[date], sources: Mapping[date, str]) -> list[date]:
        """Return the subset of `days` that are missing or whose recorded source differs from `sources`."""
        self.recover()
        stored_days = self.days()
        recorded_sources = {
            day: source for day, source in self.sources().items() if day in stored_days
        }
        return sorted(
            {day for day in days if recorded_sources.get(day) != sources.get(day)}
        )

    def build_days(
        self,
        df: DataFrame,
        days: Sequence[date],
        sources: Mapping[date, str],
        widen: Transform | None = None,
    ) -> None:
        """Run `replace_days` and record `sources`. If interrupted in between, the days are left outdated."""
        other_sources = {
            day: source for day, source in self.sources().items() if day not in days
        }
        self.record_sources(other_sources | dict.fromkeys(days, UNKNOWN_SOURCE))
        self.replace_days(df, days, widen)
        self.record_sources(
            other_sources | {day: sources[day] for day in days if day in sources}
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for `days`, or all partitions by default."""
        paths = [
            self._day_folder(day).path
            for day in self.days()
            if days is None or day in days
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self._conform(
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which must not read from this table."""
        build_overwrite_writer(self._conform(df), [self.day_column]).parquet(
            self.folder.path
        )
        self._mark_finished(self.days())
        self.folder.mark_finished()

    def replace_days(
        self, df: DataFrame, days: Sequence[date], widen: Transform | None = None
    ) -> None:
        """Overwrite only the partitions for `days`, emptying those that have no rows in `df`.

        `widen` adds its derived columns last, so they are neither shuffled nor sorted.
        """
        if widen is None:
            self._replace(self._by_day(self._conform(df), days), days)
        else:
            self._replace(
                self._conform(
                    widen(self._by_day(df, days).sortWithinPartitions(self.day_column))
                ),
                days,
            )

    def update_days(self, days: Sequence[date], transform: Transform) -> None:
        """Rewrite the partitions for `days` by applying `transform` to their existing rows."""
        self.recover()
        self.replace_days(transform(self.read(days)), days)

    def amend_days(
        self,
        days: Sequence[date],
        transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    ) -> None:
        """Like `update_days`, but `transform` returns the unchanged rows and the new rows separately.

        Unchanged rows are copied without a shuffle.
        """
        self.recover()
        unchanged_df, new_df = map(self._conform, transform(self.read(days)))
        self._replace(unchanged_df.union(self._by_day(new_df, days)), days)

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Upsert `df` by `keys`. It is evaluated more than once, so materialize it first if it is expensive."""
        df = self._conform(df)
        days = distinct_days(df, self.day_column)
        self.update_days(
            days,
            lambda existing_df: existing_df.join(df, keys, "left_anti").unionByName(df),
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to its day partitions, overwriting any previous attempt. The schema must have `batch_id`."""
        batch_df = self._conform(df.withColumn("batch_id", F.lit(batch_id))).hint(
            "rebalance", self.day_column
        )
        self._overwrite_partitions(batch_df, [self.day_column, "batch_id"])

    def recover(self) -> None:
        """Complete any staged overwrite that was interrupted during publishing."""
        for attempt in self._staging.partition_values("attempt", finished=True):
            self._publish(self._staging / f"attempt={attempt}")

    def _by_day(self, df: DataFrame, days: Sequence[date]) -> DataFrame:
        return select_days(df, days, self.day_column).hint("rebalance", self.day_column)

    def _replace(self, df: DataFrame, days: Sequence[date]) -> None:
        if not days:
            return
        self.recover()
        if set(days).isdisjoint(self.days()):
            self._write_days(df, days)
            return
        with self._staging.temporary_child("attempt=") as staging_dir:
            with_session_conf(df, COPY_CONF).write.parquet(
                (staging_dir / "rows").path, partitionBy=self.day_column
            )
            staging_dir.write_text(
                DAYS_TO_PUBLISH, " ".join(day.isoformat() for day in days)
            )
            staging_dir.mark_finished()
            self._publish(staging_dir)

    def _publish(self, staging_dir: Folder) -> None:
        manifest = (
            staging_dir.read_text(DAYS_TO_PUBLISH)
            if (staging_dir / DAYS_TO_PUBLISH).exists()
            else ""
        )
        if not manifest:
            return
        days = [date.fromisoformat(iso_date) for iso_date in manifest.split()]
        staged_table = DayTable(
            self.spark, (staging_dir / "rows").path, self.schema, self.day_column
        )
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear the rest explicitly.
        for empty_day in (
            set(days).intersection(self.days()).difference(staged_table.days())
        ):
            build_overwrite_writer(self.read([]).drop(self.day_column)).parquet(
                self._day_folder(empty_day).path
            )
        self._write_days(with_session_conf(staged_table.read(), COPY_CONF), days)
        staging_dir.write_text(DAYS_TO_PUBLISH, "")

    def _write_days(self, df: DataFrame, days: Sequence[date]) -> None:
        self._overwrite_partitions(df, [self.day_column])
        self._mark_finished(days)

    def _overwrite_partitions(
        self, df: DataFrame, partition_columns: list[str]
    ) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, "overwrite", partition_columns
        )

    def _mark_finished(self, days: Sequence[date]) -> None:
        for day in days:
            self._day_folder(day).mark_finished()

    def _day_folder(self, day: date) -> Folder:
        return self.folder / f"{self.day_column}={day.isoformat()}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema, self.folder.path)
