"""Line-based readers for landed text files, stored either in a directory or in an archive table.

`names()` returns each `file_name`. `lines()` returns every non-empty line with a `position` that orders it within
its file. `records(columns)` returns the lines after a file's header, each with that header's `layout`. `digest()`
returns a checksum that changes whenever a file is added, removed or rewritten.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup
from cartcast.session import materialize
from cartcast.sources.digests import compute_table_checksum

LINES_PER_CHUNK = 2_000
FILES_PER_GROUP = 10_000
GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def _layout(header: Column, columns: Sequence[str]) -> Column:
    """Build a struct of the header's field count (`width`) and each column's 1-based index, or 0 if absent."""
    header_fields = F.split(header, ",")
    column_indexes = [
        F.array_position(header_fields, name).cast("int").alias(name)
        for name in columns
    ]
    return F.struct(F.array_size(header_fields).alias("width"), *column_indexes).alias(
        "layout"
    )


@dataclass(frozen=True)
class ArchivedFiles:
    """Files stored as rows of (file_name, file_text)."""

    files: DataFrame

    def names(self) -> DataFrame:
        return self.files.select("file_name")

    def digest(self) -> str:
        return compute_table_checksum(self.files.select("file_name", "file_text"))

    def without(self, excluded_df: DataFrame) -> Iterator["ArchivedFiles"]:
        """Yield the files whose `file_name` is not in `excluded_df`, as a single group."""
        yield ArchivedFiles(lookup(self.files, excluded_df, ["file_name"], "left_anti"))

    def lines(self) -> DataFrame:
        return self._lines_with_layout([]).drop("layout")

    def records(self, columns: Sequence[str]) -> DataFrame:
        return (
            self._lines_with_layout(columns)
            .filter(F.col("position") > 0)
            .drop("position")
        )

    def _lines_with_layout(self, columns: Sequence[str]) -> DataFrame:
        """Explode files into lines. File sizes are skewed, so repartition by chunk before any line is parsed."""
        lines = F.array_remove(F.split("file_text", r"\r?\n"), "")
        chunk_starts = F.sequence(
            F.lit(0), F.array_size("lines"), F.lit(LINES_PER_CHUNK)
        )
        chunks_df = (
            self.files.select("file_name", lines.alias("lines"))
            .select("*", _layout(F.get("lines", 0), columns))
            .select("*", F.explode(chunk_starts).alias("start"))
            .withColumn("lines", F.slice("lines", F.col("start") + 1, LINES_PER_CHUNK))
            .repartition("file_name", "start")
        )
        exploded_df = chunks_df.select(
            "file_name",
            "layout",
            "start",
            F.posexplode("lines").alias("offset", "line"),
        )
        return exploded_df.select(
            "file_name",
            "layout",
            (F.col("start") + F.col("offset")).alias("position"),
            "line",
        )


@dataclass(frozen=True)
class FolderFiles:
    """Files under `paths`, identified by their full path. Large files are split across tasks."""

    spark: SparkSession
    paths: Sequence[str]

    def names(self) -> DataFrame:
        return self._listing().select("file_name")

    def digest(self) -> str:
        return compute_table_checksum(self._listing())

    def without(self, excluded_df: DataFrame) -> Iterator["FolderFiles"]:
        """Yield the files whose `file_name` is not in `excluded_df`, in bounded groups. Only the listing is read."""
        remaining_files = materialize(
            self.names().join(excluded_df, "file_name", "left_anti")
        ).toLocalIterator()
        while group := list(islice(remaining_files, FILES_PER_GROUP)):
            yield FolderFiles(
                self.spark, [path.translate(GLOB_ESCAPES) for (path,) in group]
            )

    def lines(self) -> DataFrame:
        text_df = self.spark.read.text(list(self.paths), lineSep="\n")
        position = F.struct(
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("offset"),
        )
        line = F.regexp_replace("value", r"\r\z", "").alias("line")
        return text_df.select(
            self._file_name(), position.alias("position"), line
        ).filter(F.col("line") != "")

    def records(self, columns: Sequence[str]) -> DataFrame:
        lines_df = self.lines()
        headers_df = lines_df.groupBy("file_name").agg(
            F.min(F.struct("position", "line")).alias("header")
        )
        layouts_df = materialize(
            headers_df.select("*", _layout(F.col("header.line"), columns))
        )
        joined_df = lookup(lines_df, layouts_df, ["file_name"])
        return joined_df.filter(F.struct("position", "line") != F.col("header")).select(
            "file_name", "layout", "line"
        )

    def _listing(self) -> DataFrame:
        files_df = self.spark.read.format("binaryFile").load(list(self.paths))
        return files_df.select(self._file_name(), "length", "modificationTime")

    @staticmethod
    def _file_name() -> Column:
        """Decode the file path. Spark URL-encodes paths but leaves `+` as a literal character."""
        return F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        ).alias("file_name")


LandedFiles = ArchivedFiles | FolderFiles
