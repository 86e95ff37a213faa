"""Read and write submissions: one CSV file of predicted pairs, sorted by user and item, with a header and CRLF."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.examples import predicted_pairs
from cartcast.operators.frames import union_all
from cartcast.operators.ordering import number_rows
from cartcast.schema import PAIR_KEY, build_ddl
from cartcast.sources.folders import Folder

LINE_END = "\r\n"
LINES_PER_CHUNK = 4096


def write_submission(
    scored_df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    header: bool = True,
    overwrite: bool = False,
) -> None:
    """Write the pairs with `prediction` > 0, partitioned by the ID columns `by`, with one file per partition.

    A submission with no positive predictions contains only the header. Pairs are deduplicated, sorted and
    formatted in parallel; the task that writes a file only concatenates preformatted chunks of text.
    """
    folder = Folder(scored_df.sparkSession, path)
    if not overwrite and folder.exists():
        raise FileExistsError(f"{path} already exists")
    folder.require_only(f"{by[0]}=" if by else "part-")
    chunks_df = _format_csv_chunks(predicted_pairs(scored_df, *by), by)
    if header:
        headers_df = scored_df.groupBy(*by).agg(
            F.lit(-1).alias("_chunk"), F.lit(",".join(PAIR_KEY)).alias("_lines")
        )
        chunks_df = union_all(chunks_df, headers_df)
    partitioned_df = chunks_df.repartition(*by) if by else chunks_df.repartition(1)
    sorted_df = partitioned_df.sortWithinPartitions(*by, "_chunk").select(*by, "_lines")
    writer = sorted_df.write.mode("overwrite" if overwrite else "error").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*by).text(path, lineSep=LINE_END)
    _rename_parts_to_csv(folder, by)


def _rename_parts_to_csv(folder: Folder, by: Sequence[str]) -> None:
    """Rename `.txt` part files to `.csv`. Spark's text writer is the only one that preserves preformatted lines."""
    for name in folder.entries():
        if by and name.startswith(f"{by[0]}="):
            _rename_parts_to_csv(folder / name, by[1:])
        elif name.startswith("part-"):
            folder.rename(name, name.replace(".txt", ".csv"))


def _format_csv_chunks(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort pairs and format them as bounded-size chunks of CSV `_lines`, with `_chunk` increasing in file order."""
    sorted_df = pairs_df.repartitionByRange(*by, *PAIR_KEY).sortWithinPartitions(
        *by, *PAIR_KEY
    )
    lines = F.transform(
        F.sort_array(F.collect_list(F.struct(*PAIR_KEY))),
        lambda pair: F.concat_ws(
            ",",
            *[F.coalesce(pair[name].cast("string"), F.lit("")) for name in PAIR_KEY],
        ),
    )
    return (
        sorted_df.withColumn(
            "_chunk", F.floor(F.monotonically_increasing_id() / LINES_PER_CHUNK)
        )
        .groupBy(*by, "_chunk")
        .agg(F.array_join(lines, LINE_END).alias("_lines"))
    )


def read_submission(
    spark: SparkSession, path: str, by: Sequence[str] = (), header: bool = True
) -> DataFrame:
    """Read submission pairs with their `line_no`. Each file block is numbered by a separate task."""
    pairs_df = spark.read.csv(
        path, build_ddl([*PAIR_KEY, *by], "bigint"), header=header
    )
    block_start = F.col("_metadata.file_block_start")
    offset = F.monotonically_increasing_id()
    indexed_df = pairs_df.select(
        "*", block_start.alias("_slice"), offset.alias("offset")
    )
    return number_rows(indexed_df, by, ["offset"], "line_no").select(
        *by, *PAIR_KEY, "line_no"
    )
