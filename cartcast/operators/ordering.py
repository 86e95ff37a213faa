"""Running totals, row numbering and row replication for groups too large for one task.

A window over a whole group sorts that group in a single task. Here each group is split into ordered slices that
are summed independently, and only one row per slice is needed to compute the offsets between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import materialize, get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows by `keys` and `order_by` into slices of similar size.

    The range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def slice_by_uniform_draw(df: DataFrame, draw: Column) -> DataFrame:
    """Bucket rows into slices by a uniform draw, which balances them without scanning the data."""
    return df.withColumn("_slice", F.floor(draw * get_shuffle_partitions(df)))


def running_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` (including the current row) and `total_<name>` for each measure, grouped by `keys`.

    `sliced` must come from a `slice_by_*` function using the same ordering, which must have no ties.
    """
    keyed = sliced.withColumn("_cell", F.struct(*keys, "_slice"))
    group_window = Window.partitionBy(*keys)
    slice_window = group_window.orderBy("_slice")
    offsets = (
        keyed.groupBy("_cell", *keys, "_slice")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_cell",
            *[
                (F.sum(name).over(slice_window) - F.col(name)).alias(f"running_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    row_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(measure).over(row_window)
        for name, measure in measures.items()
    }
    return (
        keyed.join(offsets, "_cell").withColumns(running_cols).drop("_cell", "_slice")
    )


def number_rows(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`."""
    numbered = running_totals(sliced, keys, order_by, {"rows": F.lit(1)})
    return numbered.withColumnRenamed("running_rows", output_col).drop("total_rows")


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row `count_col` times, numbering the copies from 1 in `index_col`.

    Rows with very large counts are first split into chunks that are exploded across tasks. The input is read twice,
    so materialize it if it is expensive to compute.
    """
    count, start = F.col(count_col), F.col("_start")
    single_chunk = df.filter(count.between(1, COPIES_PER_CHUNK)).withColumn(
        "_start", F.lit(1)
    )
    # Chunks are tiny until exploded, so Spark would coalesce them without an explicit partition count.
    multi_chunk = (
        df.filter(count > COPIES_PER_CHUNK)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), count, F.lit(COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df), *df.columns, "_start")
    )
    indices = F.sequence(start, F.least(start + COPIES_PER_CHUNK - 1, count))
    return (
        single_chunk.unionByName(multi_chunk)
        .withColumn(index_col, F.explode(indices))
        .drop("_start", count_col)
    )
