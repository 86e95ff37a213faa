"""General-purpose DataFrame helpers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row regardless of downstream operations.

    Catalyst inlines a projection's expressions during predicate pushdown, so a string would be parsed
    again for every predicate on the parsed value. Generator output columns are not inlined.
    """
    alias_to_name = {f"_costly_{name}": name for name in columns}
    values = F.struct(
        *[columns[name].alias(alias) for alias, name in alias_to_name.items()]
    )
    result = (
        df.select("*", F.inline(F.array(values)))
        .drop(*columns)
        .withColumnsRenamed(alias_to_name)
    )
    return result.select(*dict.fromkeys([*df.columns, *columns]))
