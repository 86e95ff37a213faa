"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a
logarithmic number of iterations even on long paths, and never collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup
from cartcast.session import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `raw_edges_df` has two columns, the endpoints of undirected edges. Duplicate edges and self-loops are allowed.
    """
    endpoint_cols = raw_edges_df.columns
    edges_df = raw_edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees_df.filter(
        (F.col("degree") > 1) & (F.col("points_down") == 1)
    ).isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = lookup(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
