"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step aggregates with map-side combining and joins against the materialized result, so adaptive query execution
can split partitions skewed by high-degree nodes. No step adds edges or collects a node's neighbours in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tillcast.sources.storage import materialize


def _materialize_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(edges.distinct(), "edges")


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own."""
    node = col("node")
    root = col("root")
    min_root = col("lowest")
    edges = _materialize_edges(pairs, col(src_col), col(dst_col))
    while True:
        endpoints = edges.select(explode(array(node, root)).alias("end"), root)
        n_roots = count_if(col("end") != root)
        is_root = F.max((col("end") == root).cast("int"))
        node_stats = endpoints.groupBy("end").agg(
            F.min(root).alias("lowest"), (n_roots + is_root).alias("roles")
        )
        unconverged = materialize(node_stats.where(col("roles") > 1), "unsettled")
        if unconverged.isEmpty():
            return edges
        edges = _materialize_edges(
            edges.join(unconverged, root == col("end"), "left"),
            node,
            coalesce(min_root, root),
        )
        multi_root_nodes = (
            edges.groupBy(node)
            .agg(F.min(root).alias("lowest"), count("*").alias("n"))
            .where(col("n") > 1)
        )
        edges = edges.join(materialize(multi_root_nodes, "forks"), "node", "left")
        edges = _materialize_edges(
            edges, root, when(root > min_root, min_root).otherwise(node)
        )
