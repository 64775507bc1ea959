"""Connected components using alternating large-star and small-star steps.

Each step is an aggregation and a join, so no task collects a node's adjacency list. The number of
iterations is logarithmic in the component size. See Kiveris et al., SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import join_lookup, materialise_stage


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined_df = join_lookup(edges_df, F.col("parent"), _min_parents(edges_df), "least")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = join_lookup(
        edges_df, F.col("node"), _min_parents(edges_df), "least", "inner"
    )
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) as (node, is_child)"
    )
    is_non_leaf_child = (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy("node").agg(is_non_leaf_child).where("tangled").count()
        == 0
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Compute ``node, component`` assignments from a two-column edge list.

    Each component is identified by its minimum node, which has no row of its own in the output.
    """
    endpoints = F.greatest(*links_df.columns).alias("node"), F.least(
        *links_df.columns
    ).alias("parent")
    edges_df = materialise_stage(
        links_df.select(*endpoints).where("node != parent").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise_stage(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")
