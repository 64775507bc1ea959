"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame

from wardcast.operators.keyed import lookup
from wardcast.session import materialize, get_shuffle_partitions

# Pointer jumps between checkpoints. Each pass multiplies the depth covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def find_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth`` in a forest of ``node`` and nullable ``parent``.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest
    chain. Resolved nodes are not looked up again in later passes, which also keeps a root with
    many descendants from becoming a hot key.
    """
    nodes_df = materialize(
        edges_df.selectExpr(
            "node",
            "coalesce(parent, node) as root",
            "int(parent is not null) as depth",
            "parent is null as arrived",
        )
    )
    while not (unresolved_df := nodes_df.where("not arrived")).isEmpty():
        ancestors_df = nodes_df.selectExpr(
            "node as root",
            "root as next_root",
            "depth as next_depth",
            "arrived as next_arrived",
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved_df = lookup(unresolved_df, ancestors_df, ["root"]).selectExpr(
                "node",
                "next_root as root",
                "depth + next_depth as depth",
                "next_arrived as arrived",
            )
        combined_df = nodes_df.where("arrived").unionByName(unresolved_df)
        nodes_df = materialize(
            combined_df.coalesce(get_shuffle_partitions(edges_df.sparkSession))
        )
    return nodes_df.drop("arrived")
