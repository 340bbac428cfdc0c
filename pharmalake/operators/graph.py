"""Fixed-length graph traversals. Edges are DataFrames with the columns `source` and `target`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from pharmalake.operators.joins import join_lookup


def filter_edges_by_target(edges: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return the edges whose target is in the single-column DataFrame `target_ids`."""
    return join_lookup(edges, target_ids.toDF("target"), "target", "left_semi").select(
        "source", "target"
    )


def find_min_reachable_node(edges_by_hop: Sequence[DataFrame]) -> DataFrame:
    """Return the first hop's edges, replacing each target with the smallest node reachable at the final hop.

    The traversal runs backwards and aggregates to one value per node at every hop, so a high-degree node
    never multiplies its incoming paths by its outgoing paths.
    """
    *earlier_hops, reachable = edges_by_hop
    for edges in reversed(earlier_hops):
        min_targets = (
            reachable.groupBy("source").agg(F.min("target")).toDF("target", "goal")
        )
        reachable = join_lookup(edges, min_targets, "target", "inner").selectExpr(
            "source", "goal AS target"
        )
    return reachable


def expand_to_parts_or_self(
    parents: DataFrame, edges: DataFrame, parts: DataFrame, key: str
) -> DataFrame:
    """Return one row per parent and linked `part` struct, falling back to the parent itself if it has no parts.

    `parents` must have all the columns of `parts`.
    """
    part_structs = parts.select(
        col(key).alias("target"), struct(*parts.columns).alias("part")
    )
    linked_parts = edges.join(part_structs, "target").select(
        col("source").alias(key), "part"
    )
    return parents.join(linked_parts, key, "left").withColumn(
        "part", coalesce("part", struct(*parts.columns))
    )
