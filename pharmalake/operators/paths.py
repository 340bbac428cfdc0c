"""Shortest paths of arbitrary length in graphs that may contain cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    try_add,
    when,
)

from pharmalake.operators.joins import join_lookup, tagged_union, union_all
from pharmalake.storage.scratch import materialize

PATH_KEY = ("source", "target", "arrived")


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Append every matching extension to each path.

    A path that has cycled until its hop count overflows can't be a shortest path, so it is dropped.
    """
    return (
        paths.select(
            "source", col("target").alias("via"), col("hops").alias("hops_so_far")
        )
        .join(extensions.withColumnRenamed("source", "via"), "via")
        .select(
            "source", "target", "arrived", try_add("hops_so_far", "hops").alias("hops")
        )
        .filter(
            col("hops").isNotNull()
            & (col("arrived") | (col("source") != col("target")))
        )
    )


def _advance(last_pass: DataFrame, settled: DataFrame) -> DataFrame:
    """Run one iteration, returning the frontier advanced past non-branching nodes and any new or shorter results.

    A frontier (incomplete) path has already received all of its target's results except those from the previous
    iteration, so only those are propagated, from both its old target and its new one.
    """
    new_results = last_pass.filter("arrived")
    frontier = last_pass.filter(~col("arrived"))
    self_loop = struct(col("source").alias("target"), lit(0).cast("long").alias("hops"))
    jumps = frontier.groupBy("source").agg(
        when(count("*") == 1, F.min(struct("target", "hops")))
        .otherwise(self_loop)
        .alias("move")
    )
    jumps = jumps.select("source", "move.*", lit(False).alias("arrived"))
    extensions = union_all(
        [new_results, jumps, _extend_paths(jumps.filter(col("hops") > 0), new_results)]
    )
    known_results = settled.join(frontier, "source", "left_semi")
    return (
        tagged_union(
            "is_new", {True: _extend_paths(frontier, extensions), False: known_results}
        )
        .groupBy(*PATH_KEY)
        .agg(
            F.min("hops").alias("hops"),
            F.min(when(~col("is_new"), col("hops"))).alias("settled_hops"),
        )
        .filter(~col("hops").eqNullSafe(col("settled_hops")))
        .drop("settled_hops")
    )


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum `hops` from every `source` to each destination node (`target`) it can reach.

    `links` has distinct rows of `source`, `target` and `arrived`, which is true if the target is a destination.

    Destinations propagate backwards along the edges while pointer doubling skips non-branching chains, so a chain of
    n edges takes about log2(n) iterations. Each iteration writes only its frontier and new results to the shared
    scratch directory, counting them during the write. Losing an executor affects only the current iteration.
    """
    paths = links.withColumn("hops", lit(1).cast("long"))
    results = []
    while True:
        observation = Observation()
        counts = count_if("arrived").alias("results"), count_if(~col("arrived")).alias(
            "open"
        )
        paths = materialize(paths.observe(observation, *counts))
        results.append(paths.filter("arrived"))
        if not all(observation.get.values()):
            return (
                union_all(results)
                .groupBy("source", "target")
                .agg(F.min("hops").cast("int").alias("hops"))
            )
        paths = _advance(paths, union_all(results))


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Return each `source` with every terminal node (`target`) it can reach and the minimum `hops` to it.

    A terminal node never appears as a source. Edges with a null target are not followed. A source that reaches
    no terminal node yields one row with null `target` and `hops`.
    """
    links = materialize(links.select("source", "target").distinct())
    sources = links.select("source").distinct()
    non_terminal_nodes = sources.select(
        col("source").alias("target"), lit(True).alias("continues")
    )
    flagged_links = join_lookup(
        links.filter(col("target").isNotNull()), non_terminal_nodes, "target"
    )
    paths = shortest_paths(
        flagged_links.select("source", "target", isnull("continues").alias("arrived"))
    )
    return union_all(
        [paths, sources.join(paths.select("source").distinct(), "source", "left_anti")]
    )
