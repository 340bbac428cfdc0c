"""Connected components of an edge list, using union-find within partitions and graph contraction across them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from pharmalake.llm.arrays import splitmix64
from pharmalake.storage.scratch import CheckpointFn

EDGES_PER_TASK = 1_000_000


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are zero-indexed; unions are vectorized over edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _build_local_forests(edges: DataFrame, level: int) -> DataFrame:
    """Return each partition's nodes with their local `root`: the connected node with this level's lowest `priority`."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack([batch["id"], batch["other"]]) for batch in batches),
            ]
        )
        hashes = splitmix64(
            endpoints.ravel().view(np.uint64) + np.uint64(level << 40)
        ).view(np.int64)
        priorities, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = endpoints.ravel()[first_indices]
        roots = union_find(len(priorities), *node_indices.reshape(2, -1))
        yield pa.record_batch(
            {"id": ids, "root": ids[roots], "priority": priorities[roots]}
        )

    return edges.mapInArrow(find_local_roots, "id long, root long, priority long")


def _label_components(
    edges: DataFrame, checkpoint: CheckpointFn, links_per_task: int, level: int = 0
) -> DataFrame:
    """Assign each `id` an arbitrary `label`, such that nodes share a label if and only if they are connected."""
    num_partitions = math.ceil(edges.count() / links_per_task)
    forests = checkpoint(
        _build_local_forests(edges.repartition(max(num_partitions, 1)), level)
    )
    if num_partitions <= 1:
        return forests.select("id", col("root").alias("label"))

    parents = checkpoint(
        forests.groupBy("id").agg(min_by("root", "priority").alias("parent"))
    )
    contracted = (
        forests.join(parents, "id")
        .select(col("parent").alias("id"), "root")
        .distinct()
        .join(parents.toDF("root", "other"), "root")
        .filter(col("id") != col("other"))
        .select(
            least("id", "other").alias("id"), greatest("id", "other").alias("other")
        )
        .distinct()
    )
    parent_labels = _label_components(
        checkpoint(contracted), checkpoint, links_per_task, level + 1
    ).toDF("parent", "label")
    return checkpoint(
        parents.join(parent_labels, "parent", "left").select(
            "id", coalesce("label", "parent").alias("label")
        )
    )


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's `id` and `component` (its smallest reachable id), given materialized (`id`, `other`) edges.

    Edges are partitioned evenly regardless of their endpoints, so a hub or giant component never overloads one task.
    Each node then merges into the local root with the lowest random priority. This removes a constant fraction of
    the nodes at each level, so even a path graph takes a logarithmic number of levels.
    """
    labels = _label_components(edges, checkpoint, links_per_task)
    component_ids = checkpoint(
        labels.groupBy("label").agg(F.min("id").alias("component"))
    )
    return labels.join(component_ids, "label").select("id", "component")
