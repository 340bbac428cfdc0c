"""Near-duplicate verification on full shingle sets, in bounded-size tiles and without materializing candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pharmalake.llm.arrays import lengths_to_offsets, split_batches
from pharmalake.llm.superminhash import shingle_sets
from pharmalake.storage.scratch import CheckpointFn

# Fixed cost added to each document's shingle count when sizing tiles, so a tile can't hold too many short texts.
DOCUMENT_OVERHEAD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.
    LSH bands are chosen so that a pair exactly at the threshold is missed with probability at most `max_miss`. Each
    side of a verification tile holds about `tile_shingles` shingles, which affects task memory but never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_size: int = 128
    max_miss: float = 1e-4
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )


class TileEntry(NamedTuple):
    tile: int
    id: int
    is_probe: bool
    shingles: np.ndarray


def _find_tile_edges(
    entries: list[TileEntry], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from probes to similar targets, skipping targets already connected by earlier edges."""
    probes, targets = (
        [entry for entry in entries if entry.is_probe == is_probe]
        for is_probe in (True, False)
    )
    if not probes or not targets:
        return
    target_sizes = np.array([len(target.shingles) for target in targets])
    vocabulary, inverse = np.unique(
        np.concatenate([target.shingles for target in targets]), return_inverse=True
    )
    offsets = lengths_to_offsets(target_sizes)[:-1]
    component_ids = np.arange(len(targets))
    for probe in probes:
        positions = np.searchsorted(vocabulary[:-1], probe.shingles)
        in_probe = np.zeros(len(vocabulary), np.int32)
        in_probe[positions[vocabulary[positions] == probe.shingles]] = 1
        overlap = np.add.reduceat(in_probe[inverse], offsets)
        matches = np.flatnonzero(
            100 * overlap
            >= threshold_percent * (len(probe.shingles) + target_sizes - overlap)
        )
        matched_components, first_indices = np.unique(
            component_ids[matches], return_index=True
        )
        yield from (
            (probe.id, targets[i].id)
            for i in matches[first_indices]
            if targets[i].id != probe.id
        )
        if len(matched_components) > 1:
            component_ids[np.isin(component_ids, matched_components)] = (
                matched_components[0]
            )


def confirm(
    cells: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return enough (`id`, `other`) edges to connect every probe to all similar targets in its cell.

    `cells` has the columns `cell`, `id`, `n_shingles` and `is_probe`. A cell's probes and targets are split into
    blocks. Each pair of blocks forms an independent tile, so even the largest cell is distributed across the cluster.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("n_shingles") + DOCUMENT_OVERHEAD))
            / config.tile_shingles
        )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[TileEntry]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            keys = (batch[name].to_pylist() for name in ("tile", "id", "is_probe"))
            yield from map(TileEntry, *keys, np.split(shingles, offsets[1:-1]))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_entries(batches), lambda entry: entry.tile)
        edges = (
            edge
            for _, tile in tiles
            for edge in _find_tile_edges(list(tile), config.percent)
        )
        while chunk := list(islice(edges, 10_000)):
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*chunk)], ["id", "other"]
            )

    cells = checkpoint(cells)
    is_probe = col("is_probe")
    grids = checkpoint(
        cells.groupBy("cell").agg(
            count_blocks(is_probe).alias("rows"),
            count_blocks(~is_probe).alias("columns"),
        )
    )
    id_hash = xxhash64("id")
    opposite_block = col("across")
    tile_row = when(is_probe, pmod(id_hash, "rows")).otherwise(opposite_block)
    tile_column = when(is_probe, opposite_block).otherwise(pmod(id_hash, "columns"))
    num_opposite_blocks = when(is_probe, col("columns")).otherwise(col("rows"))
    return checkpoint(
        cells.join(grids, "cell")
        .join(texts, "id")
        .withColumn("across", explode(sequence(lit(0), num_opposite_blocks - 1)))
        .select(
            xxhash64("cell", tile_row, tile_column).alias("tile"),
            "id",
            "is_probe",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "id long, other long")
    )
