"""Pack documents into training sequences using cutting-stock patterns.

A document is split only if it exceeds the sequence length. The planner takes just a histogram of piece lengths
and returns patterns with a sequence count for each. The n-th piece of a given length is then assigned to the n-th
slot of that length, which each task can compute independently.

Sequences are numbered so that a trainer can read them in order: any contiguous range contains the patterns in
their overall proportions, and copies of a repeated document are spread far apart.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from pharmalake.llm.arrays import lengths_to_offsets, split_batches, span_indices
from pharmalake.llm.cutting_stock import plan_bins
from pharmalake.llm.tokens import Encoder
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.scratch import materialize

PIECE_COLUMNS = ("doc_id", "start", "length")
MIN_SHARDS, PIECES_PER_SHARD = 128, 2**20


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int,
    eos_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the token ids into full-length pieces plus any remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids` (unsigned
    little-endian integers of `id_bytes` each). Null or empty text yields only `eos_id`. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are dropped.
    """
    if max(encoder.vocabulary_size - 1, eos_id) >= 256**id_bytes:
        raise ValueError(f"the ids don't fit into {id_bytes} bytes")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = encoder.lookup()
        for batch in split_batches(batches):
            token_ids, offsets = lookup.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(
                f"<u{id_bytes}"
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // sequence_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_starts = (
                span_indices(np.zeros_like(piece_counts), piece_counts)
                * sequence_length
            )
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_starts, sequence_length
            )
            byte_offsets = (lengths_to_offsets(piece_lengths) * id_bytes).astype(
                np.int32
            )
            packed_ids = pa.Array.from_buffers(
                pa.binary(),
                len(doc_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_starts,
                piece_lengths,
                doc_lengths[doc_idx],
                packed_ids,
            ]
            yield pa.record_batch(columns, [*PIECE_COLUMNS, "doc_tokens", "ids"])

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, sequence_length: int, resolution: int = 512
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0. Other columns pass through.

    Lengths are rounded up to one of `resolution` size buckets, which bounds planning time at the cost of about half
    a bucket of padding per piece. Pieces of the same size are ranked by a hash of `doc_id` and `start`, so the
    result doesn't depend on partitioning. Duplicate rows get consecutive ranks, which are assigned round-robin to a
    pattern's sequences, so they share a sequence only if they outnumber those sequences. Empty input returns no rows.
    """
    spark, resolution = pieces.sparkSession, min(resolution, sequence_length)
    size_bucket = ceil(col("length") * resolution / sequence_length).alias("size")
    piece_hash = xxhash64("doc_id", "start").alias("draw")
    bucketed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), size_bucket, piece_hash
        )
    )

    histogram = dict(bucketed_pieces.groupBy("size").count().collect())
    if not all(size in range(1, resolution + 1) for size in histogram):
        raise ValueError(f"every piece must have a length from 1 to {sequence_length}")
    demand = np.array([histogram.get(size, 0) for size in range(1, resolution + 1)])
    num_shards = max(MIN_SHARDS, math.ceil(demand.max() / PIECES_PER_SHARD))

    # Safe to broadcast: the plan has at most a few patterns per size, regardless of the number of pieces.
    plan = plan_bins(demand)
    placements = broadcast(_build_placement_table(spark, plan))
    slot_idx = col("rank") - col("first_rank")
    sequence_id = permute_index(
        col("first_sequence") + slot_idx % col("sequences"),
        sum(count for _, count in plan),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    return (
        _rank_within_size(bucketed_pieces, num_shards)
        .join(placements, "size")
        .filter(slot_idx.between(0, col("places") - 1))
        .select("piece", "size", "rank", sequence_id.alias("sequence_id"))
        .withColumn(
            "offset", F.sum("piece.length").over(sequence_window) - col("piece.length")
        )
        .select("piece.*", "sequence_id", "offset")
    )


def permute_index(index: Column, total: int) -> Column:
    """Permute indices in `[0, total)`, using a golden-ratio stride to spread consecutive indices evenly."""
    golden_stride = int(total * (math.sqrt(5) - 1) / 2)
    stride = next(
        candidate
        for candidate in itertools.count(golden_stride)
        if math.gcd(candidate, total) == 1
    )
    return (index.cast("decimal(19,0)") * stride % max(total, 1)).cast("long")


def _rank_within_size(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Rank pieces within each size, starting at 0. Ranking is sharded so no task processes all pieces of a size."""
    sharded_pieces = pieces.withColumn("shard", pmod("draw", lit(num_shards)))
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("shard"))
    shard_offsets = (
        sharded_pieces.groupBy("size", "shard")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("size", "shard").orderBy("draw", "piece.length")
        )
        - 1
    )
    return sharded_pieces.join(shard_offsets, ["size", "shard"]).withColumn(
        "rank", col("earlier") + rank_in_shard
    )


def _build_placement_table(
    spark: SparkSession, plan: list[tuple[np.ndarray, int]]
) -> DataFrame:
    """Build a lookup table mapping rank ranges to sequence ranges, with one row per pattern and size."""
    rows = []
    next_rank_by_size = {}
    first_sequence = 0
    for pattern, num_sequences in plan:
        for size in (np.flatnonzero(pattern) + 1).tolist():
            first_rank = next_rank_by_size.get(size, 0)
            num_slots = int(pattern[size - 1]) * num_sequences
            rows.append((size, first_rank, num_slots, first_sequence, num_sequences))
            next_rank_by_size[size] = first_rank + num_slots
        first_sequence += num_sequences
    return constant_rows(
        spark,
        rows,
        "size long, first_rank long, places long, first_sequence long, sequences long",
    )


def assemble_sequences(
    assigned_pieces: DataFrame, sequence_length: int, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, `ids` (padded to `sequence_length`) and `pieces`.

    Piece offsets give the attention mask boundaries. No shuffle is needed after `assign_pieces_to_sequences`.
    """
    token_ids = unhex(array_join(transform("parts", lambda part: F.hex(part.ids)), ""))
    padded_ids = rpad(
        token_ids, sequence_length * id_bytes, lit(pad_id.to_bytes(id_bytes, "little"))
    )
    parts = sort_array(collect_list(struct("offset", *PIECE_COLUMNS, "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .withColumns(
            {
                "ids": padded_ids,
                "pieces": transform("parts", lambda part: part.dropFields("ids")),
            }
        )
        .drop("parts")
    )
