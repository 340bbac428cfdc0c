import itertools
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, get, lit, pmod, when, xxhash64

from pharmalake.llm.cutting_stock import (
    find_best_patterns,
    plan_bins,
    solve_lp_relaxation,
)
from pharmalake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
    permute_index,
)
from pharmalake.llm.pre_tokens import encode_texts
from pharmalake.llm.queries import packed_pieces
from pharmalake.llm.tokens import fit_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)


@pytest.fixture(scope="module")
def encoder(spark, tokenizer):
    return fit_encoder(documents(spark, ["a b a b"]), tokenizer)


def filled(pieces: list, max_length: int) -> list[int]:
    """Return the token count per sequence, asserting that sequence IDs and offsets have no gaps or overlaps."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= max_length
    )
    return list(end_offsets.values())


def test_knapsack_finds_optimal_patterns():
    prices = np.random.default_rng(1).random(7)
    sizes = np.arange(1, 8)
    patterns = np.array(
        list(itertools.product(*(range(7 // size + 1) for size in sizes)))
    )
    feasible = patterns[patterns @ sizes <= 7]
    actual = find_best_patterns(prices)
    assert (actual @ sizes <= 7).all()
    assert actual @ prices == pytest.approx(
        [(feasible[feasible[:, item] > 0] @ prices).max() for item in range(7)]
    )


def test_column_generation_beats_first_fit_decreasing():
    """Check the classic case where first-fit decreasing uses 11 bins for every 9 in the optimal packing."""
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = [6000, 6000, 6000, 12000]
    assert sum(n_bins for _, n_bins in plan_bins(demand)) <= 9001


@pytest.mark.parametrize("most", [1, 2, 50, 10**10])
def test_plan_meets_demand_exactly_within_capacity(most):
    rng = np.random.default_rng(most)
    for capacity in (1, 2, 17, 64, 128):
        demand = rng.integers(0, most, capacity) * (rng.random(capacity) < 0.7)
        plan = plan_bins(demand)
        assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()
        assert all(
            pattern @ np.arange(1, capacity + 1) <= capacity for pattern, _ in plan
        )


def test_plan_bins_does_not_hang_after_fork(pytestconfig):
    script = """
import os
import numpy as np
from pharmalake.llm.cutting_stock import plan_bins

if os.fork() == 0:
    os._exit(0)
plan_bins(np.full(512, 40))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=60,
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, encoder):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "start length ids")
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(
            tokenize_and_split(docs_df, encoder, 64, 1, 2), "size rank piece offset"
        ),
        64,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(assigned_df, 64, pad_id=7, id_bytes=2).collect():
        token_ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, token_ids in enumerate(
        encode_texts(tokenizer, [text or "" for text in texts])
    ):
        assert [
            token
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for token in piece_tokens
        ] == [*token_ids, 1]


def test_packing_preserves_duplicate_rows_and_null_ids(spark, encoder):
    docs_df = documents(spark, ["a b c", None])
    pieces = assign_pieces_to_sequences(
        tokenize_and_split(
            docs_df.union(docs_df).union(with_null_id(docs_df)), encoder, 8, 1
        ),
        8,
    ).collect()
    assert sorted(filled(pieces, 8)) == [7, 8]
    assert not assign_pieces_to_sequences(
        tokenize_and_split(docs_df.limit(0), encoder, 8, 1), 8
    ).collect()


def test_assignment_with_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 150).otherwise(pmod(xxhash64("id"), lit(500)) + 1)
    pieces_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length.alias("length")
    )
    assigned_pieces = assign_pieces_to_sequences(pieces_df, 500).collect()
    _, lp_bin_counts = solve_lp_relaxation(
        np.bincount([piece.length for piece in assigned_pieces], minlength=501)[1:],
        gap=1e-4,
    )
    assert len(filled(assigned_pieces, 500)) <= 1.001 * lp_bin_counts.sum()
    assert sorted(assigned_pieces) == sorted(
        assign_pieces_to_sequences(pieces_df.repartition(3), 500).collect()
    )
    with pytest.raises(ValueError, match="length from 1"):
        assign_pieces_to_sequences(pieces_df, 499)


def test_assignment_separates_duplicates_and_distributes_lengths_evenly(spark):
    doc_id = floor(col("id") / 3)
    length = get(lit([10, 25, 100]), (doc_id % 3).cast("int"))
    pieces_df = spark.range(9000).select(
        doc_id.alias("doc_id"), lit(0).alias("start"), length.alias("length")
    )
    assigned_pieces = assign_pieces_to_sequences(pieces_df, 100).collect()
    n_sequences = len(filled(assigned_pieces, 100))
    sequence_ids_by_doc = defaultdict(list)
    for piece in assigned_pieces:
        sequence_ids_by_doc[piece.doc_id].append(piece.sequence_id)
    assert (
        min(
            np.diff(sorted(sequence_ids)).min()
            for sequence_ids in sequence_ids_by_doc.values()
        )
        > n_sequences / 10
    )
    decile_counts = Counter(
        (10 * piece.sequence_id // n_sequences, piece.length)
        for piece in assigned_pieces
    )
    assert list(decile_counts.values()) == pytest.approx([300] * 30, rel=0.1)


@pytest.mark.parametrize("total", [1, 2, 6, 1000, 10**12])
def test_permuted_indices_are_unique_and_in_range(spark, total):
    tail_df = spark.range(max(total - 1000, 0), total)
    permuted = {
        row[0] for row in tail_df.select(permute_index(col("id"), total)).collect()
    }
    assert (
        len(permuted) == min(total, 1000)
        and 0 <= min(permuted)
        and max(permuted) < total
    )


def test_packing_preserves_all_tokens_with_little_padding(spark, tiny_dir, tokenizer):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            docs["doc_id"], encode_texts(tokenizer, docs["text"])
        )
    }
    pieces = packed_pieces(spark, tiny_dir).collect()
    token_counts = filled(pieces, 2048)
    assert (
        sum(token_counts) == sum(map(len, tokens_by_doc.values()))
        and np.mean(token_counts) > 0.97 * 2048
    )
    for piece in pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens.tobytes()),
            len(tokens_by_doc[piece.doc_id]),
        )
