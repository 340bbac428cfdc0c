import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pharmalake.llm import near_duplicates
from pharmalake.llm.arrays import splitmix64, lengths_to_offsets
from pharmalake.llm.components import connected_components
from pharmalake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pharmalake.llm.queries import duplicate_groups
from pharmalake.llm.statements import DUPLICATE_GROUPS_SQL
from pharmalake.llm.superminhash import (
    GOLDEN_RATIO_64,
    UNSET,
    shingle_sets,
    compute_signatures,
)
from pharmalake.llm.verification import SimilarityConfig, confirm
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.scratch import materialize
from tests.comparison import describe_differences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)


def reference_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashing_preserves_shingle_overlap(width):
    rng = random.Random(width)
    fragments = ["a", "A", "É", "é", "\x00", "abcdefgh", " ", "\n", "\x1c"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(150)),
    ]
    hashes, offsets = shingle_sets(pa.array(texts), width)
    set_pairs = [
        (set(doc_hashes), reference_shingles(text, width))
        for doc_hashes, text in zip(np.split(hashes, offsets[1:-1]), texts)
    ]
    assert np.diff(offsets).tolist() == [len(ref) for _, ref in set_pairs]
    assert all(
        len(a & b) == len(ref_a & ref_b)
        for (a, ref_a), (b, ref_b) in itertools.combinations(set_pairs, 2)
    )


def test_early_termination_matches_full_permutation_signatures():
    sizes, n_slots = [0, 1, 2, 9, 400], 16
    elements = splitmix64(np.arange(sum(sizes), dtype=np.uint64))
    offsets = lengths_to_offsets(np.array(sizes))
    expected = np.full((len(sizes), n_slots), UNSET)
    for set_index, element in zip(
        np.repeat(range(len(sizes)), sizes), elements.tolist()
    ):
        perm = list(range(n_slots))
        for rank in range(n_slots):
            bits = int(
                splitmix64(
                    np.array(
                        [(element + GOLDEN_RATIO_64 * (rank + 1)) % 2**64], np.uint64
                    )
                )[0]
            )
            swap_index = rank + (bits % 2**24) * (n_slots - rank) // 2**24
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            expected[set_index, perm[rank]] = min(
                expected[set_index, perm[rank]], rank * 2**40 + bits // 2**24
            )
    assert (compute_signatures(elements, offsets, n_slots) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    universe = splitmix64(np.arange(1000 * 40, dtype=np.uint64)).reshape(1000, 40)
    signatures = (
        compute_signatures(subset.ravel(), np.arange(1001) * 30, 128)
        for subset in (universe[:, :30], universe[:, 10:])
    )
    estimates = np.equal(*signatures).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / 128
    )


def test_components_across_many_tasks_match_brute_force(spark):
    rng = random.Random(5)
    chain = [(node, node + 1) for node in range(-100, 100)]
    star = [(2**62, node) for node in range(1000, 1200)]
    edges = [
        *chain,
        *star,
        (7000, 7000),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
    ]
    components_df = connected_components(
        constant_rows(spark, edges, "id long, other long"),
        materialize,
        links_per_task=80,
    )
    assert dict(components_df.collect()) == reference_connected_components(
        set(itertools.chain(*edges)), edges
    )


def test_groups_match_brute_force_near_similarity_threshold(spark):
    rng = random.Random(10)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    successive_edits = itertools.accumulate(
        range(40),
        lambda text, _: perturb_text(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    texts = [
        *(perturb_text(rng, base_text, rng.randint(2, 4)) for _ in range(150)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randint(5, 20))}"
            for _ in range(150)
        ),
        *successive_edits,
        *EDGE_CASE_TEXTS * 2,
        *[
            "Two words",
            "two\tWORDS",
            long_text,
            perturb_text(rng, long_text, 100),
            long_text[:200_000],
        ],
    ]
    rng.shuffle(texts)
    shingles = [reference_shingles(text, 3) for text in texts]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in itertools.combinations(range(len(shingles)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 85 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    group_ids = reference_connected_components(range(len(shingles)), edges)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "id bucket component kept"
    )
    actual = find_near_duplicate_groups(
        docs_df, SimilarityConfig(3, 85, tile_shingles=5000)
    ).collect()
    assert sorted(actual) == [
        (i, len(doc_shingles), group_ids[i], group_ids[i] == i)
        for i, doc_shingles in enumerate(shingles)
    ]


def test_comparison_count_is_linear_for_large_groups_and_boilerplate(
    spark, monkeypatch
):
    comparison_counts = []

    def confirm_spy(cells_df, *args):
        pair_counts_df = cells_df.groupBy("cell").agg(
            (count_if("is_probe") * count_if(~col("is_probe"))).alias("pairs")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("pairs")).head()[0] or 0)
        return confirm(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "confirm", confirm_spy)
    rng = random.Random(11)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 80)
    duplicates = [base_text] * 2000 + [
        perturb_text(rng, base_text, 1) for _ in range(3000)
    ]
    texts = duplicates + [
        f"{boilerplate} {generate_text(rng, 25)}" for _ in range(3000)
    ]
    representatives = (
        find_near_duplicate_groups(documents(spark, texts)).filter("kept").collect()
    )
    assert sorted(row.doc_id for row in representatives) == [0, *range(5000, 8000)]
    assert sum(comparison_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b c d", "a b c d e", "a b c x y", None, ""]
    docs_df = with_conflicting_columns(documents(spark, texts), "kept")
    deduped_df = drop_near_duplicates(
        docs_df.union(docs_df).union(with_null_id(docs_df.filter("doc_id = 1"))),
        SimilarityConfig(1, 80),
    )
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        0,
        2,
        3,
        4,
    ]


def test_documents_with_unique_ids_are_filtered_without_shuffle(spark):
    deduped_df = drop_near_duplicates(
        materialize(documents(spark, ["a b", "A b", "c"]))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]
    final_plan, _ = get_physical_plan(deduped_df).split("== Initial Plan ==")
    assert "Exchange hashpartitioning" not in final_plan


def test_duplicate_groups_match_reference_sql(spark, small_dir, corpus_database):
    assert not describe_differences(
        duplicate_groups(spark, small_dir), corpus_database.sql(DUPLICATE_GROUPS_SQL)
    )
