import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha1, when

from pharmalake.operators import paths
from pharmalake.operators.graph import find_min_reachable_node
from pharmalake.operators.joins import join_lookup, left_join_many
from pharmalake.operators.pivot import attach_attributes
from pharmalake.operators.ranking import max_row_per_key, min_row_per_key
from pharmalake.operators.similarity import find_best_jaccard_matches
from pharmalake.sources.constants import constant_rows
from tests.comparison import to_multiset, find_reachable_sinks, collect_multiset

LINKS_SCHEMA = "source string, target string"


def test_terminal_nodes_match_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [
        (
            f"{graph_id}.{rng.randrange(num_nodes)}",
            f"{graph_id}.{rng.randrange(num_nodes)}",
        )
        for graph_id, num_nodes in enumerate([3, 8, 20, 40, 80] * 3)
        for _ in range(int(num_nodes * rng.uniform(0.8, 2.5)))
    ]
    edges += [
        ("self", "self"),
        ("nowhere", None),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("into cycle", "a"),
    ]
    assert collect_multiset(
        paths.resolve_terminal_nodes(constant_rows(spark, edges, LINKS_SCHEMA))
    ) == to_multiset(find_reachable_sinks(edges))


def test_long_chain_resolves_in_logarithmic_iterations(spark, monkeypatch):
    calls, original_advance = [], paths._advance
    monkeypatch.setattr(
        paths, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    chain = constant_rows(
        spark, [(str(n), str(n + 1)) for n in range(200)], LINKS_SCHEMA
    )
    assert collect_multiset(paths.resolve_terminal_nodes(chain)) == to_multiset(
        (str(n), "200", 200 - n) for n in range(200)
    )
    assert len(calls) <= 9


def test_branching_graph_materializes_each_result_once(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = paths.materialize
    monkeypatch.setattr(
        paths,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    edges = [
        (f"{level}{source}", f"{level + 1}{target}")
        for level in range(4)
        for source in "ab"
        for target in "ab"
    ]
    assert (
        paths.resolve_terminal_nodes(constant_rows(spark, edges, LINKS_SCHEMA)).count()
        == 16
    )
    assert sum(df.filter("arrived").count() for df in materialized_dfs[1:]) == 16


def test_finds_min_reachable_node_per_source(spark):
    first_hop = constant_rows(
        spark, [("a", "hub"), ("b", "hub"), ("c", "dead end")], LINKS_SCHEMA
    )
    second_hop = constant_rows(spark, [("hub", "9"), ("hub", "10")], LINKS_SCHEMA)
    assert collect_multiset(
        find_min_reachable_node([first_hop, second_hop])
    ) == to_multiset([("a", "10"), ("b", "10")])


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_best_jaccard_matches_equal_brute_force_results(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]

    def generate_texts(count: int) -> list[str]:
        return [
            " ".join(rng.choices(vocabulary, weights, k=rng.randrange(12)))
            for _ in range(count)
        ]

    def jaccard_similarity(left: str, right: str) -> float:
        return len(set(left.split()) & set(right.split())) / max(
            len(set(left.split() + right.split())), 1
        )

    queries = generate_texts(300)
    candidates = generate_texts(200)
    best_matches = {
        query: min(
            candidates,
            key=lambda candidate: (-jaccard_similarity(query, candidate), candidate),
        )
        for query in queries
    }
    expected = [
        (query, candidate, jaccard_similarity(query, candidate))
        for query, candidate in best_matches.items()
    ]
    input_dfs = (
        constant_rows(spark, list(zip([*texts, None])), "text string")
        for texts in (queries, candidates)
    )
    assert collect_multiset(
        find_best_jaccard_matches(*input_dfs, threshold)
    ) == to_multiset(row for row in expected if row[2] >= threshold)


def test_min_and_max_row_per_key_rank_nulls_last(spark):
    rows = [("a", None, "x"), ("a", 2, "y"), ("a", 1, "z"), (None, None, "w")]
    df = constant_rows(spark, rows, "k string, n int, v string")
    assert collect_multiset(min_row_per_key(df, ["k"], ["n"])) == to_multiset(
        [("a", 1, "z"), (None, None, "w")]
    )
    assert collect_multiset(max_row_per_key(df, ["k"], ["n"])) == to_multiset(
        [("a", 2, "y"), (None, None, "w")]
    )


def test_multivalued_attributes_fan_out_rows(spark):
    entities = constant_rows(spark, [("1",), ("2",)], "id string")
    rows = [
        ("1", "A", "x"),
        ("1", "A", "x"),
        ("1", "A", None),
        ("1", "B", "y"),
        ("1", "C", "unwanted"),
    ]
    attributes = constant_rows(spark, rows, "id string, name string, value string")
    result = attach_attributes(
        entities, attributes, "id", "name", "value", {"a": "A", "b": "B"}
    )
    assert collect_multiset(result) == to_multiset(
        [("1", "x", "y"), ("1", None, "y"), ("2", None, None)]
    )


def test_left_join_many_matches_standard_left_join(spark):
    parents = constant_rows(
        spark,
        [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), (None, 5)],
        "k string, p int",
    )
    children = constant_rows(
        spark, [("a", 6), ("a", 6), ("c", 7), (None, 8)], "k string, c int"
    )
    assert collect_multiset(left_join_many(parents, children, "k")) == collect_multiset(
        parents.join(children, "k", "left")
    )


def has_skew_join(df: DataFrame) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, tiny_partitions) -> DataFrame:
    """Return a DataFrame in which one hot key accounts for over half of the rows."""
    key = when(col("id") % 10 < 6, "hot").otherwise((col("id") % 1000).cast("string"))
    return spark.range(20_000, numPartitions=8).select(
        key.alias("k"), sha1(col("id").cast("string")).alias("v")
    )


def test_join_lookup_enables_skew_join_against_aggregate(skewed):
    counts = skewed.groupBy("k").count()
    assert not has_skew_join(skewed.join(counts, "k", "left"))
    assert has_skew_join(join_lookup(skewed, counts, "k"))


def test_left_join_many_enables_skew_join_on_right_side(spark, skewed):
    parents = constant_rows(spark, [("hot",), ("childless",), ("7",)], "k string")
    assert not has_skew_join(parents.join(skewed, "k", "left"))
    joined = left_join_many(parents, skewed, "k")
    assert has_skew_join(joined)
    assert Counter(row.k for row in joined.collect()) == {
        "hot": 12_000,
        "7": 20,
        "childless": 1,
    }
