"""Tests for the marts' physical plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame

from pharmalake.classification.queries import product_diseases
from pharmalake.plans.build import MARTS
from pharmalake.plans.lake import Lake
from pharmalake.pricing.history import latest_prices, price_history
from pharmalake.products.substances import ndc_gluten_dye_flags, product_excipients
from pharmalake.safety.recalls import recall_excipients
from pharmalake.terminology.ingredients import ingredient_strengths
from pharmalake.terminology.package_codes import clinical_product_ndcs, ndc_to_product

JOIN_HEAVY_MODELS = [
    *MARTS.values(),
    clinical_product_ndcs,
    latest_prices,
    ndc_gluten_dye_flags,
    recall_excipients,
]


def get_executed_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def find_joins_to_unshuffled_lookups(plan: str) -> list[str]:
    """Return sort-merge joins that shuffle only the left side, where Spark can't split skewed partitions."""
    nodes = [
        (len(indent), text)
        for indent, text in re.findall(r"(?m)^([ :+-]*)(\w.*)", plan)
    ]
    joins = []
    for i, (depth, text) in enumerate(nodes):
        if text.startswith("SortMergeJoin"):
            left_index, right_index = [
                j for j in range(i + 1, len(nodes)) if nodes[j][0] == depth + 3
            ][:2]
            if nodes[left_index + 1][1].startswith("Exchange") and not nodes[
                right_index + 1
            ][1].startswith("Exchange"):
                joins.append(text)
    return joins


@pytest.mark.parametrize("model", JOIN_HEAVY_MODELS, ids=lambda model: model.name)
def test_models_use_equi_joins_that_support_skew_handling(
    spark, tiny_dir, tiny_partitions, model
):
    plan = get_executed_plan(Lake(spark, tiny_dir).get(model))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Broadcast|BatchEvalPython", plan
    )
    assert find_joins_to_unshuffled_lookups(plan) == []


def test_largest_table_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    [scan] = [
        line
        for line in get_executed_plan(
            Lake(spark, tiny_dir).get(ndc_to_product)
        ).splitlines()
        if "atn:string" in line
    ]
    assert "EqualTo(atn,NDC)" in scan
    assert "atui" not in scan


@pytest.mark.parametrize(
    ("model", "column"),
    [(ingredient_strengths, "atv#"), (price_history, "nadac_per_unit#")],
)
def test_branches_share_one_scan(spark, tiny_dir, model, column):
    df = Lake(spark, tiny_dir).get(model)
    df.collect()
    assert (
        sum(
            "FileScan" in line and column in line
            for line in get_executed_plan(df).splitlines()
        )
        == 1
    )


def test_excipients_shuffle_once_for_aggregation_and_once_for_lookup(
    spark, tiny_dir, tiny_partitions
):
    plan = get_executed_plan(Lake(spark, tiny_dir).get(product_excipients))
    plan_after_product_join = plan[: plan.index("SortMergeJoin [product_rxaui")]
    assert plan_after_product_join.count("Exchange") == 2


def test_disease_mart_reads_materialized_projections_with_bounded_scan_count(
    spark, tiny_dir
):
    df = product_diseases(spark, tiny_dir)
    df.collect()
    assert not any("rxnrel" in path or "rxnconso" in path for path in df.inputFiles())
    assert get_executed_plan(df).count("FileScan") <= 19
