"""Ingredient components, ingredient strengths and brand-to-ingredient mappings."""

from pyspark.sql import DataFrame

from pharmalake.operators.graph import expand_to_parts_or_self, find_min_reachable_node
from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.operators.pivot import attach_attributes
from pharmalake.operators.ranking import min_row_per_key
from pharmalake.plans.model import intermediate
from pharmalake.sources.landed import rxnsat
from pharmalake.terminology.concepts import (
    STATUS_FLAG_COLUMNS,
    INGREDIENT_TYPES,
    concept_ids,
    concept_relations,
    concepts,
    links,
    filter_by_term_type,
    role,
)

# Maps each strength column to its source attribute name.
STRENGTH_ATTRIBUTES = {
    "numerator_value": "RXN_BOSS_STRENGTH_NUM_VALUE",
    "numerator_unit": "RXN_BOSS_STRENGTH_NUM_UNIT",
    "denominator_value": "RXN_BOSS_STRENGTH_DENOM_VALUE",
    "denominator_unit": "RXN_BOSS_STRENGTH_DENOM_UNIT",
    "strength_text": "RXN_STRENGTH",
}


def components(
    parents: DataFrame, relations: DataFrame, rela: str, parts: DataFrame, prefix: str
) -> DataFrame:
    """Expand each parent concept to one row per part; a parent without parts is its own part.

    The parent keeps rxcui, name and tty. The part supplies prefixed versions of those columns and the status flags.
    """
    columns = ("rxcui", "name", "tty")
    expanded = expand_to_parts_or_self(
        parents,
        links(relations, rela),
        parts.select(*columns, *STATUS_FLAG_COLUMNS),
        "rxcui",
    )
    return expanded.selectExpr(
        *columns,
        *(f"part.{name} AS {prefix}_{name}" for name in columns),
        *(f"part.{flag}" for flag in STATUS_FLAG_COLUMNS),
    )


def select_preferred_ingredient(
    multi_ingredient_edges: DataFrame, single_ingredient_edges: DataFrame, key: str
) -> DataFrame:
    """Select one `ingredient_rxcui` per source: the minimum multi-ingredient ID, else the minimum single-ingredient ID."""
    candidates = tagged_union(
        "preference", {1: multi_ingredient_edges, 2: single_ingredient_edges}
    )
    preferred = min_row_per_key(candidates, ["source"], ["preference", "target"])
    return preferred.selectExpr(f"source AS {key}", "target AS ingredient_rxcui")


@intermediate(concepts, concept_relations)
def ingredient_components(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """Expand each ingredient into its single ingredients; an ingredient without parts maps to itself."""
    ingredients = filter_by_term_type(concepts, *INGREDIENT_TYPES)
    expanded = components(
        ingredients,
        relations,
        "has_part",
        filter_by_term_type(concepts, "IN"),
        "ingredient_component",
    )
    return expanded.select(
        *role("ingredient", "rxcui", "name", "tty"), *expanded.columns[3:]
    ).distinct()


def with_strength_attributes(
    df: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    """Add the `STRENGTH_ATTRIBUTES` columns, where `join_key` holds the RXCUI of an ingredient strength."""
    keyed_attributes = attributes.withColumnRenamed("rxcui", join_key)
    return attach_attributes(
        df, keyed_attributes, join_key, "atn", "atv", STRENGTH_ATTRIBUTES
    )


@intermediate(concepts, rxnsat)
def ingredient_strengths(concepts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return ingredient strengths with their numerator, denominator and strength text pivoted into columns."""
    strengths = with_strength_attributes(
        filter_by_term_type(concepts, "SCDC"), attributes, "rxcui"
    )
    return strengths.select(
        "rxcui", "name", *STRENGTH_ATTRIBUTES, *STATUS_FLAG_COLUMNS
    ).distinct()


@intermediate(concepts, concept_relations)
def brand_ingredients(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """Map each brand name used by a branded drug to its preferred ingredient.

    A brand links directly only to single ingredients. Its multi-ingredient concept takes precedence and is
    resolved through the brand's products and their clinical equivalents.
    """
    branded_drugs = concept_ids(concepts, ["SBD"]).toDF("source")
    branded_drug_edges = join_lookup(
        links(relations, "has_ingredient"), branded_drugs, "source", "left_semi"
    )
    multi_ingredient_edges = find_min_reachable_node(
        [
            links(relations, "ingredient_of"),
            links(relations, "tradename_of"),
            links(
                relations, "has_ingredients", among=filter_by_term_type(concepts, "MIN")
            ),
        ]
    )
    single_ingredient_edges = links(
        relations, "tradename_of", among=filter_by_term_type(concepts, "IN")
    )
    brands = join_lookup(
        filter_by_term_type(concepts, "BN"),
        branded_drug_edges.selectExpr("target AS rxcui").distinct(),
        "rxcui",
        "left_semi",
    )
    return (
        join_lookup(
            brands,
            select_preferred_ingredient(
                multi_ingredient_edges, single_ingredient_edges, "rxcui"
            ),
            "rxcui",
        )
        .select("rxcui", "name", *STATUS_FLAG_COLUMNS, "ingredient_rxcui")
        .distinct()
    )
