"""RxNorm concepts and relations: the base models for the other terminology models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from pharmalake.functions.text import is_one_of
from pharmalake.operators.graph import filter_edges_by_target
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.landed import rxnconso, rxnrel, rxnsat

RXNORM_VOCABULARY = "RXNORM"

# Term types (TTY): generic and branded drugs and packs, single and multiple ingredients, etc.
CLINICAL_PRODUCT_TYPES = ("SCD", "GPCK")
BRAND_PRODUCT_TYPES = ("SBD", "BPCK")
PRODUCT_TYPES = CLINICAL_PRODUCT_TYPES + BRAND_PRODUCT_TYPES
INGREDIENT_TYPES = ("IN", "MIN")
INGREDIENT_FORM_TYPES = ("SCDF", "SBDF")
CATALOG_TYPES = (
    *INGREDIENT_TYPES,
    "PIN",
    "BN",
    "DF",
    "DFG",
    "SCDC",
    *INGREDIENT_FORM_TYPES,
    *PRODUCT_TYPES,
)

WALKED_RELATIONS = (
    "consists_of",
    "constitutes",
    "contains",
    "has_dose_form",
    "has_ingredient",
    "has_ingredients",
    "has_part",
    "ingredient_of",
    "isa",
    "precise_ingredient_of",
    "tradename_of",
)

STATUS_FLAG_COLUMNS = ("active", "prescribable")
CLINICAL_PRODUCT_COLUMNS = (
    "clinical_product_rxcui",
    "clinical_product_name",
    "clinical_product_tty",
)


def status_flags() -> list[Column]:
    """Return non-null `STATUS_FLAG_COLUMNS` expressions for a raw atom or attribute row."""
    return [expr("suppress <=> 'N' AS active"), expr("cvf <=> '4096' AS prescribable")]


def filter_rxnorm_vocabulary(df: DataFrame) -> DataFrame:
    return df.filter(col("sab") == RXNORM_VOCABULARY)


@intermediate(rxnconso, cluster_by="tty")
def concepts(atoms: DataFrame) -> DataFrame:
    """Select the RXNORM vocabulary's atoms with their names and status flags."""
    return filter_rxnorm_vocabulary(atoms).select(
        "rxcui", "rxaui", col("str").alias("name"), "tty", *status_flags()
    )


def filter_by_term_type(concepts: DataFrame, *types: str) -> DataFrame:
    return concepts.filter(is_one_of("tty", types))


def concept_ids(
    concepts: DataFrame, types: Sequence[str], active_only: bool = False
) -> DataFrame:
    """Return the distinct RXCUIs of concepts with the given term types."""
    filtered = filter_by_term_type(concepts, *types)
    return (
        (filtered.filter("active") if active_only else filtered)
        .select("rxcui")
        .distinct()
    )


@staging(concepts)
def prescribable_names(concepts: DataFrame) -> DataFrame:
    """Select the prescribable names (PSN) of products."""
    return filter_by_term_type(concepts, "PSN").selectExpr(
        "rxcui", "name AS prescribable_name"
    )


@staging(rxnsat)
def available_strengths(attributes: DataFrame) -> DataFrame:
    """Select each product's available strength as text."""
    strengths = filter_rxnorm_vocabulary(attributes).filter(
        col("atn") == "RXN_AVAILABLE_STRENGTH"
    )
    return strengths.selectExpr("rxcui", "atv AS strength_name").distinct()


def role(prefix: str, *fields: str) -> list[Column]:
    """Alias concept columns with a prefix, e.g. 'name' as 'dose_form_name'."""
    return [expr(f"{field} AS {prefix}_{field}") for field in fields]


@intermediate(rxnrel, cluster_by="rela")
def concept_relations(relations: DataFrame) -> DataFrame:
    """Select the distinct concept-level `WALKED_RELATIONS`, a small subset of all relations that many models read.

    A raw relation points from `rxcui2` to `rxcui1`, so `rxcui2` is the `source` and `rxcui1` the `target`.
    """
    filtered = relations.filter(
        is_one_of("rela", WALKED_RELATIONS) & isnotnull("rxcui2")
    )
    return filtered.selectExpr(
        "rela", "sab", "rxcui2 AS source", "rxcui1 AS target"
    ).distinct()


def links(relations: DataFrame, rela: str, among: DataFrame | None = None) -> DataFrame:
    """Return the (`source`, `target`) edges of one relation type, optionally limited to targets in `among`."""
    if rela not in WALKED_RELATIONS:
        raise ValueError(f"{rela} is not one of WALKED_RELATIONS")
    edges = relations.filter(col("rela") == rela).select("source", "target")
    return (
        edges if among is None else filter_edges_by_target(edges, among.select("rxcui"))
    )


def select_clinical_products(concepts: DataFrame) -> DataFrame:
    return filter_by_term_type(concepts, *CLINICAL_PRODUCT_TYPES).select(
        *role("clinical_product", "rxcui", "name", "tty"), *STATUS_FLAG_COLUMNS
    )


def with_clinical_product(
    df: DataFrame, concepts: DataFrame, relations: DataFrame
) -> DataFrame:
    """Add `CLINICAL_PRODUCT_COLUMNS` to concept rows.

    A clinical product maps to itself. A brand product maps to each clinical product linked by `tradename_of`.
    """
    product_struct = struct(*role("clinical_product", "rxcui", "name", "tty"))
    generics = filter_by_term_type(concepts, *CLINICAL_PRODUCT_TYPES).select(
        col("rxcui").alias("target"), product_struct.alias("generic")
    )
    brand_to_generic = links(relations, "tradename_of").join(generics, "target")
    is_clinical = is_one_of("tty", CLINICAL_PRODUCT_TYPES)
    is_brand = is_one_of("tty", BRAND_PRODUCT_TYPES)
    return (
        df.join(
            brand_to_generic.selectExpr("source AS rxcui", "generic"), "rxcui", "left"
        )
        .withColumn(
            "clinical", when(is_clinical, product_struct).when(is_brand, col("generic"))
        )
        .select(*df.columns, "clinical.*")
    )


@intermediate(concepts, concept_relations)
def concept_catalog(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """List ingredients, forms, brands and products with status flags and each product's clinical product."""
    catalog = with_clinical_product(
        filter_by_term_type(concepts, *CATALOG_TYPES), concepts, relations
    )
    return catalog.select(
        "rxcui", "name", "tty", "clinical_product_rxcui", *STATUS_FLAG_COLUMNS
    ).distinct()
