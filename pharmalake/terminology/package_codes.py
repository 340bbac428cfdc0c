"""Mappings between package codes (NDCs) and RxNorm products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    when,
    zeroifnull,
)

from pharmalake.functions.ndc import ndc9, ndc11
from pharmalake.operators.joins import left_join_many, union_all
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.landed import rxnsat
from pharmalake.terminology.concepts import (
    BRAND_PRODUCT_TYPES,
    CLINICAL_PRODUCT_COLUMNS,
    STATUS_FLAG_COLUMNS,
    PRODUCT_TYPES,
    select_clinical_products,
    concept_relations,
    concepts,
    filter_by_term_type,
    role,
    status_flags,
    with_clinical_product,
)
from pharmalake.terminology.products import (
    COMPONENT_COLUMNS,
    INGREDIENT_COLUMNS,
    PRODUCT_COLUMNS,
    described_components,
)

# Vocabularies that can be used without an additional licence.
OPEN_VOCABULARIES = (
    "ATC",
    "CVX",
    "DRUGBANK",
    "MSH",
    "MTHCMSFRF",
    "MTHSPL",
    "RXNORM",
    "USP",
    "VANDF",
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


@staging(rxnsat)
def ndc_attributes(attributes: DataFrame) -> DataFrame:
    """Select the NDC attributes of all vocabularies, in both original and normalized 11-digit format."""
    return attributes.filter(col("atn") == "NDC").select(
        col("atv").alias("ndc"),
        ndc11("atv").alias("ndc11"),
        "rxcui",
        "rxaui",
        "sab",
        *status_flags(),
    )


def _filter_open_vocabularies(codes: DataFrame) -> DataFrame:
    return codes.filter(col("sab").isin(*OPEN_VOCABULARIES))


def is_brand_product() -> Column:
    """Return a predicate that matches brand products in `ndc_to_product`."""
    return col("product_tty").isin(*BRAND_PRODUCT_TYPES)


@intermediate(ndc_attributes, concepts, concept_relations)
def ndc_to_product(
    codes: DataFrame, concepts: DataFrame, relations: DataFrame
) -> DataFrame:
    """Map each RxNorm NDC to its product and the corresponding clinical product."""
    products = with_clinical_product(
        filter_by_term_type(concepts, *PRODUCT_TYPES), concepts, relations
    ).drop(*STATUS_FLAG_COLUMNS)
    return (
        _filter_open_vocabularies(codes)
        .select("ndc", "rxaui", *STATUS_FLAG_COLUMNS)
        .join(products, "rxaui")
        .select(
            "ndc",
            *role("product", "rxcui", "name", "tty"),
            *CLINICAL_PRODUCT_COLUMNS,
            *STATUS_FLAG_COLUMNS,
        )
        .distinct()
    )


@intermediate(ndc_attributes, concepts)
def all_source_ndc_products(codes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Map 11-digit NDCs from all open vocabularies to their product concepts."""
    products = filter_by_term_type(concepts, *PRODUCT_TYPES).select("rxcui")
    return (
        _filter_open_vocabularies(codes)
        .join(products, "rxcui", "left_semi")
        .select("ndc11", "rxcui")
        .distinct()
    )


@intermediate(concepts, described_components, ndc_to_product)
def clinical_product_ndcs(
    concepts: DataFrame, parts: DataFrame, packages: DataFrame
) -> DataFrame:
    """Join each clinical product's components and ingredients to all of its generic and brand NDCs."""
    detail_columns = (*COMPONENT_COLUMNS, "dose_form_name", *INGREDIENT_COLUMNS)
    products = (
        select_clinical_products(concepts)
        .distinct()
        .join(
            parts.select("clinical_product_rxcui", *detail_columns).distinct(),
            "clinical_product_rxcui",
            "left",
        )
    )
    brand_product_rxcui = when(is_brand_product(), col("product_rxcui")).alias(
        "brand_product_rxcui"
    )
    codes = packages.select(
        "clinical_product_rxcui", brand_product_rxcui, "ndc"
    ).distinct()
    # Both inputs are already distinct, so the much larger join output needs no deduplication shuffle.
    return left_join_many(products, codes, "clinical_product_rxcui").select(
        *PRODUCT_COLUMNS, *detail_columns, "brand_product_rxcui", "ndc"
    )


@intermediate(ndc_attributes)
def vocabulary_ndc_coverage(codes: DataFrame) -> DataFrame:
    """Estimate distinct package, product and concept counts per vocabulary, plus a total row with a null sab.

    A single pass builds fixed-size HyperLogLog sketches per vocabulary, which are then merged for the total.
    """
    sketch_columns = {
        "packages": col("ndc11"),
        "products": ndc9("ndc11"),
        "concepts": col("rxcui"),
    }
    exact_count_columns = ("code_rows", "unconvertible_rows")
    vocabulary_stats = codes.groupBy("sab").agg(
        count("*").alias("code_rows"),
        count_if(isnull("ndc11")).alias("unconvertible_rows"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    totals = vocabulary_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in exact_count_columns),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_columns)
    return union_all([vocabulary_stats, totals]).select(
        "sab", *exact_count_columns, *estimates
    )
