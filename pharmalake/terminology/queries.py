"""Entry points for terminology jobs that run on a directory of landed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.build import load_sources
from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.terminology import (
    concepts,
    history,
    ingredients,
    label_substances,
    package_codes,
    prescribing,
    products,
)


def concept_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ingredients, forms, brands and products with status flags and each product's clinical product."""
    return open_lake(spark, data_dir, warehouse_dir).get(concepts.concept_catalog)


def concept_ids(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    types: Sequence[str] = concepts.PRODUCT_TYPES,
    active_only: bool = True,
) -> DataFrame:
    """Return the RXCUIs for the given term types, which a fetcher uses to query the class and history APIs."""
    return concepts.concept_ids(
        open_lake(spark, data_dir, warehouse_dir).get(concepts.concepts),
        types,
        active_only,
    )


def brand_ingredients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the preferred ingredient for each brand name used by a branded drug."""
    return open_lake(spark, data_dir, warehouse_dir).get(ingredients.brand_ingredients)


def ingredient_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ingredients expanded into their single ingredients."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        ingredients.ingredient_components
    )


def ingredient_strengths(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ingredient strengths with their attributes pivoted into columns."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        ingredients.ingredient_strengths
    )


def brand_product_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the components of brand products and packs, each with its clinical equivalent and brand."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        products.brand_product_components
    )


def clinical_product_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the components of clinical products and packs, each with its ingredient and forms."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(
        products.clinical_product_components
    )


def clinical_product_dose_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the dose forms and dose form groups of each clinical product."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(
        products.clinical_product_dose_forms
    )


def clinical_product_ingredients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per clinical product summarizing its components, dose forms and ingredients."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(
        products.clinical_product_ingredients
    )


def clinical_product_single_ingredients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct single ingredients of each clinical product's components."""
    return (
        open_graph_lake(spark, data_dir, warehouse_dir)
        .get(products.clinical_product_single_ingredients)
        .distinct()
    )


def clinical_product_strengths(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the strength of each single ingredient in each clinical product."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(
        products.clinical_product_strengths
    )


def label_product_substances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the active ingredients, active moieties and inactive ingredients of label products."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        label_substances.label_product_substances
    )


def ndc_to_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the product and clinical product for each NDC."""
    return open_lake(spark, data_dir, warehouse_dir).get(package_codes.ndc_to_product)


def all_source_ndc_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 11-digit NDC-to-product mappings from all open vocabularies."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        package_codes.all_source_ndc_products
    )


def clinical_product_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each clinical product with its ingredients and all of its generic and brand NDCs."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(
        package_codes.clinical_product_ndcs
    )


def vocabulary_ndc_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct counts of packages, products and concepts per vocabulary."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        package_codes.vocabulary_ndc_coverage
    )


def latest_historical_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest product for each historical NDC, excluding ambiguous NDCs."""
    return open_lake(spark, data_dir, warehouse_dir).get(history.latest_historical_ndcs)


def retired_concept_resolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the replacement concepts for each retired RXCUI."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        history.retired_concept_resolution
    )


def ndc_history_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw NDC history table with the periods parsed from the history API responses."""
    return load_sources(
        open_lake(spark, data_dir, warehouse_dir), ["rxnorm_historical"]
    ).get(history.ndc_history)


def rxterms_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw RxTerms tables and return the active drug names and strengths."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*prescribing.RAW_TABLES)
        .get(prescribing.prescribing_terms)
    )
