"""Drug product marts: data sheets, synonyms and related packages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from pharmalake.directory.listings import in_listing
from pharmalake.directory.packages import described_packages, finished_packages
from pharmalake.operators.joins import (
    join_lookup,
    left_join_many,
    tagged_union,
    union_all,
)
from pharmalake.plans.model import mart
from pharmalake.sources.landed import nadac
from pharmalake.terminology.concepts import (
    BRAND_PRODUCT_TYPES,
    CLINICAL_PRODUCT_COLUMNS,
    STATUS_FLAG_COLUMNS,
    PRODUCT_TYPES,
    available_strengths,
    concept_catalog,
    concepts,
    filter_by_term_type,
    prescribable_names,
    role,
)
from pharmalake.terminology.package_codes import ndc_to_product
from pharmalake.terminology.products import clinical_product_ingredients

# Synonym term types: prescribable name, synonym, tall-man lettering and entry term.
SYNONYM_TYPES = ("PSN", "SY", "TMSY", "ET")
BRAND_NAME_PATTERN = r"(?s)\A[^\[]*+\[(.*)\]"


@mart(
    concept_catalog,
    prescribable_names,
    available_strengths,
    clinical_product_ingredients,
)
def product_sheet(
    catalog: DataFrame, names: DataFrame, strengths: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return each drug product's prescribable name, brand, clinical product, ingredients, dose form and strength."""
    products = (
        filter_by_term_type(catalog, *PRODUCT_TYPES)
        .join(names, "rxcui", "left")
        .join(strengths, "rxcui", "left")
    )
    name = col("name")
    return (
        join_lookup(
            products, ingredients.drop(*STATUS_FLAG_COLUMNS), "clinical_product_rxcui"
        )
        .select(
            *role("product", "rxcui", "name", "tty"),
            "prescribable_name",
            when(col("tty").isin(*BRAND_PRODUCT_TYPES), "brand")
            .otherwise("generic")
            .alias("brand_vs_generic"),
            when(
                name.rlike(BRAND_NAME_PATTERN),
                regexp_extract(name, BRAND_NAME_PATTERN, 1),
            ).alias("brand_name"),
            *CLINICAL_PRODUCT_COLUMNS,
            "ingredient_name",
            "dose_form_name",
            "ingredient_dose_form_name",
            "strength_name",
            *STATUS_FLAG_COLUMNS,
        )
        .distinct()
    )


@mart(concepts, ndc_to_product, nadac, described_packages)
def product_synonyms(
    concepts: DataFrame, products: DataFrame, prices: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return each prescribable product's synonyms from RxNorm, NADAC and the FDA directory."""
    package_names = tagged_union(
        "source",
        {
            "NADAC": prices.selectExpr("ndc", "ndc_description AS synonym"),
            "FDA": in_listing("finished", packages).selectExpr(
                "ndc", "fda_description AS synonym"
            ),
        },
    )
    package_synonyms = package_names.distinct().join(
        products.select("ndc", "product_rxcui").distinct(), "ndc"
    )
    synonym_concepts = filter_by_term_type(concepts, *SYNONYM_TYPES)
    rxnorm_synonyms = synonym_concepts.selectExpr(
        "name AS synonym", "rxcui AS product_rxcui", "'RXNORM' AS source"
    )
    prescribable = (
        filter_by_term_type(concepts, *PRODUCT_TYPES)
        .filter("prescribable")
        .select(*role("product", "rxcui"))
    )
    return (
        union_all([rxnorm_synonyms, package_synonyms])
        .join(prescribable, "product_rxcui", "left_semi")
        .select(*rxnorm_synonyms.columns)
        .distinct()
    )


@mart(concept_catalog, ndc_to_product, finished_packages)
def brand_related_ndcs(
    catalog: DataFrame, products: DataFrame, packages: DataFrame
) -> DataFrame:
    """Map each brand product to all brand and generic NDCs of its clinical product, with marketing start dates."""
    product_columns = ("product_tty", "product_rxcui", "product_name")
    start_date_columns = ("product_startmarketingdate", "package_startmarketingdate")
    brands = filter_by_term_type(catalog, *BRAND_PRODUCT_TYPES).select(
        *role("product", "tty", "rxcui", "name"), "clinical_product_rxcui"
    )
    related_ndcs = products.join(
        packages.select("ndc", *start_date_columns).distinct(), "ndc", "left"
    ).select(
        "clinical_product_rxcui",
        *role("ndc", *product_columns),
        "ndc",
        *start_date_columns,
    )
    return (
        left_join_many(brands, related_ndcs, "clinical_product_rxcui")
        .drop("clinical_product_rxcui")
        .distinct()
    )
