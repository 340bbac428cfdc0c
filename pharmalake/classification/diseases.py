"""Disease codes and their mappings to ingredients and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct

from pharmalake.classification.memberships import class_memberships
from pharmalake.functions.text import extract_first_group, null_to_empty
from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.operators.ranking import unique_value_or_null
from pharmalake.plans.model import intermediate, mart, raw, staging
from pharmalake.sources.landed import api_responses
from pharmalake.sources.responses import parse_json_responses
from pharmalake.terminology.concepts import (
    CLINICAL_PRODUCT_COLUMNS,
    select_clinical_products,
    concepts,
    role,
)
from pharmalake.terminology.ingredients import ingredient_components
from pharmalake.terminology.products import (
    INGREDIENT_LIST_COLUMNS,
    clinical_product_components,
    component_strengths,
    described_components,
    with_strengths,
)

CROSSWALK_RESPONSE_SCHEMA = "result array<struct<rootSource: string, ui: string, name: string, obsolete: boolean>>"
RELATIONS_RESPONSE_SCHEMA = "result array<struct<additionalRelationLabel: string, relatedId: string, relatedIdName: string>>"

DISEASE_COLUMNS = ("disease_id", "disease_source", "disease_name")
INGREDIENT_KEY = ["via_ingredient_rxcui", "via_ingredient_tty"]


@raw(api_responses)
def disease_crosswalk(responses: DataFrame) -> DataFrame:
    """Map each MeSH disease heading to its clinical and billing codes.

    `derived` flags diagnosis codes that are mapped indirectly, through one of the heading's SNOMED CT codes.
    """
    direct_mappings = (
        parse_json_responses(responses, "crosswalk", CROSSWALK_RESPONSE_SCHEMA)
        .select(
            extract_first_group("url", r"/MSH/(D[0-9]+)\?").alias("mesh_code"),
            inline("result"),
        )
        .withColumnRenamed("rootSource", "root_source")
        .distinct()
    )
    snomed_to_icd10 = (
        parse_json_responses(responses, "relations", RELATIONS_RESPONSE_SCHEMA)
        .select(
            extract_first_group("url", "/SNOMEDCT_US/([0-9]+)/").alias("snomed_code"),
            inline("result"),
        )
        .filter(col("additionalRelationLabel") == "mapped_to")
        .groupBy(
            "snomed_code",
            extract_first_group("relatedId", "/ICD10/([^/]+)").alias("ui"),
        )
        .agg(F.min(null_to_empty("relatedIdName")).alias("name"))
        .filter(col("ui").isNotNull())
    )
    derived_mappings = (
        direct_mappings.filter(col("root_source") == "SNOMEDCT_US")
        .selectExpr("mesh_code", "ui AS snomed_code")
        .distinct()
        .join(snomed_to_icd10, "snomed_code")
        .groupBy("mesh_code", "ui")
        .agg(F.min("name").alias("name"))
        .withColumns({"root_source": lit("ICD10CM"), "obsolete": lit(False)})
    )
    return tagged_union("derived", {False: direct_mappings, True: derived_mappings})


@intermediate(class_memberships, disease_crosswalk)
def ingredient_diseases(memberships: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map single, multiple and precise ingredients to disease codes, excluding obsolete codes."""
    active_codes = (
        crosswalk.filter(~col("obsolete"))
        .select("mesh_code", "ui", "root_source", "name")
        .distinct()
        .toDF("class_id", *DISEASE_COLUMNS)
    )
    return (
        memberships.filter(col("tty").isin("IN", "MIN", "PIN"))
        .join(active_codes, "class_id")
        .select(
            *role("via_ingredient", "rxcui", "name", "tty"),
            "rela",
            "rela_source",
            "class_id",
            "class_name",
            "class_type",
            *DISEASE_COLUMNS,
        )
    )


@staging(
    clinical_product_components,
    described_components,
    ingredient_components,
    component_strengths,
)
def ingredient_routes(
    parts: DataFrame, described: DataFrame, singles: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Map each clinical product to the distinct single, precise and multiple ingredients used to classify it.

    A multiple ingredient (MIN) is included only if the product has exactly one distinct described component with
    an ingredient.
    """
    product_key = "clinical_product_rxcui"
    product_ingredients = join_lookup(parts, singles, "ingredient_rxcui", "inner")
    single_and_precise = with_strengths(product_ingredients, strengths).selectExpr(
        product_key,
        "stack(2, ingredient_component_rxcui, 'IN', precise_ingredient_rxcui, 'PIN')",
    )
    multiple_ingredients = (
        described.dropna(subset="ingredient_tty")
        .groupBy(product_key)
        .agg(unique_value_or_null(struct(*INGREDIENT_LIST_COLUMNS)).alias("sole"))
        .filter(col("sole.ingredient_tty") == "MIN")
        .select(product_key, "sole.ingredient_rxcui", "sole.ingredient_tty")
    )
    return (
        single_and_precise.union(multiple_ingredients)
        .toDF(product_key, *INGREDIENT_KEY)
        .distinct()
    )


@mart(concepts, ingredient_routes, ingredient_diseases)
def product_diseases(
    concepts: DataFrame, routes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Map each clinical product to disease codes through its single, multiple or precise ingredients."""
    products = (
        select_clinical_products(concepts).select(*CLINICAL_PRODUCT_COLUMNS).distinct()
    )
    product_ingredients = routes.join(products, "clinical_product_rxcui")
    return product_ingredients.join(diseases, INGREDIENT_KEY).select(
        *CLINICAL_PRODUCT_COLUMNS, *diseases.columns
    )
