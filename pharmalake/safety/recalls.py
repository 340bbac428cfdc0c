"""Load recall reports from bulk downloads, extract their NDCs and analyze the excipients of recalled products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
)

from pharmalake.directory.packages import finished_packages
from pharmalake.functions.documents import parse_json_object
from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.ndc import ndc9, ndc11
from pharmalake.functions.text import extract_all_matches
from pharmalake.operators.joins import join_lookup, left_join_many, tagged_union
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.landed import recall_reports
from pharmalake.terminology.concepts import role
from pharmalake.terminology.label_substances import (
    SUBSTANCE_COLUMNS,
    label_product_excipients,
)
from pharmalake.terminology.package_codes import ndc_to_product
from pharmalake.terminology.products import (
    INGREDIENT_COLUMNS,
    clinical_product_ingredients,
)

REPORT_TEXT_COLUMNS = tuple(
    name for name in recall_reports.column_types if name != "openfda"
)

# Matches a package NDC in free text, unless it is adjacent to a letter, digit or underscore.
NDC_IN_TEXT_PATTERN = (
    r"(?<![\p{L}0-9_])(?:[0-9]{11}|[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2})(?![\p{L}0-9_])"
)


def read_report_downloads(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read reports from files that each contain one JSON document. A truncated download fails the job.

    The nested `openfda` object is declared as a string, which preserves it in full as JSON.
    """
    schema = f"results array<struct<{recall_reports.schema}>>"
    return spark.read.json(paths, schema, multiLine=True, mode="FAILFAST").select(
        inline("results")
    )


def load_reports(lake: Lake, paths: str | list[str]) -> Lake:
    """Overwrite the raw report table with the given downloads."""
    return lake.load({recall_reports: read_report_downloads(lake.spark, paths)})


@staging(recall_reports)
def reports_with_codes(reports: DataFrame) -> DataFrame:
    """Return the reports with the package NDC and application number arrays parsed from `openfda`."""
    openfda = evaluate_once(
        parse_json_object(
            "openfda", "package_ndc array<string>, application_number array<string>"
        )
    )
    return reports.withColumn("listed", openfda).select(
        *REPORT_TEXT_COLUMNS, "listed.*"
    )


@intermediate(recall_reports, reports_with_codes)
def recall_ndcs(reports: DataFrame, with_codes: DataFrame) -> DataFrame:
    """Extract recall NDCs: one row per match in the description and per NDC-application pair in the JSON."""
    ndc_matches = extract_all_matches("product_description", NDC_IN_TEXT_PATTERN)
    text_ndcs = reports.select("recall_number", explode(ndc_matches).alias("code"))
    json_ndcs = with_codes.select(
        "recall_number", "application_number", explode("package_ndc").alias("code")
    ).select("recall_number", "code", explode("application_number").alias("app_num"))
    return (
        tagged_union("origin", {"text": text_ndcs, "json": json_ndcs})
        .withColumn("ndc11", evaluate_once(ndc11("code")))
        .filter(col("ndc11").isNotNull())
        .select(
            "recall_number", "origin", "ndc11", ndc9("ndc11").alias("ndc9"), "app_num"
        )
    )


@intermediate(
    ndc_to_product,
    clinical_product_ingredients,
    finished_packages,
    recall_ndcs,
    label_product_excipients,
)
def recall_excipients(
    products: DataFrame,
    ingredients: DataFrame,
    packages: DataFrame,
    recalled: DataFrame,
    excipients: DataFrame,
) -> DataFrame:
    """Join each package's active and inactive ingredients to its product's recalls, keeping unrecalled packages.

    If the directory has no application number, fall back to those that the recalls list for the package.
    """
    product_columns = (
        "product_rxcui",
        "product_name",
        "clinical_product_rxcui",
        "clinical_product_name",
    )
    active_ingredients = ingredients.select(
        "clinical_product_rxcui", *role("active", *INGREDIENT_COLUMNS)
    )
    labelers = packages.selectExpr(
        "ndc AS ndc11", "applicationnumber", "labelername AS labeler"
    ).distinct()
    recall_applications = (
        recalled.filter(col("origin") == "json").select("ndc11", "app_num").distinct()
    )
    recalls = (
        recalled.select("ndc9", "ndc11", "recall_number")
        .distinct()
        .join(recall_applications, "ndc11", "left")
        .drop("ndc11")
        .distinct()
    )
    ndc_products = products.select(
        col("ndc").alias("ndc11"), ndc9("ndc").alias("ndc9"), *product_columns
    )
    enriched = (
        join_lookup(
            left_join_many(ndc_products, recalls, "ndc9"),
            active_ingredients,
            "clinical_product_rxcui",
        )
        .join(labelers, "ndc11", "left")
        .withColumn("application_number", coalesce("applicationnumber", "app_num"))
        .select(
            *ndc_products.columns,
            *active_ingredients.columns[1:],
            "application_number",
            "labeler",
            "recall_number",
        )
        .distinct()
    )
    # Excipients cause the largest fan-out, so join them last, after the deduplication shuffle.
    inactive_columns = (
        "inactive_ingredient_unii",
        "inactive_ingredient_rxcui",
        "inactive_ingredient_name",
    )
    inactive_ingredients = (
        excipients.select("ndc9", *SUBSTANCE_COLUMNS)
        .distinct()
        .toDF("ndc9", *inactive_columns)
    )
    return enriched.join(inactive_ingredients, "ndc9", "left").select(
        *enriched.columns, *inactive_columns
    )


@intermediate(label_product_excipients, recall_ndcs)
def excipient_uses(excipients: DataFrame, recalled: DataFrame) -> DataFrame:
    """Return one row per inactive ingredient and product (`ndc9`) containing it, with a `recalled` flag."""
    recalled_products = (
        recalled.select("ndc9").distinct().withColumn("recalled", lit(True))
    )
    uses = excipients.groupBy("substance_rxcui", "ndc9").agg(
        F.min("substance_name").alias("substance_name")
    )
    return join_lookup(uses, recalled_products, "ndc9").fillna({"recalled": False})


@intermediate(excipient_uses)
def excipient_recall_rates(uses: DataFrame) -> DataFrame:
    """Compute the product recall rate for each inactive ingredient, and its ratio to the overall rate."""
    recall_rate = avg(col("recalled").cast("int"))
    overall_rate = uses.select("ndc9", "recalled").distinct().agg(recall_rate)
    return (
        uses.groupBy("substance_rxcui")
        .agg(
            F.min("substance_name").alias("substance_name"),
            count("*").alias("products"),
            count_if("recalled").alias("recalled_products"),
            recall_rate.alias("recall_rate"),
        )
        .withColumn("relative_rate", try_divide("recall_rate", overall_rate.scalar()))
    )
