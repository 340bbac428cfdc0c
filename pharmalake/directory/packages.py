"""Join NDC directory packages to products and parse the lists and codes embedded in their text fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    lower,
    sort_array,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from pharmalake.directory.listings import FIELDS, in_listing
from pharmalake.functions.lists import evaluate_once, explode_with_position
from pharmalake.functions.ndc import (
    SEGMENTED_FORMATS,
    format_ndc11,
    gs1_company_prefix,
    gtin14,
    ndc9,
    ndc11,
    detect_ndc_format,
)
from pharmalake.functions.text import (
    extract_all_matches,
    extract_first_group,
    empty_to_null,
    null_to_empty,
    remove_substring,
)
from pharmalake.operators.joins import left_join_many
from pharmalake.plans.model import intermediate, mart, staging
from pharmalake.sources.landed import ndc_package, ndc_product
from pharmalake.terminology.package_codes import ndc_attributes

PRODUCT_KEY = ["listing", "productid"]
SUBSTANCE_LIST_COLUMNS = (
    "substancename",
    "active_numerator_strength",
    "active_ingred_unit",
)
DASHED_NDC_PATTERN = "(?<![0-9])[0-9]++-[0-9]++-[0-9]++"


@staging(ndc_package, ndc_product)
def directory_packages(packages: DataFrame, products: DataFrame) -> DataFrame:
    """All packages with their 11-digit NDCs, left-joined to their products. Duplicates are preserved."""
    id_columns = ("productid", "productndc")
    shared_columns = set(FIELDS[ndc_product]) & set(FIELDS[ndc_package])

    def build_aliases(prefix: str, fields: list[str]) -> dict[str, str]:
        return {
            name: f"{prefix}_{name}" if name in shared_columns else name
            for name in fields
            if name not in id_columns
        }

    product_aliases = build_aliases("product", FIELDS[ndc_product])
    package_aliases = build_aliases("package", FIELDS[ndc_package])
    normalized = packages.withColumnsRenamed(package_aliases).withColumn(
        "ndc11", ndc11("ndcpackagecode")
    )
    joined = left_join_many(
        normalized,
        products.drop("productndc").withColumnsRenamed(product_aliases),
        *PRODUCT_KEY,
    )
    return joined.select(
        "listing",
        "ndc11",
        *id_columns,
        *product_aliases.values(),
        *package_aliases.values(),
    )


def _build_description() -> Column:
    """Build a description such as 'Ibuprofen 200 mg/1 tablet [Brand Suffix]'. Unfinished drugs have no brand."""
    generic_parts = (
        null_to_empty(name)
        for name in (
            "nonproprietaryname",
            "active_numerator_strength",
            "active_ingred_unit",
        )
    )
    brand = when(
        (col("listing") != "unfinished") & col("proprietaryname").isNotNull(),
        concat(
            lit("["),
            concat_ws(" ", "proprietaryname", "proprietarynamesuffix"),
            lit("]"),
        ),
    )
    return trim(
        concat_ws(" ", *generic_parts, null_to_empty(lower("dosageformname")), brand)
    )


def _join_product_attributes(
    packages: DataFrame, products: DataFrame, *product_columns: Column | str
) -> DataFrame:
    """Left-join the given product columns to packages, normalizing each package code to an 11-digit `ndc`.

    Products are deduplicated first so that duplicate rows do not cause join fan-out.
    """
    normalized = packages.select(
        *PRODUCT_KEY,
        evaluate_once(ndc11("ndcpackagecode")).alias("ndc"),
        col("startmarketingdate").alias("package_startmarketingdate"),
    )
    return normalized.join(
        products.select(*PRODUCT_KEY, *product_columns).distinct(), PRODUCT_KEY, "left"
    )


@staging(ndc_package, ndc_product)
def described_packages(packages: DataFrame, products: DataFrame) -> DataFrame:
    """Packages from all listings with their product description, or '' if it is missing."""
    joined = _join_product_attributes(
        packages, products, _build_description().alias("fda_description")
    )
    return joined.select(
        "listing", "ndc", null_to_empty("fda_description").alias("fda_description")
    )


@staging(ndc_package, ndc_product)
def finished_packages(packages: DataFrame, products: DataFrame) -> DataFrame:
    """Finished drug packages with their application number, labeler and marketing start dates."""
    start_date = col("startmarketingdate").alias("product_startmarketingdate")
    return _join_product_attributes(
        in_listing("finished", packages),
        products,
        "applicationnumber",
        "labelername",
        start_date,
    )


@staging(ndc_product)
def directory_substances(products: DataFrame) -> DataFrame:
    """Each product's substance, strength and unit lists, zipped into rows and truncated to the shortest list."""
    substance_lists = products.select(*PRODUCT_KEY, *SUBSTANCE_LIST_COLUMNS).distinct()
    zipped = arrays_zip(
        *(
            split(empty_to_null(name), "; ", -1).alias(name)
            for name in SUBSTANCE_LIST_COLUMNS
        )
    )
    return (
        explode_with_position(substance_lists, zipped, "substance_line", "items")
        .select(*PRODUCT_KEY, "substance_line", "items.*")
        .dropna(subset=list(SUBSTANCE_LIST_COLUMNS))
    )


@staging(ndc_product)
def directory_classes(products: DataFrame) -> DataFrame:
    """Each product's 'name [type]' pharmacologic classes, sorted descending and exploded into numbered rows.

    A comma inside a class name produces an entry without a bracket, whose last character is dropped.
    """
    with_classes = products.filter(
        col("listing").isin("finished", "excluded") & (col("pharm_classes") != "")
    )
    entries = sort_array(split("pharm_classes", ",", -1), asc=False)
    class_name = when(
        col("piece").contains("["), substring_index("piece", "[", 1)
    ).otherwise(left("piece", length("piece") - 1))
    class_lists = with_classes.select(*PRODUCT_KEY, "pharm_classes").distinct()
    return explode_with_position(class_lists, entries, "class_line", "piece").select(
        *PRODUCT_KEY,
        "class_line",
        trim(class_name).alias("class_name"),
        extract_first_group("piece", r"(?s)\A[^\[]*+\[(.*)\]").alias("class_type"),
    )


@intermediate(ndc_attributes, ndc_package)
def ndc_formats(attributes: DataFrame, packages: DataFrame) -> DataFrame:
    """Each raw NDC with its occurrence count, detected format and conversions to the other formats."""
    codes = (
        attributes.select("ndc").union(packages.select("ndcpackagecode")).toDF("code")
    )
    conversions = {
        f"as_{name.replace('-', '')}": format_ndc11("ndc11", name)
        for name in SEGMENTED_FORMATS
    }
    return (
        codes.groupBy("code")
        .agg(count("*").alias("occurrences"))
        .withColumns({"format": detect_ndc_format("code"), "ndc11": ndc11("code")})
        .withColumns({"ndc9": ndc9("ndc11"), **conversions})
    )


@mart(ndc_package)
def ndc_associations(packages: DataFrame) -> DataFrame:
    """NDCs extracted from each package description, linking an outer package to its inner packages."""
    descriptions = (
        in_listing("finished", packages)
        .selectExpr("ndcpackagecode AS outer_ndc", "packagedescription")
        .distinct()
        .select(
            "outer_ndc", ndc11("outer_ndc").alias("outer_ndc11"), "packagedescription"
        )
    )
    extracted = explode_with_position(
        descriptions,
        extract_all_matches("packagedescription", DASHED_NDC_PATTERN),
        "ndc_line",
        "ndc",
    )
    return extracted.withColumn("ndc11", ndc11("ndc"))


@mart(ndc_package)
def gtins(packages: DataFrame) -> DataFrame:
    """The GTIN-14, GTIN-12 and GS1 company prefix of each finished drug package."""
    codes = (
        in_listing("finished", packages)
        .selectExpr("ndcpackagecode AS ndc")
        .dropna()
        .distinct()
    )
    return (
        codes.select(
            "ndc",
            ndc11("ndc").alias("ndc11"),
            remove_substring("ndc", "-").alias("ndc10"),
        )
        .withColumn("gtin14", gtin14("ndc10"))
        .withColumns(
            {
                "gtin12": substring("gtin14", 3, 12),
                "gs1_company_prefix": gs1_company_prefix("ndc"),
            }
        )
    )
