"""HCPCS billing codes, their Medicare payment limits and the products and packages billed under them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, replace, translate

from pharmalake.functions.ndc import ndc11
from pharmalake.functions.numbers import parse_number
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.delimited import names, with_rejects
from pharmalake.sources.landed import rxnconso, rxnsat
from pharmalake.sources.sheets import Sheet
from pharmalake.terminology.concepts import PRODUCT_TYPES, filter_by_term_type


def _normalize_header(heading: Column) -> Column:
    return translate(lower(heading), " ", "_")


def _normalize_limit_header(heading: Column) -> Column:
    return replace(
        translate(_normalize_header(heading), "-", "_"), lit("%"), lit("_percentage")
    )


BILLING_CODES = Sheet(
    "hcpcs",
    header_line=1,
    expected=names("hcpc long_description"),
    column_name=_normalize_header,
)
PAYMENT_LIMITS = Sheet(
    "asp_limits",
    header_line=9,
    expected=names("hcpcs_code payment_limit"),
    column_name=_normalize_limit_header,
)
BILLED_PACKAGES = Sheet(
    "ndc_hcpcs",
    header_line=9,
    expected=names("hcpcs_code labeler_name ndc drug_name billunitspkg"),
    column_name=_normalize_header,
)
SHEETS = (BILLED_PACKAGES, BILLING_CODES, PAYMENT_LIMITS)
BILLING_TABLES = with_rejects(*SHEETS)


@staging(BILLED_PACKAGES.table, BILLING_CODES.table, PAYMENT_LIMITS.table)
def package_payment_limits(
    packages: DataFrame, codes: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return each billed package with its HCPCS payment limit, per billing unit and per package."""
    billed_packages = packages.filter(col("hcpcs_code").isNotNull()).select(
        "hcpcs_code",
        "labeler_name",
        "ndc",
        "drug_name",
        ndc11("ndc").alias("ndc11"),
        parse_number("billunitspkg").alias("billunitspkg"),
    )
    descriptions = codes.selectExpr("hcpc AS hcpcs_code", "long_description")
    limit_amounts = limits.select(
        "hcpcs_code", parse_number("payment_limit").alias("payment_limit")
    )
    return (
        billed_packages.distinct()
        .join(descriptions.distinct(), "hcpcs_code", "left")
        .join(limit_amounts.distinct(), "hcpcs_code", "left")
        .withColumn("package_limit", col("payment_limit") * col("billunitspkg"))
    )


@intermediate(rxnsat, rxnconso)
def product_billing_codes(attributes: DataFrame, atoms: DataFrame) -> DataFrame:
    """Map products to their HCPCS J codes, including product names from every source vocabulary."""
    j_codes = attributes.filter((col("atn") == "DHJC") & col("atv").startswith("J"))
    products = filter_by_term_type(atoms, *PRODUCT_TYPES).selectExpr(
        "rxcui", "tty", "str AS drug_name"
    )
    return (
        j_codes.selectExpr("rxcui", "atv AS hcpcs_code")
        .distinct()
        .join(products.distinct(), "rxcui")
    )
