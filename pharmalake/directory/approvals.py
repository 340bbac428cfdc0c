"""FDA approvals: the Orange Book (drugs, patents and equivalence codes) and the Purple Book (biologics)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, struct, when

from pharmalake.directory.packages import finished_packages
from pharmalake.functions.dates import parse_date
from pharmalake.operators.joins import join_lookup
from pharmalake.operators.ranking import unique_value_or_null
from pharmalake.plans.model import intermediate, raw, staging
from pharmalake.sources.delimited import REJECT_COLUMNS, Layout, names, with_rejects
from pharmalake.sources.landed import landed_lines
from pharmalake.terminology.package_codes import ndc_to_product

APPROVED_PRODUCTS = Layout(
    "ob_products",
    names(
        """ingredient df_route trade_name applicant strength appl_type appl_no product_no te_code approval_date
        rld rs type applicant_full_name"""
    ),
    "~",
)
PATENTS = Layout(
    "ob_patent",
    names(
        """appl_type appl_no product_no patent_no patent_expire_date_text drug_substance_flag drug_product_flag
        patent_use_code delist_flag submission_date"""
    ),
    "~",
)
EXCLUSIVITIES = Layout(
    "ob_exclusivity",
    names("appl_type appl_no product_no exclusivity_code exclusivity_date"),
    "~",
)
ORANGE_BOOK_TABLES = with_rejects(APPROVED_PRODUCTS, PATENTS, EXCLUSIVITIES)
APPROVAL_KEY = ["appl_type", "appl_no", "product_no"]

# Each report starts with three title lines, which are skipped as header lines.
BIOLOGICS = Layout(
    "purple_book",
    names(
        """nru applicant bla_number proprietary_name proper_name bla_type strength dosage_form
        route_of_administration product_presentation status licensure approval_date ref_product_proper_name
        ref_product_proprietary_name supplement_number submission_type license_number product_number center
        date_of_first_licensure exclusivity_expiration_date first_interchangeable_exclusivity_exp_date
        ref_product_exclusivity_exp_date orphan_exclusivity_exp_date"""
    ),
    header_line=3,
)


@staging(APPROVED_PRODUCTS.table, PATENTS.table, EXCLUSIVITIES.table)
def protected_products(
    products: DataFrame, patents: DataFrame, exclusivities: DataFrame
) -> DataFrame:
    """Return each approved product with its patent and exclusivity counts and their latest expiry dates."""

    def aggregate_protections(
        df: DataFrame, id_column: str, expiry_column: str, *output_columns: str
    ) -> DataFrame:
        latest_expiry = F.max(parse_date(expiry_column, "MMM d, yyyy"))
        return (
            df.groupBy(*APPROVAL_KEY)
            .agg(count_distinct(id_column), latest_expiry)
            .toDF(*APPROVAL_KEY, *output_columns)
        )

    patent_summary = aggregate_protections(
        patents,
        "patent_no",
        "patent_expire_date_text",
        "patent_count",
        "last_patent_expiry",
    )
    exclusivity_summary = aggregate_protections(
        exclusivities,
        "exclusivity_code",
        "exclusivity_date",
        "exclusivity_count",
        "last_exclusivity_date",
    )
    count_columns = ["patent_count", "exclusivity_count"]
    return (
        join_lookup(
            join_lookup(products.distinct(), patent_summary, APPROVAL_KEY),
            exclusivity_summary,
            APPROVAL_KEY,
        )
        .fillna(0, count_columns)
        .select(
            *products.columns,
            *count_columns,
            "last_patent_expiry",
            "last_exclusivity_date",
        )
    )


def _extract_product_list_lines(lines: DataFrame) -> DataFrame:
    """Return each report's full product list: the lines after the first blank line and the header that follows it."""
    body = BIOLOGICS.body(lines)
    blank_lines = body.filter(col("line_text").rlike(r"\A,*+\z"))
    dividers = blank_lines.groupBy("file_name").agg(F.min("line_no").alias("divider"))
    return join_lookup(body, dividers, "file_name", "inner").filter(
        col("line_no") > col("divider") + 1
    )


@raw(landed_lines)
def purple_book(lines: DataFrame) -> DataFrame:
    """Parse the full product list of each Purple Book report, skipping the preceding monthly changes section."""
    return BIOLOGICS.parse(
        _extract_product_list_lines(lines), keep=["file_name", "line_no"]
    )


@raw(landed_lines)
def purple_book_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines in the full product lists that cannot be parsed as records."""
    return BIOLOGICS.refused(_extract_product_list_lines(lines)).select(*REJECT_COLUMNS)


PURPLE_BOOK_TABLES = (purple_book, purple_book_rejects)


def application_number() -> Column:
    """Format an Orange Book application number to match the NDC directory."""
    return concat_ws(
        "", when(col("appl_type") == "A", "ANDA").otherwise("NDA"), "appl_no"
    )


@intermediate(finished_packages, APPROVED_PRODUCTS.table)
def ndc_equivalence_codes(packages: DataFrame, approved: DataFrame) -> DataFrame:
    """Map NDCs to their therapeutic equivalence code, keeping only NDCs whose approvals all have the same code."""
    # Wrap the code in a struct so that null counts as a distinct value.
    te_codes = (
        approved.select(application_number(), struct("te_code"))
        .toDF("application_number", "code")
        .distinct()
    )
    applications = (
        packages.filter(col("ndc").isNotNull())
        .selectExpr("ndc AS ndc11", "applicationnumber AS application_number")
        .distinct()
    )
    unambiguous_codes = (
        applications.join(te_codes, "application_number", "left")
        .groupBy("ndc11")
        .agg(unique_value_or_null(col("code")).alias("agreed"))
        .filter(col("agreed").isNotNull())
    )
    return join_lookup(applications, unambiguous_codes, "ndc11", "inner").selectExpr(
        *applications.columns,
        "agreed.te_code",
        "left(agreed.te_code, 2) AS first_two_te_code",
        "left(agreed.te_code, 1) AS first_one_te_code",
    )


@intermediate(finished_packages, ndc_to_product)
def product_applications(packages: DataFrame, products: DataFrame) -> DataFrame:
    """Map drug products to the NDA and ANDA applications under which their packages are marketed."""
    return (
        packages.filter(col("applicationnumber").rlike(r"\AA?NDA"))
        .join(products, "ndc", "left")
        .select("product_rxcui", "product_name", "applicationnumber", "ndc")
        .distinct()
    )
