"""Defined daily doses (DDDs), parsed from landed ATC index pages and matched to products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    last,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
)

from pharmalake.classification.atc import CODE_LENGTHS
from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.text import decode, empty_to_null, strip_whitespace
from pharmalake.operators.joins import union_all
from pharmalake.operators.ranking import min_row_per_key
from pharmalake.plans.model import intermediate, raw, staging
from pharmalake.sources.delimited import Layout
from pharmalake.sources.landed import rxnconso, scraped_pages
from pharmalake.sources.pages import select_elements, select_first_table
from pharmalake.terminology.products import (
    INGREDIENT_COMPONENT_COLUMNS,
    clinical_product_single_ingredients,
)

INDEX_URL = "https://classes.example/index/?code="

# The anatomical main groups (ATC level 1), which are the roots of the index.
ROOT_CODES = ("A", "B", "C", "D", "G", "H", "J", "L", "M", "N", "P", "R", "S", "V")

# Maps each output column to its lowercase header in the dose table.
DOSE_HEADERS = {
    "atc_code": "atc code",
    "atc_name": "name",
    "ddd": "ddd",
    "uom": "u",
    "adm_route": "adm.r",
    "note": "note",
}
DOSE_COLUMNS = ("ddd", "uom", "adm_route", "note")

# Matches a dose after a class name: digits with at most one '.' and one ',', plus the rest of the string.
TRAILING_DOSE_PATTERN = (
    r"(?s)(?:\A| )(?=[.,]*[0-9])[0-9]*+(?:\.[0-9]*+,?|,[0-9]*+\.?)?[0-9]*+(?: .*)?\z"
)

ROUTE_FORMS = Layout("route_forms", ("route", "form"))


def _atc_level(code: Column | str) -> Column:
    return decode(
        F.length(code), {length: level for level, length in CODE_LENGTHS.items()}
    )


@staging(scraped_pages)
def index_pages(pages: DataFrame, index_url: str = INDEX_URL) -> DataFrame:
    """Select the ATC index pages, keyed by the class code in their URL."""
    code = substr("url", lit(len(index_url) + 1))
    return pages.filter(col("url").startswith(index_url)).select(
        code.alias("page_code"), "html"
    )


@raw(index_pages)
def index_entries(pages: DataFrame) -> DataFrame:
    """Parse the child classes listed on pages for levels 1 to 3, including unreachable pages."""
    listings = select_elements(
        pages.filter(_atc_level("page_code") <= 3), {"paragraphs": ("content", "p")}
    )
    lines = split(array_join(get("paragraphs", 1)["pieces"], "\n"), "[\r\n]")
    normalized_line = trim(regexp_replace("line", r"(?U)\s+", " "))
    code = col("words")[0]
    raw_name = get("words", 1)
    return (
        listings.select("page_code", explode(lines).alias("line"))
        .select(
            "page_code", evaluate_once(split(normalized_line, " ", 2)).alias("words")
        )
        .filter(code.startswith(col("page_code")) & code.rlike(r"\A[\p{L}0-9]+\z"))
        .filter(_atc_level(code) > _atc_level("page_code"))
        .select(
            col("page_code").alias("parent_code"),
            code.alias("atc_code"),
            coalesce(
                regexp_replace(raw_name, TRAILING_DOSE_PATTERN, ""), lit("N/A")
            ).alias("atc_name"),
            _atc_level(code).alias("atc_level"),
        )
        .distinct()
    )


@staging(index_entries)
def atc_index(entries: DataFrame) -> DataFrame:
    """Return the index entries on pages reachable from the anatomical main groups."""
    reachable_entries = entries.filter(col("parent_code").isin(*ROOT_CODES))
    for level in (2, 3):
        parent_codes = reachable_entries.filter(col("atc_level") == level).selectExpr(
            "atc_code AS parent_code"
        )
        reachable_entries = union_all(
            [reachable_entries, entries.join(parent_codes, "parent_code", "left_semi")]
        )
    return reachable_entries


@raw(index_pages, atc_index)
def daily_doses(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Parse the defined daily doses of level-5 classes from the table on each reachable level-4 page."""
    reachable_codes = index.filter(col("atc_level") == 4).selectExpr(
        "atc_code AS page_code"
    )
    tables = select_first_table(pages.filter(_atc_level("page_code") == 4)).join(
        reachable_codes, "page_code", "left_semi"
    )
    headers = transform(
        get("table_rows", 0), lambda cell: lower(strip_whitespace(cell))
    )

    def get_cell(header: str) -> Column:
        position = array_position("headings", header).cast("int") - 1
        return empty_to_null(strip_whitespace(get("cells", position)))

    # Forward-fill blank codes and names. Each window partition holds the rows of one page's table.
    page_window = Window.partitionBy("page_code").orderBy("position")
    dose_rows = (
        tables.select("page_code", "table_rows", headers.alias("headings"))
        .select(
            "page_code", "headings", posexplode("table_rows").alias("position", "cells")
        )
        .filter(col("position") > 0)
        .select(
            "page_code",
            "position",
            *(get_cell(header).alias(name) for name, header in DOSE_HEADERS.items())
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(page_window)
                for name in ("atc_code", "atc_name")
            }
        )
        .filter((_atc_level("atc_code") == 5) & coalesce(*DOSE_COLUMNS).isNotNull())
    )
    deduplicated = min_row_per_key(
        dose_rows, ["atc_code", "ddd", "uom", "adm_route"], ["page_code", "position"]
    )
    return deduplicated.select(*DOSE_HEADERS)


@intermediate(
    clinical_product_single_ingredients, rxnconso, daily_doses, ROUTE_FORMS.table
)
def product_daily_doses(
    products: DataFrame, atoms: DataFrame, doses: DataFrame, routes: DataFrame
) -> DataFrame:
    """Join clinical products to their ingredients' daily doses where the route matches the dose form."""
    classes = atoms.filter(col("sab") == "ATC").selectExpr(
        "rxcui AS ingredient_component_rxcui", "code AS atc_code"
    )
    route_forms = routes.toDF("adm_route", "dose_form_name").distinct()
    ingredient_doses = doses.join(route_forms, "adm_route").join(
        classes.distinct(), "atc_code"
    )
    product_columns = (
        "clinical_product_rxcui",
        "clinical_product_name",
        "component_rxcui",
        "dose_form_name",
    )
    return (
        products.join(
            ingredient_doses, ["ingredient_component_rxcui", "dose_form_name"]
        )
        .select(
            *product_columns, *INGREDIENT_COMPONENT_COLUMNS, "atc_code", *DOSE_COLUMNS
        )
        .distinct()
    )
