"""Parse current drug shortages from scraped list and detail pages."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
)

from pharmalake.functions.dates import DATE_PATTERNS, parse_date
from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.numbers import parse_integer
from pharmalake.functions.text import (
    extract_first_group,
    null_to_empty,
    piece,
    remove_substring,
)
from pharmalake.operators.joins import join_lookup
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import intermediate, raw, staging
from pharmalake.pricing.history import PRICE, last_prices
from pharmalake.sources.landed import scraped_pages
from pharmalake.sources.pages import element_text, select_elements
from pharmalake.terminology.package_codes import ndc_to_product

log = logging.getLogger(__name__)

SHORTAGE_SITE = "https://shortages.example/"

# HTML element IDs for the shortage list and for each shortage's notes, items and dates.
LIST_ID = "1_dsGridView"
NOTE_IDS = {
    "shortage_reasons": "1_lblReason",
    "resupply_dates": "1_lblResupply",
    "alternatives_and_management": "1_lblAlternatives",
    "care_implications": "1_lblImplications",
    "safety_notices": "1_lblSafety",
}
ITEM_IDS = {"affected": "1_lblProducts", "available": "1_lblAvailable"}
DATES_ID = "1_lblUpdated"

PAGE_DATE_FORMAT = "MMMM d, yyyy"
LAST_COMMA_IN_PARENS_PATTERN = r"(\([^)]*),([^,)]*+\))"


def _shortage_id() -> Column:
    return parse_integer(piece("detail_url", "=", 2), "bigint").alias("id")


@staging(scraped_pages)
def listed_shortages(pages: DataFrame, site_url: str = SHORTAGE_SITE) -> DataFrame:
    """Return each distinct link on the list pages, joined to the text of its detail page if it was fetched."""
    list_pages = select_elements(
        pages.filter(col("site") == "shortage_list").select("html"),
        {"links": (LIST_ID, "a")},
    )
    links = (
        list_pages.select(explode("links").alias("link"))
        .select(
            col("link.href").alias("detail_url"),
            element_text(col("link")).alias("name"),
        )
        .filter(col("detail_url").isNotNull())
        .distinct()
    )
    selectors = {
        name: (element_id, "li") for name, element_id in (NOTE_IDS | ITEM_IDS).items()
    } | {"dates": (DATES_ID, "p")}
    relative_url = substr("url", lit(len(site_url) + 1)).alias("detail_url")
    details = select_elements(
        pages.filter(col("url").startswith(site_url)).select(relative_url, "html"),
        selectors,
    )
    detail_text = details.withColumns(
        {name: transform(name, element_text) for name in selectors}
    )
    return links.join(detail_text, "detail_url", "left")


@raw(listed_shortages)
def shortages(listed: DataFrame) -> DataFrame:
    """Return the current shortages with their notes and dates."""

    def extract_date(label: str) -> Column:
        return parse_date(
            extract_first_group(
                get("dates", 0), f"{label} ({DATE_PATTERNS[PAGE_DATE_FORMAT]})"
            ),
            PAGE_DATE_FORMAT,
        )

    return listed.select(
        "detail_url",
        "name",
        _shortage_id(),
        *NOTE_IDS,
        extract_date("Created").alias("created_date"),
        extract_date("Updated").alias("updated_date"),
    )


@raw(listed_shortages)
def shortage_items(listed: DataFrame) -> DataFrame:
    """Return each shortage's affected and available items as text, dropping remarks (entries without a comma)."""
    return (
        listed.select("detail_url", *ITEM_IDS)
        .distinct()
        .unpivot("detail_url", list(ITEM_IDS), "ndc_type", "items")
        .select("detail_url", "ndc_type", explode("items").alias("item"))
        .filter(col("item").contains(","))
    )


def load_shortages(lake: Lake) -> Lake:
    """Overwrite both shortage tables. A scrape with no links is treated as failed and leaves them unchanged."""
    if lake.keep(listed_shortages).get(listed_shortages).isEmpty():
        log.warning("the list pages name no shortage; keeping the stored tables")
        return lake
    return lake.store(shortages, shortage_items)


@staging(shortage_items)
def shortage_ndcs(items: DataFrame) -> DataFrame:
    """Parse each shortage item into product, manufacturer, description and NDC."""
    cleaned_text = evaluate_once(
        regexp_replace("item", LAST_COMMA_IN_PARENS_PATTERN, "$1$2")
    )
    fields = col("pieces")
    return (
        items.withColumn("text", cleaned_text)
        .withColumn("pieces", split("text", ",", -1))
        .select(
            _shortage_id(),
            fields[0].alias("product"),
            null_to_empty(get(fields, 1)).alias("manufacturer"),
            array_join(
                F.slice(fields, 3, greatest(size(fields) - 3, lit(0))), ","
            ).alias("description"),
            remove_substring(
                extract_first_group("text", "([0-9]{5}-[0-9]{4}-[0-9]{2})"), "-"
            ).alias("ndc_11"),
            "ndc_type",
        )
    )


@intermediate(shortage_ndcs, ndc_to_product, last_prices)
def shortage_alternatives(
    items: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """For each drug in shortage, summarize the active packages of its clinical product that no shortage affects.

    Alternatives are counted and priced once per clinical product, avoiding a pairwise join with affected packages.
    """
    product_key = "clinical_product_rxcui"
    affected = (
        items.filter("ndc_type = 'affected' AND ndc_11 IS NOT NULL")
        .selectExpr("id", "ndc_11 AS ndc")
        .distinct()
    )
    packages = (
        products.dropna(subset=["ndc", product_key])
        .groupBy("ndc", product_key)
        .agg(F.max("active").alias("active"))
    )
    current_prices = prices.filter(
        col("is_from_current_release") & (col(PRICE) > 0)
    ).select("ndc", struct(PRICE, "ndc").alias("offer"))
    alternatives = (
        packages.filter("active")
        .join(affected, "ndc", "left_anti")
        .join(current_prices, "ndc", "left")
        .groupBy(product_key)
        .agg(count("*").alias("alternative_ndcs"), F.min("offer").alias("cheapest"))
    )
    affected_counts = (
        affected.join(packages, "ndc")
        .groupBy("id", product_key)
        .agg(count("*").alias("affected_ndcs"))
    )
    return join_lookup(affected_counts, alternatives, product_key).selectExpr(
        *affected_counts.columns,
        "zeroifnull(alternative_ndcs) AS alternative_ndcs",
        "cheapest.ndc AS cheapest_ndc",
        f"cheapest.{PRICE} AS cheapest_per_unit",
    )
