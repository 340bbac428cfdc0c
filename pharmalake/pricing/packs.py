"""Acquisition and retail price comparison, per unit and per pack."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from pharmalake.directory.packaging import pack_size
from pharmalake.functions.numbers import parse_dollar_amount
from pharmalake.operators.joins import union_all
from pharmalake.plans.model import mart, raw, staging
from pharmalake.pricing.acquisition import released_prices
from pharmalake.pricing.history import PRICE, last_prices, price_history
from pharmalake.sources.landed import api_responses
from pharmalake.sources.responses import parse_json_responses
from pharmalake.terminology.package_codes import ndc_to_product

PRICE_LIST_RESPONSE_SCHEMA = """
    results array<struct<
        ndc: string,
        medication_name: string,
        brand_name: string,
        form: string,
        strength: string,
        unit_price: string,
        unit_billing_price: string
    >>
"""


@raw(api_responses)
def retail_prices(responses: DataFrame) -> DataFrame:
    """Parse a mail-order pharmacy's price list, adding numeric amounts for its currency strings."""
    return (
        parse_json_responses(responses, "retail_prices", PRICE_LIST_RESPONSE_SCHEMA)
        .select(inline("results"))
        .distinct()
        .withColumn("unit_amount", parse_dollar_amount("unit_price"))
        .withColumn("billing_amount", parse_dollar_amount("unit_billing_price"))
    )


@staging(retail_prices, released_prices)
def retail_only_codes(retail: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the NDCs that have a retail price but never had an acquisition price.

    Unioning them with the acquisition side avoids a full outer join, where Spark cannot split skewed partitions.
    """
    return (
        retail.select("ndc")
        .dropna()
        .distinct()
        .join(prices.select("ndc").distinct(), "ndc", "left_anti")
    )


def _build_pack_pricing(
    acquisition: DataFrame, retail_only: DataFrame, retail: DataFrame, packs: DataFrame
) -> DataFrame:
    return (
        union_all([acquisition, retail_only])
        .join(retail, "ndc", "left")
        .join(packs.withColumnRenamed("ndc11", "ndc"), "ndc", "left")
        .selectExpr(
            *acquisition.columns,
            f"total_product * {PRICE} AS nadac_per_pack",
            "medication_name AS retail_description",
            "unit_price AS retail_per_unit",
            "unit_billing_price AS retail_per_billing_unit",
            "total_product * unit_amount AS retail_per_pack",
            "total_product * billing_amount AS retail_per_billing_pack",
            "total_product AS pack_size",
            "innermost_unit AS unit_of_measure",
            "outermost_unit AS saleable_unit",
            "packagedescription AS fda_package_description",
        )
        .distinct()
    )


@mart(last_prices, ndc_to_product, retail_only_codes, retail_prices, pack_size)
def pack_pricing(
    prices: DataFrame,
    products: DataFrame,
    retail_only: DataFrame,
    retail: DataFrame,
    packs: DataFrame,
) -> DataFrame:
    """Return the latest acquisition price and the retail price of each package, per unit and per pack."""
    product_prices = prices.join(
        products.select("ndc", "product_name").distinct(), "ndc", "left"
    )
    return _build_pack_pricing(
        product_prices.select("ndc", "product_name", "nadac_description", PRICE),
        retail_only,
        retail,
        packs,
    )


@mart(price_history, retail_only_codes, retail_prices, pack_size)
def pack_pricing_history(
    history: DataFrame, retail_only: DataFrame, retail: DataFrame, packs: DataFrame
) -> DataFrame:
    """Return each package's acquisition price history with its retail price, per unit and per pack."""
    periods = history.select(
        "ndc", "start_date", "end_date", "nadac_description", PRICE
    )
    return _build_pack_pricing(periods, retail_only, retail, packs)
