"""Pricing jobs that run on a directory of landed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.pricing import billing, history, markets, packs
from pharmalake.pricing.delivery import deliver_pricing
from pharmalake.storage.scratch import new_scratch_path
from pharmalake.terminology.package_codes import ndc_to_product

# Default reference date for lookback flags, fixed so that reruns are reproducible.
REPORT_DATE = date(2025, 1, 20)


def price_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the price periods for each NDC."""
    return open_lake(spark, data_dir, warehouse_dir).get(history.price_history)


def latest_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return the latest price for each NDC, with product details and lookback flags."""
    return open_graph_lake(spark, data_dir, warehouse_dir).compute(
        history.latest_prices, today=today
    )


def product_price_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return every price period with product details and lookback flags."""
    return open_graph_lake(spark, data_dir, warehouse_dir).compute(
        history.product_price_history, today=today
    )


def quarterly_price_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return price increases and decreases per quarter, for generics and brands."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        history.quarterly_price_changes
    )


def pack_pricing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest acquisition price and the retail price of each package."""
    return open_lake(spark, data_dir, warehouse_dir).get(packs.pack_pricing)


def pack_pricing_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each package's acquisition price history with its retail price."""
    return open_lake(spark, data_dir, warehouse_dir).get(packs.pack_pricing_history)


def retail_price_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw retail price table and return it."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(packs.retail_prices)
        .get(packs.retail_prices)
    )


def billing_sheets_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw tables for the three billing sheets and return each package's payment limit."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*billing.BILLING_TABLES)
        .get(billing.package_payment_limits)
    )


def product_billing_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the HCPCS J codes under which products are billed."""
    return open_lake(spark, data_dir, warehouse_dir).get(billing.product_billing_codes)


def acquisition_price_index(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return chained weekly acquisition price indexes for generics and brands."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        markets.acquisition_price_index
    )


def generic_competition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return generic counts, generic-to-brand price ratios and brand protection end dates per clinical product."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .keep(ndc_to_product)
        .get(markets.generic_competition)
    )


def pricing_marts_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Build the price history and both pricing marts, and replace their previous export with sorted files."""
    return deliver_pricing(
        open_lake(spark, data_dir, warehouse_dir),
        delivery_dir or new_scratch_path(spark, "delivery"),
    )
