"""Market-level pricing metrics: weekly price inflation and generic versus brand competition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    lag,
    log,
    median,
    substring,
    when,
    zeroifnull,
)

from pharmalake.directory.approvals import (
    application_number,
    product_applications,
    protected_products,
)
from pharmalake.operators.joins import join_lookup
from pharmalake.operators.ranking import max_row_per_key
from pharmalake.plans.model import intermediate
from pharmalake.pricing.acquisition import released_prices
from pharmalake.pricing.history import PRICE, UNIT, last_prices
from pharmalake.terminology.package_codes import is_brand_product, ndc_to_product

CLASSIFICATION = "classification_for_rate_setting"


@intermediate(released_prices)
def acquisition_price_index(prices: DataFrame) -> DataFrame:
    """Compute chained generic and brand price indexes (base 100) that are unaffected by NDCs entering or leaving.

    Prices are deduplicated to one quote per NDC and release. A quote is matched if the NDC's previous quote, however
    old, has the same unit. A release's `link` is the geometric mean of the matched quotes' price ratios. Both
    windows hold at most one row per release date in each partition.
    """
    order_columns = ["effective_date", PRICE, UNIT, CLASSIFICATION]
    positive_prices = prices.filter(col(PRICE) > 0).select(
        "ndc", "as_of_date", *order_columns
    )
    quotes = max_row_per_key(positive_prices, ["ndc", "as_of_date"], order_columns)
    ndc_window, class_window = (
        Window.partitionBy(key).orderBy("as_of_date")
        for key in ("ndc", "classification")
    )
    price = col(PRICE).cast("double")
    log_ratio = when(
        lag(UNIT).over(ndc_window).eqNullSafe(col(UNIT)),
        log(price / lag(price).over(ndc_window)),
    )
    return (
        quotes.withColumn("log_ratio", log_ratio)
        .groupBy(col(CLASSIFICATION).alias("classification"), "as_of_date")
        .agg(
            count("*").alias("quoted_ndcs"),
            count("log_ratio").alias("matched_ndcs"),
            zeroifnull(avg("log_ratio")).alias("log_link"),
        )
        .withColumns(
            {
                "link": exp("log_link"),
                "price_index": 100 * exp(F.sum("log_link").over(class_window)),
            }
        )
        .drop("log_link")
    )


@intermediate(ndc_to_product, last_prices, product_applications, protected_products)
def generic_competition(
    packages: DataFrame, prices: DataFrame, applications: DataFrame, approved: DataFrame
) -> DataFrame:
    """Return brand and generic NDC counts, median prices and the brand's protection end date per clinical product.

    Only active 11-digit NDCs and prices from the current release are included. Spark's exact median keeps a count
    per distinct value, so memory use grows with a product's distinct prices rather than its number of NDCs.
    """
    active_packages = packages.filter(
        col("active") & col("ndc").rlike(r"\A[0-9]{11}\z")
    )
    product_ndcs = (
        active_packages.dropna(subset="clinical_product_rxcui")
        .groupBy("clinical_product_rxcui", "ndc", is_brand_product().alias("is_brand"))
        .agg(F.min("clinical_product_name").alias("name"))
    )
    current_prices = prices.filter(
        col("is_from_current_release") & (col(PRICE) > 0)
    ).select("ndc", PRICE)
    protection_end = greatest("last_patent_expiry", "last_exclusivity_date")
    expiry_dates = approved.groupBy(
        application_number().alias("applicationnumber")
    ).agg(F.max(protection_end).alias("last_day"))
    expiries_by_ndc = join_lookup(
        applications, expiry_dates, "applicationnumber", "inner"
    ).groupBy("ndc")
    is_brand = col("is_brand")

    def median_price(condition: Column) -> Column:
        return median(when(condition, col(PRICE).cast("double")))

    return (
        product_ndcs.join(current_prices, "ndc", "left")
        .join(expiries_by_ndc.agg(F.max("last_day").alias("last_day")), "ndc", "left")
        .groupBy("clinical_product_rxcui")
        .agg(
            F.min("name").alias("clinical_product_name"),
            count_if(is_brand).alias("brand_ndcs"),
            count_if(~is_brand).alias("generic_ndcs"),
            count_distinct(when(~is_brand, substring("ndc", 1, 5))).alias(
                "generic_labelers"
            ),
            median_price(is_brand).alias("brand_price"),
            median_price(~is_brand).alias("generic_price"),
            (median_price(~is_brand) / median_price(is_brand)).alias("price_ratio"),
            F.max(when(is_brand, col("last_day"))).alias("protected_until"),
        )
    )
