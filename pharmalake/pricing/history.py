"""Price history: collapse weekly full-snapshot releases into one row per NDC and price period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    current_date,
    date_add,
    date_diff,
    date_sub,
    isnull,
    lag,
    lead,
    lit,
    quarter,
    signum,
    struct,
    try_divide,
    when,
)

from pharmalake.functions.dates import quarter_start
from pharmalake.functions.text import decode
from pharmalake.operators.joins import join_lookup
from pharmalake.operators.ranking import nulls_last_sort_key
from pharmalake.plans.model import intermediate, staging
from pharmalake.pricing.acquisition import released_prices
from pharmalake.terminology.package_codes import is_brand_product, ndc_to_product
from pharmalake.terminology.products import clinical_product_ingredients

PRICE, UNIT = "nadac_per_unit", "pricing_unit"
START_DATE_KEY = ["ndc", "start_date"]
OBSERVATION_KEY = (*START_DATE_KEY, PRICE, UNIT, "nadac_description")
PERIOD_COLUMNS = ("ndc", "nadac_description", PRICE, UNIT, "start_date", "end_date")

# A release is valid on its release date and for this many days afterwards.
RELEASE_VALIDITY_DAYS = 6
LOOKBACK_DAYS = (30, 60, 90, 180, 365)


def to_observations(prices: DataFrame) -> DataFrame:
    column_mapping = {
        "effective_date": "start_date",
        "ndc_description": "nadac_description",
        "as_of_date": "last_listed",
    }
    return prices.withColumnsRenamed(column_mapping).select(
        *OBSERVATION_KEY, "last_listed"
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*OBSERVATION_KEY).agg(
        F.max("last_listed").alias("last_listed")
    )


@intermediate(released_prices)
def price_sightings(prices: DataFrame) -> DataFrame:
    """Deduplicate price observations, keeping each one's latest release date. These suffice to build the history."""
    return merge_sightings(to_observations(prices))


@staging(released_prices)
def current_release(prices: DataFrame) -> DataFrame:
    """Return a single row with the latest release date."""
    return prices.agg(F.max("as_of_date").alias("as_of_date"))


def _is_current(release: DataFrame) -> Column:
    return (col(PRICE).isNotNull() & (col("last_seen") == release.scalar())).alias(
        "is_from_current_release"
    )


def _listing_sort_key() -> Column:
    """Return the sort key for an NDC's observations; the maximum is its latest listing."""
    return struct("last_listed", "start_date", "nadac_description")


def _rank_periods_within_day(sightings: DataFrame) -> DataFrame:
    """Return one row per period, with first/last flags and the previous price within its NDC and start date."""
    day_window = Window.partitionBy(*START_DATE_KEY).orderBy(
        "last_seen", asc_nulls_last(PRICE), asc_nulls_last(UNIT)
    )
    return (
        sightings.repartition(*START_DATE_KEY)
        .groupBy(*START_DATE_KEY, PRICE, UNIT)
        .agg(F.max("last_listed").alias("last_listed"))
        .withColumn(
            "last_seen",
            F.max("last_listed").over(Window.partitionBy(*START_DATE_KEY, PRICE)),
        )
        .withColumns(
            {
                "opens_day": lag("last_seen").over(day_window).isNull(),
                "closes_day": lead("last_seen").over(day_window).isNull(),
                "earlier_price": lag(PRICE).over(day_window),
            }
        )
    )


def _with_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Add each period's previous price, next start date and `is_first_price` flag.

    Only the first and last period of a day need values from other days, so only they enter the NDC-wide window
    partition. This limits that partition to two rows per start date.
    """
    is_first_of_day = col("opens_day")
    is_last_of_day = col("closes_day")
    ndc_window = Window.partitionBy("ndc", "inside_day").orderBy(
        "start_date", is_last_of_day
    )
    last_seen_key = struct("last_seen", "start_date")
    min_last_seen_key = F.min(last_seen_key).over(
        ndc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return periods.withColumn(
        "inside_day", when(~is_first_of_day & ~is_last_of_day, col("start_date"))
    ).withColumns(
        {
            "previous_price": when(
                is_first_of_day, lag(PRICE).over(ndc_window)
            ).otherwise(col("earlier_price")),
            "next_start": when(
                is_last_of_day, lead("start_date").over(ndc_window)
            ).otherwise(col("start_date")),
            "is_first_price": is_first_of_day & (last_seen_key == min_last_seen_key),
        }
    )


@intermediate(price_sightings, current_release)
def price_history(sightings: DataFrame, release: DataFrame) -> DataFrame:
    """Build the price periods for each NDC, with the price change from the previous period.

    A period ends the day before the next one starts; the final period ends when the last release that listed it
    expires. The description comes from the NDC's latest listing, and periods starting after that listing's effective
    date are dropped as withdrawn. `is_first_price` flags the period with the earliest `last_seen` date.

    Periods are ordered within each start date first and then across dates, so that no window partition has to
    hold all the periods of an NDC.
    """
    latest_listings = sightings.groupBy("ndc").agg(
        F.max(_listing_sort_key()).alias("newest")
    )
    valid_periods = (
        join_lookup(
            _rank_periods_within_day(sightings), latest_listings, "ndc", "inner"
        )
        .filter(col("start_date") <= col("newest.start_date"))
        .withColumn("nadac_description", col("newest.nadac_description"))
    )
    price_change = col(PRICE) - col("previous_price")
    return (
        _with_adjacent_periods(valid_periods)
        .withColumn(
            "end_date",
            coalesce(
                date_sub("next_start", 1), date_add("last_seen", RELEASE_VALIDITY_DAYS)
            ),
        )
        .select(
            *PERIOD_COLUMNS,
            "is_first_price",
            isnull("next_start").alias("is_last_price"),
            price_change.alias("dollar_change"),
            try_divide(
                price_change.cast("double"), col("previous_price").cast("double")
            ).alias("percent_change"),
            signum(price_change).cast("int").alias("change_type"),
            _is_current(release),
        )
    )


@intermediate(price_sightings, current_release)
def last_prices(sightings: DataFrame, release: DataFrame) -> DataFrame:
    """Return each NDC's last `price_history` period, using two aggregations to avoid sorting the full history."""
    prices = sightings.groupBy(*START_DATE_KEY, PRICE).agg(
        F.max(_listing_sort_key()).alias("listing"),
        F.max(nulls_last_sort_key(UNIT))[UNIT].alias(UNIT),
    )
    return (
        prices.withColumn("last_seen", col("listing.last_listed"))
        .groupBy("ndc")
        .agg(
            F.max("listing").alias("newest"),
            F.max(nulls_last_sort_key("last_seen", "start_date", PRICE, UNIT)).alias(
                "last"
            ),
        )
        .select("ndc", "newest.nadac_description", "last.*")
        .withColumn("end_date", date_add("last_seen", RELEASE_VALIDITY_DAYS))
        .select(*PERIOD_COLUMNS, _is_current(release))
    )


def _generic_brand_indicator(is_brand: Column) -> Column:
    return decode(is_brand, {True: "brand", False: "generic"}, "unknown")


def _with_products(
    periods: DataFrame, products: DataFrame, ingredients: DataFrame, today: date | None
) -> DataFrame:
    name_columns = ("product_name", "clinical_product_name", "ingredient_name")
    product_details = (
        join_lookup(
            products,
            ingredients.select("clinical_product_rxcui", "ingredient_name"),
            "clinical_product_rxcui",
        )
        .select("ndc", *name_columns, is_brand_product().alias("is_brand"))
        .distinct()
    )
    days_since_end = date_diff(
        current_date() if today is None else lit(today), "end_date"
    )
    return periods.join(product_details, "ndc", "left").select(
        *periods.columns,
        *name_columns,
        _generic_brand_indicator(col("is_brand")).alias("generic_brand_indicator"),
        *(
            (days_since_end <= days).alias(f"is_within_{days}_days")
            for days in LOOKBACK_DAYS
        ),
    )


@intermediate(last_prices, ndc_to_product, clinical_product_ingredients)
def latest_prices(
    prices: DataFrame,
    products: DataFrame,
    ingredients: DataFrame,
    today: date | None = None,
) -> DataFrame:
    """Return each NDC's latest price with product details and lookback flags for how recently it was in effect."""
    return _with_products(prices, products, ingredients, today)


@intermediate(price_history, ndc_to_product, clinical_product_ingredients)
def product_price_history(
    history: DataFrame,
    products: DataFrame,
    ingredients: DataFrame,
    today: date | None = None,
) -> DataFrame:
    """Return every price period with product details and lookback flags for how recently it was in effect."""
    return _with_products(history, products, ingredients, today)


@intermediate(price_history, ndc_to_product)
def quarterly_price_changes(history: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the count and percentage range of generic and brand price changes by quarter."""
    brand_flags = products.groupBy("ndc").agg(
        F.max(is_brand_product()).alias("is_brand")
    )
    change_types = {"increases": 1, "decreases": -1, "unchanged": 0}
    return (
        join_lookup(history.filter(col("change_type").isNotNull()), brand_flags, "ndc")
        .groupBy(
            quarter_start("start_date").alias("quarter_start"),
            quarter("start_date").alias("quarter"),
            _generic_brand_indicator(col("is_brand")).alias("kind"),
        )
        .agg(
            count_distinct("ndc").alias("ndcs"),
            *(
                count_if(col("change_type") == sign).alias(name)
                for name, sign in change_types.items()
            ),
            F.max("percent_change").alias("max_percent_change"),
            F.min("percent_change").alias("min_percent_change"),
        )
    )
