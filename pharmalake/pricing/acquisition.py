"""Load the weekly National Average Drug Acquisition Cost (NADAC) files."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.lake import Lake
from pharmalake.plans.model import raw, staging
from pharmalake.quality.checks import find_incomplete_rows
from pharmalake.sources.landed import nadac

NADAC_DATE_FORMAT = "MM/dd/yyyy"


def read_price_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read price CSV files with the NADAC schema. A malformed price or date fails the job instead of becoming null."""
    return spark.read.csv(
        paths,
        nadac.schema,
        header=True,
        escape='"',
        dateFormat=NADAC_DATE_FORMAT,
        mode="FAILFAST",
    )


@raw(nadac)
def incomplete_prices(prices: DataFrame) -> DataFrame:
    """Loaded price records that are missing a description, NDC or effective date."""
    return find_incomplete_rows(prices, ["ndc_description", "ndc", "effective_date"])


@staging(nadac)
def distinct_prices(prices: DataFrame) -> DataFrame:
    """Price records with exact duplicates removed."""
    return prices.distinct()


@staging(nadac)
def released_prices(prices: DataFrame) -> DataFrame:
    """Price records with a non-null NDC, effective date and release date."""
    return prices.filter(
        "ndc IS NOT NULL AND effective_date IS NOT NULL AND as_of_date IS NOT NULL"
    )


def load_prices(lake: Lake, paths: str | list[str]) -> Lake:
    """Overwrite the raw price table from the given files and store a report of its incomplete rows."""
    return lake.load({nadac: read_price_files(lake.spark, paths)}).store(
        incomplete_prices
    )
