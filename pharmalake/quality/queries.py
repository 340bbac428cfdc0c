"""Data quality jobs that run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.quality import suites
from pharmalake.terminology.package_codes import ndc_to_product
from pharmalake.terminology.products import (
    clinical_product_components,
    clinical_product_ingredients,
)


def schema_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return identifiers and codes that fail a not-null, uniqueness, accepted-values or referential integrity test."""
    return open_lake(spark, data_dir, warehouse_dir).get(suites.failed_core_tests)


def source_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return test failures for the cost reports, the 340B workbook and the shortage list."""
    return open_lake(spark, data_dir, warehouse_dir).get(suites.failed_source_tests)


def model_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return test failures for the terminology models, price periods and marts."""
    lake = open_graph_lake(spark, data_dir, warehouse_dir).keep(
        ndc_to_product, clinical_product_components
    )
    return lake.keep(clinical_product_ingredients).get(suites.failed_model_tests)
