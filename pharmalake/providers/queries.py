"""Provider jobs that run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.job_lakes import open_lake
from pharmalake.providers.cost_reports import COST_REPORT_TABLES, hospital_profiles
from pharmalake.providers.covered_entities import entity_networks, load_workbook


def hospital_cost_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw cost report and cell tables, and build a hospital profile from each report."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*COST_REPORT_TABLES)
        .get(hospital_profiles)
    )


def covered_entities_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw 340B workbook tables, and count each entity's addresses and pharmacies."""
    return load_workbook(open_lake(spark, data_dir, warehouse_dir)).get(entity_networks)
