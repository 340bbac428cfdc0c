"""MEPS household jobs that read from a folder of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.households.estimates import ingredient_estimates, ingredient_fills
from pharmalake.households.fills import (
    fills_with_conditions,
    meps_conditions,
    meps_medicines,
)
from pharmalake.plans.job_lakes import open_graph_lake, open_lake


def household_files_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw fill and condition tables and return each fill with the person's conditions."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(meps_medicines, meps_conditions)
        .get(fills_with_conditions)
    )


def household_ingredient_estimates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return survey-weighted population estimates of fills, users and spending per ingredient."""
    return (
        open_graph_lake(spark, data_dir, warehouse_dir)
        .keep(ingredient_fills)
        .get(ingredient_estimates)
    )
