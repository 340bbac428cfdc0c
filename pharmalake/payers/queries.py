"""Drug plan jobs that read from a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.payers import benefits, coverage
from pharmalake.plans.job_lakes import open_lake


def pharmacy_network_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw pharmacy network table from all network files, and summarize each plan's network."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*benefits.NETWORK_TABLES)
        .get(benefits.plan_networks)
    )


def plan_cost_sharing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each plan's member cost sharing by tier, days' supply and pharmacy channel."""
    return open_lake(spark, data_dir, warehouse_dir).get(benefits.plan_cost_sharing)


def plan_markup_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return quantiles of each insurer's markup, the ratio of negotiated cost to acquisition price."""
    return open_lake(spark, data_dir, warehouse_dir).get(benefits.plan_markup_quantiles)


def plan_drug_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each plan's covered drugs with their restrictions, negotiated cost and member cost sharing."""
    return open_lake(spark, data_dir, warehouse_dir).get(coverage.plan_drug_coverage)
