"""Recall and shortage jobs that run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.safety import hazard_classes, recalls, shortages
from pharmalake.terminology.package_codes import ndc_to_product


def recall_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the package NDCs found in each recall's description or JSON metadata."""
    return open_lake(spark, data_dir, warehouse_dir).get(recalls.recall_ndcs)


def recall_excipients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each package's ingredients joined to its product's recalls."""
    lake = open_graph_lake(spark, data_dir, warehouse_dir)
    return lake.keep(recalls.recall_ndcs, ndc_to_product).get(recalls.recall_excipients)


def excipient_recall_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the recall rate of the products containing each inactive ingredient."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .keep(recalls.excipient_uses)
        .get(recalls.excipient_recall_rates)
    )


def recall_class_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the hazard class of recent and unclassified recalls."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        hazard_classes.predicted_hazard_classes
    )


def shortage_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw shortage and shortage item tables, and return the shortages."""
    return shortages.load_shortages(open_lake(spark, data_dir, warehouse_dir)).get(
        shortages.shortages
    )


def shortage_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the affected and available packages for each shortage."""
    return open_lake(spark, data_dir, warehouse_dir).get(shortages.shortage_ndcs)


def shortage_alternatives(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the unaffected packages that could replace each drug in shortage, and find the cheapest."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.keep(shortages.shortage_ndcs, ndc_to_product).get(
        shortages.shortage_alternatives
    )
