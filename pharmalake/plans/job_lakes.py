"""`Lake` factory functions for standalone jobs."""

from pyspark.sql import SparkSession

from pharmalake.directory.listings import use_loaded_listings
from pharmalake.plans.lake import Lake
from pharmalake.terminology.concepts import concept_relations, concepts


def open_lake(
    spark: SparkSession, data_dir: str | None, warehouse_dir: str | None
) -> Lake:
    """Open a lake in which tables loaded into the warehouse take precedence over landed tables."""
    return use_loaded_listings(Lake(spark, data_dir, warehouse_dir))


def open_graph_lake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Lake:
    """Open a lake for concept graph traversal. Each hop reads a narrow, clustered copy instead of the raw tables."""
    return open_lake(spark, data_dir, warehouse_dir).keep(concepts, concept_relations)
