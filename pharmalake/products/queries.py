"""Product and substance jobs that run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.products import lookups, marts, substances


def product_sheet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the names, brand, ingredients, dose form and strength of every drug product."""
    return open_graph_lake(spark, data_dir, warehouse_dir).get(marts.product_sheet)


def product_synonyms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all synonyms for each prescribable product."""
    return open_lake(spark, data_dir, warehouse_dir).get(marts.product_synonyms)


def brand_related_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the brand and generic NDCs related to each brand product."""
    return open_lake(spark, data_dir, warehouse_dir).get(marts.brand_related_ndcs)


def product_excipients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the inactive ingredients of label products, with preservatives flagged."""
    return open_lake(spark, data_dir, warehouse_dir).get(substances.product_excipients)


def ndc_gluten_dye_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag the packages that contain gluten sources or dyes."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        substances.ndc_gluten_dye_flags
    )


def substance_registry_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw substance table and return the substances with their gluten and dye flags."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.store(*substances.REGISTRY_TABLES).get(substances.registered_substances)


def lookup_lists_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the five lookup tables and return the validation result for each input line."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*lookups.LOOKUP_TABLES)
        .get(lookups.lookup_list_lines)
    )
