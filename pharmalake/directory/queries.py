"""NDC directory jobs that read from a folder of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.directory import approvals, descriptions, groupings, packages, packaging
from pharmalake.plans.job_lakes import open_lake


def ndc_descriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one description row per NDC, merged by precedence from five sources."""
    return open_lake(spark, data_dir, warehouse_dir).get(descriptions.ndc_descriptions)


def ndc_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return source presence flags for each NDC that has a description."""
    return open_lake(spark, data_dir, warehouse_dir).get(descriptions.ndc_sources)


def unmapped_product_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest a product concept for each FDA description without an RxNorm mapping."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        descriptions.unmapped_product_match
    )


def ndc_formats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each NDC with its detected format and conversions to the other formats."""
    return open_lake(spark, data_dir, warehouse_dir).get(packages.ndc_formats)


def directory_substances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the substances in directory products, each with its strength and unit."""
    return open_lake(spark, data_dir, warehouse_dir).get(packages.directory_substances)


def directory_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the pharmacologic classes of directory products."""
    return open_lake(spark, data_dir, warehouse_dir).get(packages.directory_classes)


def ndc_associations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return outer packages with the NDCs extracted from their descriptions."""
    return open_lake(spark, data_dir, warehouse_dir).get(packages.ndc_associations)


def gtins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the GTINs of finished drug packages."""
    return open_lake(spark, data_dir, warehouse_dir).get(packages.gtins)


def packaging_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return package descriptions parsed into packaging levels."""
    return open_lake(spark, data_dir, warehouse_dir).get(packaging.packaging_components)


def packaging_kit_parts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return kit parts and their packaging levels."""
    return open_lake(spark, data_dir, warehouse_dir).get(packaging.packaging_kit_parts)


def pack_size(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the total quantity and units of each package."""
    return open_lake(spark, data_dir, warehouse_dir).get(packaging.pack_size)


def ndc_equivalence_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the therapeutic equivalence code of each package that has exactly one."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        approvals.ndc_equivalence_codes
    )


def product_applications(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the FDA applications under which each product is marketed."""
    return open_lake(spark, data_dir, warehouse_dir).get(approvals.product_applications)


def orange_book_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw Orange Book tables and return each product's patent and exclusivity protection."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.store(*approvals.ORANGE_BOOK_TABLES).get(approvals.protected_products)


def purple_book_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the raw Purple Book table of licensed biologics."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*approvals.PURPLE_BOOK_TABLES)
        .get(approvals.purple_book)
    )


def qumi_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw QUMI table and return interchangeable packages with their 11-digit NDCs."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.store(*groupings.GROUPING_TABLES).get(
        groupings.interchangeable_packages
    )
