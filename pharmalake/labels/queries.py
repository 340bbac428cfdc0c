"""Label jobs that read from a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.labels import mappings, organizations, packages, versions
from pharmalake.labels.documents import parsed_labels
from pharmalake.plans.job_lakes import open_lake
from pharmalake.plans.lake import Lake


def _open_lake_with_label_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *fields: str
) -> Lake:
    """Open a lake that parses only the requested label fields, since Spark can't prune columns in a Python parser."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    if lake.is_stored(parsed_labels):
        return lake
    return lake.use(
        parsed_labels, lake.compute(parsed_labels, facts=("set_id", *fields))
    )


def label_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the package NDCs declared by each label."""
    return _open_lake_with_label_fields(spark, data_dir, warehouse_dir, "ndcs").get(
        packages.label_ndcs
    )


def label_panel_images(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the images of each package panel."""
    return _open_lake_with_label_fields(spark, data_dir, warehouse_dir, "panels").get(
        packages.label_panel_images
    )


def label_panel_ndcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the NDCs printed on each package panel."""
    return (
        _open_lake_with_label_fields(spark, data_dir, warehouse_dir, "panels", "ndcs")
        .keep(parsed_labels)
        .get(packages.label_panel_ndcs)
    )


def ndc_label_images(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match package NDCs to label images."""
    return (
        _open_lake_with_label_fields(spark, data_dir, warehouse_dir, "panels", "ndcs")
        .keep(parsed_labels)
        .get(packages.ndc_label_images)
    )


def label_texts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each label's drug-interaction text and manufacturer statement."""
    lake = _open_lake_with_label_fields(
        spark, data_dir, warehouse_dir, "interaction_text", "organization_text"
    )
    return lake.get(organizations.label_texts)


def label_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the organizations named on each label."""
    return _open_lake_with_label_fields(
        spark, data_dir, warehouse_dir, "organizations"
    ).get(organizations.label_organizations)


def label_establishment_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the activities and associated products of each establishment on a label."""
    return _open_lake_with_label_fields(
        spark, data_dir, warehouse_dir, "organizations"
    ).get(organizations.label_establishment_items)


def label_organization_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the labelers, repackers and establishments in each label set."""
    lake = _open_lake_with_label_fields(
        spark,
        data_dir,
        warehouse_dir,
        "market_status",
        "organizations",
        "organization_text",
    )
    return lake.get(organizations.label_organization_metrics)


def repackager_origins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve repackaged products to their original products."""
    return _open_lake_with_label_fields(
        spark, data_dir, warehouse_dir, "repackagings"
    ).get(organizations.repackager_origins)


def label_mappings_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw label index tables and return each label version's concepts and classes."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(*mappings.INDEX_TABLES)
        .get(mappings.label_mappings)
    )


def label_version_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the changes to package NDCs, establishments and interaction text in each label version."""
    lake = _open_lake_with_label_fields(
        spark,
        data_dir,
        warehouse_dir,
        "version_number",
        "ndcs",
        "organizations",
        "interaction_text",
    )
    return lake.get(versions.label_version_changes)
