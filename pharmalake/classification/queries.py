"""Classification jobs that run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pharmalake.classification import (
    atc,
    daily_doses,
    diseases,
    memberships,
    value_sets,
)
from pharmalake.plans.build import load_sources
from pharmalake.plans.job_lakes import open_graph_lake, open_lake
from pharmalake.terminology.products import clinical_product_components


def class_membership_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw class membership table from the RxClass API responses."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return load_sources(lake, ["rxclass"]).get(memberships.class_memberships)


def ndc_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map NDCs to their therapeutic class, vaccine code, controlled substance schedule and formulary class."""
    return open_lake(spark, data_dir, warehouse_dir).get(memberships.ndc_classes)


def atc_hierarchy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the five ATC levels flattened into columns, with the level-5 ingredient."""
    return open_lake(spark, data_dir, warehouse_dir).get(atc.atc_hierarchy)


def product_atc_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ATC classes of each product."""
    return open_lake(spark, data_dir, warehouse_dir).get(atc.product_atc_classes)


def atc_index_walk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every class in the ATC index that is reachable from the anatomical main groups."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .keep(daily_doses.index_entries)
        .get(daily_doses.atc_index)
    )


def daily_dose_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw defined daily dose table from the ATC index pages."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.store(daily_doses.index_entries, daily_doses.daily_doses).get(
        daily_doses.daily_doses
    )


def product_daily_doses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the defined daily doses that apply to each clinical product."""
    lake = open_graph_lake(spark, data_dir, warehouse_dir)
    return lake.keep(daily_doses.index_entries).get(daily_doses.product_daily_doses)


def disease_crosswalk_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw crosswalk that maps MeSH disease headings to clinical and billing codes."""
    return (
        open_lake(spark, data_dir, warehouse_dir)
        .store(diseases.disease_crosswalk)
        .get(diseases.disease_crosswalk)
    )


def ingredient_diseases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the disease codes linked to each ingredient."""
    return open_lake(spark, data_dir, warehouse_dir).get(diseases.ingredient_diseases)


def product_diseases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the disease codes linked to each clinical product."""
    return (
        open_graph_lake(spark, data_dir, warehouse_dir)
        .keep(clinical_product_components)
        .get(diseases.product_diseases)
    )


def latest_measure_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each quality measure."""
    return open_lake(spark, data_dir, warehouse_dir).get(
        value_sets.latest_measure_versions
    )


def value_set_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Expand the quality measure value sets into codes and overwrite the raw table."""
    lake = open_lake(spark, data_dir, warehouse_dir)
    return lake.store(value_sets.value_set_includes, value_sets.value_set_codes).get(
        value_sets.value_set_codes
    )
