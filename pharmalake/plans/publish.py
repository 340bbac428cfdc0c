"""Audit data availability and publish non-empty tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pharmalake.operators.profile import count_rows
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model, resolve_lineage
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.copies import replacing

AUDIT_TABLE = "audit/data_availability"
AUDIT_SCHEMA = """
    table_name string,
    materialized string,
    has_data boolean,
    columns array<struct<name: string, type: string, nullable: boolean>>
"""


def _describe_columns(df: DataFrame) -> list[tuple[str, str, bool]]:
    return [
        (field.name, field.dataType.simpleString(), field.nullable)
        for field in df.schema
    ]


def publish(
    lake: Lake,
    publish_root: str,
    sources: Sequence[Model] = (),
    views: Sequence[Model] = (),
    tables: Sequence[Model] = (),
) -> DataFrame:
    """Build the tables, write an audit of all given models, and publish the non-empty sources and tables.

    Models whose data has never landed are skipped. Output is written to `<publish_root>/<name>`, overwriting
    any previous version. Returns the audit with the row count read back from each published table.
    """
    models_by_kind = {"source": sources, "view": views, "table": tables}
    kinds = {
        model: kind
        for kind, models in models_by_kind.items()
        for model in models
        if lake.is_available(model)
    }
    lake.store(
        *(model for model, kind in kinds.items() if kind == "table" and model.compute)
    )

    has_data = dict(
        zip(
            kinds,
            run_concurrently(
                lake.spark, lambda model: not lake.get(model).isEmpty(), kinds
            ),
            strict=True,
        )
    )
    audit_rows = [
        (model.name, kind, has_data[model], _describe_columns(lake.get(model)))
        for model, kind in kinds.items()
    ]
    audit_df = lake.warehouse.replace(
        AUDIT_TABLE, constant_rows(lake.spark, audit_rows, AUDIT_SCHEMA)
    )

    def publish_model(model: Model) -> tuple[tuple[str], DataFrame]:
        df = lake.get(model)
        path = f"{publish_root}/{model.name}"
        with replacing(lake.spark, path) as new_path:
            df.write.parquet(new_path)
        return (model.name,), lake.spark.read.schema(df.schema).parquet(path)

    to_publish = [
        model for model, kind in kinds.items() if has_data[model] and kind != "view"
    ]
    counts_df = count_rows(
        lake.spark,
        dict(run_concurrently(lake.spark, publish_model, to_publish)),
        ["table_name"],
    )
    return audit_df.join(counts_df, "table_name", "left").select(
        "table_name",
        "materialized",
        "has_data",
        col("columns.name").alias("column_names"),
        col("row_count").isNotNull().alias("published"),
        col("row_count").alias("published_rows"),
    )


def publish_with_ancestors(
    lake: Lake, publish_root: str, models: Sequence[Model]
) -> DataFrame:
    """Run `publish` on the models and their ancestors, treating raw tables as sources and staging models as views."""
    lineage = resolve_lineage(*models)
    sources, views = (
        [model for model in lineage if model.layer is layer]
        for layer in (Layer.RAW, Layer.STAGING)
    )
    return publish(
        lake,
        publish_root,
        sources,
        views,
        [model for model in lineage if model not in sources + views],
    )
