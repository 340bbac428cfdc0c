"""Expose warehouse tables to Spark SQL as session-scoped temporary views."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from pharmalake.plans.catalog import discover_models
from pharmalake.plans.job_lakes import open_lake
from pharmalake.plans.model import Layer, resolve_lineage
from pharmalake.pricing.updates import PRICE_PERIODS, read_history
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.warehouse import Warehouse
from pharmalake.streaming.labels import CURRENT_LABELS
from pharmalake.streaming.prices import LATEST_PRICES
from pharmalake.streaming.recalls import WEEKLY_RECALLS

# Incrementally updated tables, mapping each view name to its table path and reader function.
CURRENT_TABLES = {
    "newest_prices": (LATEST_PRICES.table, LATEST_PRICES.read),
    "label_versions": (CURRENT_LABELS.table, CURRENT_LABELS.read),
    "current_price_history": (PRICE_PERIODS.table, read_history),
    "weekly_recalls": (
        WEEKLY_RECALLS,
        lambda warehouse: warehouse.read(WEEKLY_RECALLS),
    ),
}


def register_views(
    warehouse: Warehouse,
    data_dir: str | None = None,
    only: Collection[str] | None = None,
) -> list[str]:
    """Register a temporary view for every stored table and computable model, and return the view names.

    Unmaterialized models, including all staging models, read their stored upstream tables and fall back to the
    landed tables in `data_dir`. Views reflect the data at registration time, so re-register after a load or build.
    """
    lake = open_lake(warehouse.spark, data_dir, warehouse.root)
    models = discover_models()
    stored_tables = {
        name: f"{layer}/{name}"
        for layer in ("log", "audit", *Layer)
        for name in warehouse.names(layer)
    }
    names = {
        *models,
        *stored_tables,
        *(
            name
            for name, (table, _) in CURRENT_TABLES.items()
            if warehouse.exists(table)
        ),
    }
    names = sorted(names if only is None else names.intersection(only))

    unmaterialized_models = [
        models[name] for name in names if name in models and name not in stored_tables
    ]
    for model in resolve_lineage(*unmaterialized_models):
        if model.layer is not Layer.RAW and model.name in stored_tables:
            lake.use(model, warehouse.read(model.table))
    unavailable_names = {
        model.name for model in unmaterialized_models if not lake.is_available(model)
    }

    def register_view(name: str) -> str:
        if name in CURRENT_TABLES:
            df = CURRENT_TABLES[name][1](warehouse)
        else:
            df = (
                warehouse.read(stored_tables[name])
                if name in stored_tables
                else lake.get(models[name])
            )
        df.createOrReplaceTempView(f"`{name}`")
        return name

    return run_concurrently(
        warehouse.spark,
        register_view,
        [name for name in names if name not in unavailable_names],
    )


def run_sql(warehouse: Warehouse, sql: str, data_dir: str | None = None) -> DataFrame:
    """Run a Spark SQL query, first re-registering the views it references so that it reads current data."""
    register_views(warehouse, data_dir, only=re.findall(r"\w+", sql.lower()))
    return warehouse.spark.sql(sql)
