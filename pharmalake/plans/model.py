"""Models: plain DataFrame functions that declare their inputs and layer.

    @staging(rxnconso)
    def concepts(atoms: DataFrame) -> DataFrame: ...

Call a model directly with DataFrames, or use `Lake` to resolve its inputs.
"""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame


class Layer(StrEnum):
    """Warehouse layer. Load jobs write raw tables, staging models are views, and builds materialize the rest."""

    RAW = "raw"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MART = "marts"


@dataclass(frozen=True, eq=False)
class Model:
    """A named table definition. A model without `compute` is read from the data directory or loaded from files.

    Stored files are sorted by `cluster_by` so that filters on that column can skip most Parquet pages.
    `dataset` is set when the table is built from the landed lines of a single dataset.
    """

    name: str
    layer: Layer
    description: str
    inputs: tuple[Model, ...] = ()
    compute: Callable[..., DataFrame] | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    cluster_by: str | None = None
    dataset: str | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.column_types.items()
        )

    @property
    def table(self) -> str:
        """The table path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    def __call__(self, *dfs: DataFrame, **parameters: object) -> DataFrame:
        return self.compute(*dfs, **parameters)

    def __repr__(self) -> str:
        return f"Model({self.table})"


def landed_table(name: str, description: str, columns: str) -> Model:
    """Declare a table in the data directory. Each entry in `columns` is 'name:type', or just 'name' for a string."""
    column_specs = (column.partition(":") for column in columns.split())
    column_types = {
        column: data_type or "string" for column, _, data_type in column_specs
    }
    return Model(name, Layer.RAW, description, column_types=column_types)


def _declare(
    layer: Layer, *inputs: Model, cluster_by: str | None = None
) -> Callable[[Callable], Model]:
    def decorate(compute: Callable[..., DataFrame]) -> Model:
        summary = " ".join((inspect.getdoc(compute) or "").split("\n\n")[0].split())
        return Model(
            compute.__name__, layer, summary, inputs, compute, cluster_by=cluster_by
        )

    return decorate


raw = partial(_declare, Layer.RAW)
staging = partial(_declare, Layer.STAGING)
intermediate = partial(_declare, Layer.INTERMEDIATE)
mart = partial(_declare, Layer.MART)


def resolve_lineage(*models: Model) -> list[Model]:
    """Return the models and all their ancestors in topological order, without duplicates."""
    ordered: dict[Model, None] = {}

    def visit(model: Model) -> None:
        if model not in ordered:
            for parent in model.inputs:
                visit(parent)
            ordered[model] = None

    for model in models:
        visit(model)
    return list(ordered)


def find_shared_ancestors(*models: Model) -> list[Model]:
    """Return the computed tables, excluding staging views, that are upstream of more than one of the models."""
    ref_counts = Counter(
        ancestor for model in models for ancestor in resolve_lineage(*model.inputs)
    )
    return [
        model
        for model, count in ref_counts.items()
        if count > 1 and model.compute and model.layer is not Layer.STAGING
    ]
