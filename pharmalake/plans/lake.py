"""Resolve models against a directory of landed tables and a warehouse."""

from __future__ import annotations

from concurrent.futures import Future
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.glossary import with_column_comments
from pharmalake.plans.model import Layer, Model, resolve_lineage
from pharmalake.session import enable_skew_handling
from pharmalake.storage import folders
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.scratch import materialize, new_scratch_path
from pharmalake.storage.warehouse import Warehouse


def _prepare_for_storage(model: Model, df: DataFrame) -> DataFrame:
    df = df.sortWithinPartitions(model.cluster_by) if model.cluster_by else df
    return with_column_comments(df) if model.layer is Layer.MART else df


class Lake:
    """Resolves and materializes models for a single job.

    `data_dir` contains the landed tables, each as `<name>.parquet`. Output is written to `warehouse_dir`,
    which defaults to a new directory in the shared scratch space. Raw tables that have already been
    loaded are read from the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        warehouse_dir: str | None = None,
    ):
        enable_skew_handling(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._warehouse_dir = warehouse_dir
        self._given: dict[Model, DataFrame] = {}
        self._resolved: dict[Model, DataFrame] = {}
        self._locks: dict[object, Lock] = {}

    @property
    def warehouse(self) -> Warehouse:
        with self._lock(Warehouse):
            self._warehouse_dir = self._warehouse_dir or new_scratch_path(
                self.spark, "warehouse"
            )
        return Warehouse(self.spark, self._warehouse_dir)

    def get(self, model: Model) -> DataFrame:
        """Return the model as a lazy DataFrame, reusing tables stored by this job instead of recomputing them."""
        with self._lock(model):
            df = self._given.get(model, self._resolved.get(model))
            if df is None:
                df = (
                    self.warehouse.read(model.table)
                    if self._is_loaded(model)
                    else self.compute(model)
                )
                self._resolved[model] = df
            return df

    def compute(self, model: Model, **parameters: object) -> DataFrame:
        """Recompute the model from its inputs, passing `parameters` to its function."""
        return (
            model(*map(self.get, model.inputs), **parameters)
            if model.compute
            else self._read_landed(model)
        )

    def landed_path(self, model: Model) -> str:
        return f"{self.data_dir}/{model.name}.parquet"

    def is_stored(self, model: Model) -> bool:
        return self._warehouse_dir is not None and self.warehouse.exists(model.table)

    def is_outdated(self, model: Model) -> bool:
        """Return whether the model is stored but older than one of its upstream landed tables."""
        if not self.is_stored(model):
            return False
        landed_tables = (
            table
            for table in resolve_lineage(model)
            if not table.compute and self.can_compute(table)
        )
        return any(
            self._landed_at(table, model.dataset) > self._stored_at(model)
            for table in landed_tables
        )

    def is_available(self, model: Model) -> bool:
        """Return whether all the data that `get` needs to resolve the model exists."""
        return model in self._given or self._is_loaded(model) or self.can_compute(model)

    def can_compute(self, model: Model) -> bool:
        if model.compute:
            return all(map(self.is_available, model.inputs))
        return self.data_dir is not None and folders.exists(
            self.spark, self.landed_path(model)
        )

    def use(self, model: Model, df: DataFrame) -> Lake:
        """Override the model with `df` and invalidate its downstream models so that they use the override."""
        self._given[model] = df
        for resolved_model in list(self._resolved):
            if model in resolve_lineage(resolved_model):
                self._resolved.pop(resolved_model, None)
        return self

    def keep(self, *models: Model) -> Lake:
        """Materialize the models to scratch space so that a plan can reuse them without recomputation."""
        run_concurrently(
            self.spark,
            lambda model: self.use(
                model, materialize(_prepare_for_storage(model, self.get(model)))
            ),
            models,
        )
        return self

    def load(self, tables: dict[Model, DataFrame]) -> Lake:
        """Overwrite the models' warehouse tables with externally supplied DataFrames, e.g. read from files."""
        run_concurrently(
            self.spark, lambda model: self._replace(model, tables[model]), tables
        )
        return self

    def store(self, *models: Model, run_id: str | None = None) -> Lake:
        """Compute the models and overwrite their warehouse tables, concurrently where dependencies allow.

        To resume an interrupted run, tables already written under this `run_id` are reused unless
        an upstream table has been written since.
        """
        futures = {
            model: Future() for model in resolve_lineage(*models) if model in models
        }

        def store_model(model: Model) -> None:
            try:
                for ancestor in futures.keys() & resolve_lineage(*model.inputs):
                    futures[ancestor].result()
                if run_id and self._is_finished(model, run_id):
                    self.use(model, self.warehouse.read(model.table))
                else:
                    self._replace(model, self.compute(model), run_id)
            except BaseException as error:
                futures[model].set_exception(error)
                raise
            futures[model].set_result(None)

        run_concurrently(self.spark, store_model, futures)
        return self

    def _is_loaded(self, model: Model) -> bool:
        return model.layer is Layer.RAW and self.is_stored(model)

    def _is_finished(self, model: Model, run_id: str) -> bool:
        if self.warehouse.last_run_id(model.table) != run_id or self.is_outdated(model):
            return False
        return self._stored_at(model) == max(
            map(self._stored_at, filter(self.is_stored, resolve_lineage(model)))
        )

    def _stored_at(self, model: Model) -> int:
        return folders.get_modification_time(
            self.spark, self.warehouse.paths(model.table)[0]
        )

    def _landed_at(self, table: Model, dataset: str | None) -> int:
        """Return a landed table's modification time, using only the `dataset` partition if partitioned by dataset."""
        path = self.landed_path(table)
        if dataset and any(
            name.startswith("dataset=")
            for name in folders.list_entry_names(self.spark, path)
        ):
            path = f"{path}/dataset={dataset}"
        return (
            folders.get_modification_time(self.spark, path)
            if folders.exists(self.spark, path)
            else 0
        )

    def _replace(self, model: Model, df: DataFrame, run_id: str | None = None) -> None:
        self.use(
            model,
            self.warehouse.replace(
                model.table, _prepare_for_storage(model, df), run_id
            ),
        )

    def _read_landed(self, model: Model) -> DataFrame:
        if self.data_dir is None or not model.schema:
            raise LookupError(f"{model.name} has neither been loaded nor landed")
        return self.spark.read.schema(model.schema).parquet(self.landed_path(model))

    def _lock(self, key: object) -> Lock:
        return self._locks.setdefault(key, Lock())
