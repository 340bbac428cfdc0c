"""Merge-on-read tables: changes are appended on write and merged at read time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pharmalake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MergedTable:
    """A warehouse table that applies `merge` to all appended rows on read.

    Appending a batch writes only its own rows. If `merge` is insensitive to order and duplicates, replaying a batch
    after a restart is idempotent. Every `compact_every` batches the table is compacted into its merged form, which
    keeps reads cheap without changing their results.
    """

    table: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.merge(warehouse.read(self.table))

    def add(
        self, warehouse: Warehouse, changes: DataFrame, run_id: str | None = None
    ) -> None:
        warehouse.append(self.table, changes, run_id)
        if len(warehouse.paths(self.table)) > self.compact_every:
            warehouse.replace(self.table, self.read(warehouse), run_id)

    def upsert(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Apply `merge` within the batch, then append the result."""
        self.add(warehouse, self.merge(batch_df))
