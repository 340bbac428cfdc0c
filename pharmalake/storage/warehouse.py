"""Warehouse tables stored as immutable Parquet directories.

Every write goes to a new directory, `<root>/<table>/<number>.<kind>.<run id>`, and is committed only once Spark
writes its `_SUCCESS` marker. An interrupted job therefore leaves the table unchanged, and a job can read the
table it is replacing. This module never deletes data; `superseded` lists the directories that are safe to remove.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pharmalake.session import clone_session
from pharmalake.storage import folders

log = logging.getLogger(__name__)

FULL, ADDED = "full", "added"

# Parquet footers store row counts, but only Spark's V2 reader supports the aggregate pushdown that uses them.
FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def exists(self, table: str) -> bool:
        return bool(self._current_writes(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table's current snapshot. Passing a schema avoids a schema inference job."""
        paths = self.paths(table)
        if not paths:
            raise LookupError(f"{self.root} has no table {table}")
        return self.spark.read.load(paths, "parquet", schema)

    def row_counts(self, *tables: str) -> dict[str, DataFrame]:
        """Return a `count` DataFrame per table, reading only Parquet footers. The count is null for an empty table."""
        reader = Warehouse(clone_session(self.spark, FOOTER_COUNT_SETTINGS), self.root)
        return {
            table: reader.read(table, StructType()).groupBy().count()
            for table in tables
        }

    def paths(self, table: str) -> list[str]:
        """Return the directories in the table's current snapshot, newest first."""
        return [f"{self.root}/{table}/{name}" for name in self._current_writes(table)]

    def names(self, layer: str) -> list[str]:
        """List the table names in a layer."""
        entries = folders.list_entry_names(self.spark, f"{self.root}/{layer}")
        return [name for name in entries if self.exists(f"{layer}/{name}")]

    def superseded(self) -> list[str]:
        """List the directories, across all tables, that were superseded by a later full write."""
        paths = []
        for layer in folders.list_entry_names(self.spark, self.root):
            for name in folders.list_entry_names(self.spark, f"{self.root}/{layer}"):
                table = f"{layer}/{name}"
                oldest_active = min(self._current_writes(table), default="")
                paths += [
                    f"{self.root}/{table}/{write}"
                    for write in self._all_writes(table)
                    if write < oldest_active
                ]
        return paths

    def last_run_id(self, table: str) -> str | None:
        """Return the run ID of the table's latest committed write, if any."""
        latest_write = next(iter(self._current_writes(table)), "")
        return ".".join(latest_write.split(".")[2:]) or None

    def replace(
        self, table: str, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Replace the table's contents and return the new rows, read back from storage."""
        return self._write(table, df, FULL, run_id)

    def append(self, table: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append rows without rewriting existing data and return the appended rows, read back from storage."""
        return self._write(table, df, ADDED, run_id)

    def next_path(self, table: str, kind: str = FULL, run_id: str | None = None) -> str:
        """Return an unused directory path for the table's next write."""
        if run_id and not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(
                f"run id {run_id!r} names a folder, so it may hold only letters, digits, '_', '.' and '-'"
            )
        existing_writes = self._all_writes(table)
        sequence_number = (
            int(existing_writes[-1].split(".")[0]) + 1 if existing_writes else 1
        )
        return f"{self.root}/{table}/{sequence_number:08d}.{kind}" + (
            f".{run_id}" if run_id else ""
        )

    def _write(
        self, table: str, df: DataFrame, kind: str, run_id: str | None
    ) -> DataFrame:
        path = self.next_path(table, kind, run_id)
        log.info("writing %s", path)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _all_writes(self, table: str) -> list[str]:
        return [
            name
            for name in folders.list_entry_names(self.spark, f"{self.root}/{table}")
            if name[0].isdigit()
        ]

    def _current_writes(self, table: str) -> list[str]:
        """Return the committed writes, newest first, back to and including the latest full write."""
        committed = []
        for name in reversed(self._all_writes(table)):
            if folders.exists(self.spark, f"{self.root}/{table}/{name}/_SUCCESS"):
                committed.append(name)
                if name.split(".")[1] == FULL:
                    break
        return committed
