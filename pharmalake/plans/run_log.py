"""Warehouse log tables for source loads and job runs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from pharmalake.sources.constants import constant_rows
from pharmalake.storage.warehouse import Warehouse

LOADS_TABLE = "log/source_loads"
LOADS_SCHEMA = "source string, execution_date timestamp, run_id string"


def log_loads(
    warehouse: Warehouse,
    *sources: str,
    now: datetime | None = None,
    run_id: str | None = None,
) -> None:
    """Record in the load log that the sources' raw tables have just been overwritten."""
    if sources:
        rows = [(source, now or datetime.now(UTC), run_id) for source in sources]
        warehouse.append(
            LOADS_TABLE, constant_rows(warehouse.spark, rows, LOADS_SCHEMA).coalesce(1)
        )


def read_load_log(warehouse: Warehouse) -> DataFrame:
    if warehouse.exists(LOADS_TABLE):
        return warehouse.read(LOADS_TABLE, LOADS_SCHEMA)
    return constant_rows(warehouse.spark, [], LOADS_SCHEMA)


@contextmanager
def resumable_run(
    warehouse: Warehouse, job: str, run_id: str | None = None
) -> Iterator[str]:
    """Yield the run ID for a job's writes: `run_id` if given, else the last run's ID if unfinished, else a new ID.

    A run is unfinished if the latest write to the job's log is still tagged with its ID.
    """
    table = f"log/{job}_runs"
    run_id = run_id or warehouse.last_run_id(table) or uuid.uuid4().hex

    def build_log_entry(state: str) -> DataFrame:
        row = (run_id, state, datetime.now(UTC))
        return constant_rows(
            warehouse.spark, [row], "run_id string, state string, logged_at timestamp"
        )

    warehouse.append(table, build_log_entry("started"), run_id)
    yield run_id
    warehouse.append(table, build_log_entry("finished"))
