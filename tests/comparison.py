"""Helpers for comparing Spark results against DuckDB or pure Python reference implementations."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pharmalake.sources.landed import LANDED_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each landed table."""
    connection = duckdb.connect()
    for table in LANDED_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to 12 significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return to_multiset(zip(*(column.to_pylist() for column in table.columns)))


def describe_differences(
    result: DataFrame | pa.Table, expected: duckdb.DuckDBPyRelation
) -> str:
    """Describe how the result differs from the expected columns and rows, or return '' if they match."""
    actual_columns = (
        result.columns if isinstance(result, DataFrame) else result.column_names
    )
    if actual_columns != expected.columns:
        return f"columns {actual_columns} instead of {expected.columns}"
    actual_rows = collect_multiset(result)
    expected_rows = to_multiset(expected.fetchall())
    if actual_rows == expected_rows:
        return ""
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    return f"{extra.total()} extra rows, like {list(extra)[:2]}; {missing.total()} missing, like {list(missing)[:2]}"


def find_reachable_sinks(edges: list[tuple]) -> list[tuple]:
    """Return (source, sink, minimum hops) for each sink reachable from a source, or (source, None, None) if none is."""
    sources = {source for source, _ in edges}
    results = []
    for start in sources:
        hops, frontier, depth = {}, {start}, 0
        while frontier:
            depth += 1
            frontier = {
                target for source, target in edges if source in frontier and target
            } - hops.keys()
            hops |= dict.fromkeys(frontier, depth)
        results += [
            (start, node, hop_count)
            for node, hop_count in hops.items()
            if node not in sources
        ] or [(start, None, None)]
    return results
