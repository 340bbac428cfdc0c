"""Operators that deduplicate to one row per key.

These use aggregates rather than window functions: partial aggregation runs within each task first, so even a
heavily skewed key sends only one row per task through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = ", ".join(
        f"isnull(`{name}`) AS `{name}_is_null`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return the `order_by` columns followed by all other non-key columns, to break ties deterministically."""
    return [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(agg_expr.alias("chosen"))
    return aggregated.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by` ascending, nulls last."""
    return _select_row_per_key(
        df, keys, F.min(nulls_last_sort_key(*_get_sort_columns(df, keys, order_by)))
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by` descending, nulls last."""
    return _select_row_per_key(
        df, keys, F.max(struct(*_get_sort_columns(df, keys, order_by)))
    )


def unique_value_or_null(value: Column) -> Column:
    """Aggregate a group to its only distinct non-null value, or to null if it has none or several."""
    return when(F.min(value) == F.max(value), F.min(value))
