"""Helpers for exploding arrays with positions and collecting rows into sorted arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

LIST_SEPARATOR = " | "


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter that it pushes
    below the projection. Wrapping the expression in a generator prevents this.
    """
    return explode(array(expr))


def explode_with_position(
    df: DataFrame,
    items: Column | str,
    position_column: str,
    item_column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array with 1-based positions. With `keep_empty`, null or empty arrays yield one row with nulls."""
    explode_fn = posexplode_outer if keep_empty else posexplode
    return df.select(
        "*", explode_fn(items).alias(position_column, item_column)
    ).withColumn(position_column, col(position_column) + 1)


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate distinct non-null values in ascending order. Use only for arrays that belong in an output row."""
    return sort_array(collect_set(column))


def null_to_empty_array(items: Column | str) -> Column:
    return coalesce(items, array().cast("array<string>"))


def join_list_items(items: Column) -> Column:
    """Join the non-null elements with `LIST_SEPARATOR`, or return null if there are none."""
    return when(array_max(items).isNotNull(), array_join(items, LIST_SEPARATOR))
