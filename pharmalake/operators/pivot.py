"""Operators that pivot name-value rows into columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when


def pivot_cells(
    df: DataFrame,
    key: str,
    pivot_columns: Sequence[str],
    value_column: str,
    column_map: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Pivot a sparse long-format table to one row per key, in a single shuffle.

    `column_map` maps each output column to its values of `pivot_columns`. Duplicate cells resolve to the maximum value.
    """
    conditions = {
        column: reduce(
            and_,
            (
                col(name) == value
                for name, value in zip(pivot_columns, pivot_values, strict=True)
            ),
        )
        for column, pivot_values in column_map.items()
    }
    return (
        df.filter(reduce(or_, conditions.values()))
        .groupBy(key)
        .agg(
            *(
                F.max(when(condition, col(value_column))).alias(column)
                for column, condition in conditions.items()
            )
        )
    )


def attach_attributes(
    entities: DataFrame,
    attributes: DataFrame,
    key: str,
    name_column: str,
    value_column: str,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add one column per requested attribute; a multi-valued attribute produces one row per value.

    `column_map` maps each output column to its attribute name.
    """
    # The branches below filter on an aggregate result, which can't be pushed down. Their plans therefore stay
    # identical up to the shuffle, and Spark scans the attribute table once for all of them.
    values = (
        attributes.filter(col(name_column).isin(*column_map.values()))
        .groupBy(key, name_column, value_column)
        .agg(
            F.max(
                array_position(lit(list(column_map.values())), col(name_column))
            ).alias("slot")
        )
    )
    for position, column in enumerate(column_map, 1):
        attribute_values = values.filter(col("slot") == position).select(
            key, col(value_column).alias(column)
        )
        entities = entities.join(attribute_values, key, "left")
    return entities
