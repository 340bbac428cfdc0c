"""Profiling and reconciliation metrics that load, build and export reports use to check for data loss."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from pharmalake.operators.joins import tagged_union, union_all
from pharmalake.sources.constants import constant_rows


def _sum_expressions(expressions: Iterable[str]) -> Column:
    return expr(" + ".join(["0L", *expressions]))


def null_fields(frame: DataFrame) -> Column:
    """Count the null fields in each row."""
    return _sum_expressions(f"int(isnull(`{name}`))" for name in frame.columns)


def characters(frame: DataFrame) -> Column:
    """Count the code points across each row's string columns."""
    return _sum_expressions(
        f"coalesce(length(`{name}`), 0)"
        for name, data_type in frame.dtypes
        if data_type == "string"
    )


def count_rows(
    spark: SparkSession,
    tables: Mapping[tuple[str, ...], DataFrame],
    keys: Sequence[str],
    **metrics: Callable[[DataFrame], Column],
) -> DataFrame:
    """Return one row per table, even if empty, with its `keys`, `row_count` and the sum of each per-row metric."""
    metric_names = ["row_count", *metrics]
    schema = ", ".join(
        [
            *(f"{key} string" for key in keys),
            *(f"{name} bigint" for name in metric_names),
        ]
    )
    zeros = constant_rows(
        spark,
        [(*table_key, *(0 for _ in metric_names)) for table_key in tables],
        schema,
    )
    metric_dfs = (
        df.select(
            *map(lit, (*table_key, 1)), *(metric(df) for metric in metrics.values())
        ).toDF(*keys, *metric_names)
        for table_key, df in tables.items()
    )
    return (
        union_all([zeros, *metric_dfs])
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metric_names))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count, distinct count, min and max per `table_name` and `column_name` of string tables."""

    def unpivot(df: DataFrame) -> DataFrame:
        renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
        values_by_column = map_from_arrays(lit(df.columns), array(*renamed.columns))
        column_names = constant_rows(
            df.sparkSession, list(zip(df.columns)), "column_name string"
        )
        return union_all(
            [
                renamed.select(explode(values_by_column).alias("column_name", "value")),
                column_names,
            ]
        )

    return (
        tagged_union("table_name", {name: unpivot(df) for name, df in tables.items()})
        .groupBy("table_name", "column_name")
        .agg(
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
