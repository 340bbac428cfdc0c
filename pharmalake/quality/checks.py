"""Column-level data quality tests that report failing values.

Each table is scanned once for all its tests, producing *failure candidates*: rows of `column`, `test` and
`value`. Candidates from any number of tables are then counted in a single aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pharmalake.operators.joins import join_lookup, tagged_union


def _failure_candidate_struct(column: str, test_name: str) -> Column:
    value = col(column).cast("string")
    return struct(
        lit(column).alias("column"), lit(test_name).alias("test"), value.alias("value")
    )


def find_failure_candidates(
    df: DataFrame,
    keys: Sequence[str] = (),
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return failure candidates for a table. `keys` must be non-null and unique; only 'not_null' fails on nulls."""
    tests = [
        *(
            when(isnull(name), _failure_candidate_struct(name, "not_null"))
            for name in (*keys, *not_null)
        ),
        *(
            when(isnotnull(name), _failure_candidate_struct(name, "unique"))
            for name in (*keys, *unique)
        ),
        *(
            when(
                ~col(name).isin(*values),
                _failure_candidate_struct(name, "accepted_values"),
            )
            for name, values in (accepted or {}).items()
        ),
    ]
    return df.select(inline(array(*tests))).filter("test IS NOT NULL")


def find_orphans(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return failure candidates for non-null foreign keys missing from the same column in `parent_df`."""
    orphans = join_lookup(
        df.dropna(subset=column),
        parent_df.select(column).distinct(),
        column,
        "left_anti",
    )
    return orphans.select(
        _failure_candidate_struct(column, "relationships").alias("suspect")
    ).select("suspect.*")


def summarize_failures(candidates_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `subject` (table.column), `test` and failing `value`, with its `row_count`."""
    return (
        tagged_union("table", candidates_by_table)
        .groupBy(concat_ws(".", "table", "column").alias("subject"), "test", "value")
        .agg(count("*").alias("row_count"))
        .filter("test != 'unique' OR row_count > 1")
    )


def find_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in `missing`."""
    null_columns = array_compact(
        array(*(when(isnull(name), name) for name in required))
    )
    return df.filter(" OR ".join(f"`{name}` IS NULL" for name in required)).withColumn(
        "missing", null_columns
    )
