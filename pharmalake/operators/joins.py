"""Union helpers, and joins that let adaptive query execution (AQE) split a skewed key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and it never
splits the nullable side of an outer join. These operators work around both limitations. None of them
forces a broadcast: Spark chooses one when runtime statistics show that a side is small enough.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from pharmalake.functions.text import null_to_empty


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(tag_column: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames like `union_all`, storing each one's mapping key in `tag_column`."""
    return union_all(
        df.withColumn(tag_column, lit(tag)) for tag, df in dfs_by_tag.items()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table that may already be partitioned by the join keys, such as an aggregate on them.

    Spark would reuse that partitioning, which sends all rows of a skewed key to one task. Recomputing the first
    key, which must be a string, hides the partitioning from the optimizer so that both sides are shuffled. The new
    key must be non-nullable, or Spark would push an IsNotNull filter down to the scan and stop reusing that scan.
    """
    first_key = keys if isinstance(keys, str) else keys[0]
    rekeyed = lookup.filter(isnotnull(first_key)).withColumn(
        first_key, null_to_empty(first_key)
    )
    return df.join(rekeyed, keys, how)


def left_join_many(parents: DataFrame, children: DataFrame, *keys: str) -> DataFrame:
    """Left join parents to children that may be heavily skewed on the join keys.

    Each unmatched parent key gets one all-null placeholder child, so the join can run as an inner join.
    """
    children = children.dropna(subset=keys)
    unmatched_keys = join_lookup(
        parents.select(*keys),
        children.select(*keys).distinct(),
        list(keys),
        "left_anti",
    )
    key_aliases = {key: f"parent_{key}" for key in keys}
    padded_children = union_all(
        [children, unmatched_keys.distinct()]
    ).withColumnsRenamed(key_aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return parents.join(padded_children, join_conditions).drop(*key_aliases.values())
