"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its weight. Each document's
copy count is drawn independently from a Poisson distribution with that mean. This needs no ranking or counting
within a source, so a source that dominates the corpus does not cause task skew.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pharmalake.llm.distributions import poisson_quantile
from pharmalake.llm.expressions import uniform
from pharmalake.session import enable_skew_handling
from pharmalake.storage.scratch import materialize, temporary_tables

# Maps a source's name and size to its weight. Weights need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]


def fixed_weights(weights: Mapping[str, float]) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`. Unlisted and null sources get 0."""
    if not weights or min(weights.values()) < 0:
        raise ValueError("give at least one weight, and none below zero")
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda source, size: coalesce(try_element_at(weight_map, source), lit(0.0))


def temperature_weights(temperature: float) -> WeightFunction:
    """Weight sources by `size ** (1 / temperature)`: 1 keeps the original proportions, higher values flatten them."""
    if temperature <= 0:
        raise ValueError("temperature must be positive")
    return lambda source, size: F.pow(size, 1 / temperature)


def compute_sampling_rates(
    docs: DataFrame,
    weight_fn: WeightFunction,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute `size`, target `share` and sampling `rate` per `source` for a mix `epochs` times the corpus size.

    Document size defaults to the text length in bytes; pass `size` to use another measure, such as a token count.
    Null sizes count as zero, and a null source forms its own group. A source of size zero has a share and rate of 0.
    """
    size = octet_length("text") if size is None else size
    source_sizes = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).cast("double").alias("size")
    )
    weight = when(col("size") > 0, weight_fn(col("source"), col("size"))).otherwise(0.0)
    with temporary_tables(docs.sparkSession) as checkpoint:
        sources = checkpoint(source_sizes.withColumn("weight", weight))
        total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).head()
        share = col("weight") / (total_weight or 1.0)
        rate = coalesce(
            try_divide(share * (epochs * (total_size or 0.0)), "size"), lit(0.0)
        )
        return materialize(
            sources.select("source", "size", share.alias("share"), rate.alias("rate"))
        )


def resample_and_shuffle(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its sampled count and shuffle globally, adding `copy` (1-based) and `shuffle_key`.

    Counts and keys come from hashing the seed and `doc_id` (or the text if the id is null), so they don't depend on
    partitioning or retries, and a higher rate only adds copies. Duplicate rows each get the same number of copies.
    Sources without a rate are dropped. All columns pass through, except any named `copy` or `shuffle_key`.

    The rates are joined without a hint: Spark broadcasts them if their files are small, and otherwise splits
    skewed partitions.
    """
    enable_skew_handling(docs.sparkSession)
    doc_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    hashed_docs = docs.drop("copy", "shuffle_key").select(
        struct("*").alias("row"), doc_hash.alias("identity")
    )
    docs_with_rates = hashed_docs.join(
        rates.select("source", "rate"), col("row.source").eqNullSafe(col("source"))
    )
    num_copies = poisson_quantile(uniform(f"copies {seed}", "identity"), col("rate"))
    resampled_docs = docs_with_rates.withColumn(
        "copy", explode(array_remove(sequence(lit(0), num_copies), 0))
    )
    shuffle_key = xxhash64(lit(f"order {seed}"), "identity", "copy")
    keyed_docs = resampled_docs.select(
        "row.*", "copy", shuffle_key.alias("shuffle_key")
    )
    # Hash partitioning balances rows as well as range partitioning, without the sampling pass for range bounds.
    return keyed_docs.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
