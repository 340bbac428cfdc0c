import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from pharmalake.llm.distributions import poisson_quantile
from pharmalake.llm.mixing import (
    fixed_weights,
    resample_and_shuffle,
    compute_sampling_rates,
    temperature_weights,
)
from pharmalake.llm.queries import mixed_documents
from pharmalake.sources.constants import constant_rows
from tests.llm.corpus import documents, with_conflicting_columns, with_null_id


@pytest.fixture(scope="module")
def skewed(spark):
    source = (
        when(col("id") < 16_000, "web")
        .when(col("id") < 19_000, "books")
        .otherwise("code")
    )
    text = when(source == "books", "long text").otherwise("abc")
    return spark.range(20_000).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def reference_quantile(probability: float, mean: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (probability, mean)
        for probability in (1e-9, 0.1, 0.37, 0.9, 0.999999)
        for mean in (0.001, 1.0, 7.5, 2000.0)
    ]
    cases_df = constant_rows(
        spark, [*cases, (0.5, 0.0), (0.5, None)], "level double, mean double"
    )
    actual = [
        count
        for count, in cases_df.select(
            poisson_quantile(col("level"), col("mean"))
        ).collect()
    ]
    assert actual == [*(reference_quantile(*case) for case in cases), 0, 0]


def test_source_sizes_match_target_weights(skewed):
    mixed_df = resample_and_shuffle(
        skewed,
        compute_sampling_rates(
            skewed, fixed_weights({"web": 1, "books": 3, "absent": 5}), epochs=2
        ),
    )
    chars_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(length("text"))).collect()
    )
    assert chars_by_source == pytest.approx({"web": 39_000, "books": 117_000}, rel=0.03)


def test_output_is_shuffled_and_independent_of_partitioning(skewed):
    rates_df = compute_sampling_rates(skewed, temperature_weights(2))
    rows = resample_and_shuffle(skewed, rates_df).collect()
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.03
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(rows, rows[1:])) < 10
    )
    assert sorted(rows) == sorted(
        resample_and_shuffle(skewed.repartition(5), rates_df).collect()
    )
    assert sorted(rows) != sorted(
        resample_and_shuffle(skewed, rates_df, seed=1).collect()
    )
    assert set(rows) < set(
        resample_and_shuffle(
            skewed, rates_df.withColumn("rate", col("rate") * 2)
        ).collect()
    )


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, ["a" * 200_000, None, "", "b"], sources=[None, None, "blank", "other"]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df).union(with_null_id(docs_df)), "rate row identity copy"
    )
    rates_df = compute_sampling_rates(docs_df, temperature_weights(1), epochs=20)
    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        {None: 20, "blank": 0, "other": 20}
    )
    mixed_df = resample_and_shuffle(docs_df, rates_df)
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    copy_counts = Counter(
        (row.doc_id, row["copy"])
        for row in mixed_df.filter("rate = 'extra'").drop("text").collect()
    )
    assert [copy_counts[doc_id, 1] for doc_id in (0, 1, 2, 3, None)] == [2, 2, 0, 2, 3]
    assert not resample_and_shuffle(
        docs_df.limit(0),
        compute_sampling_rates(docs_df.limit(0), temperature_weights(2)),
    ).collect()


def test_mixed_documents_samples_about_one_epoch(spark, small_dir):
    mixed_df = mixed_documents(spark, small_dir)
    input_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert mixed_df.count() == pytest.approx(input_df.count(), rel=0.1)
    assert mixed_df.select(input_df.columns).subtract(input_df).isEmpty()
