import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, when

from pharmalake.llm.distributions import binomial_quantile
from pharmalake.llm.expressions import uniform
from pharmalake.llm.quality import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from pharmalake.llm.queries import document_quality
from pharmalake.sources.constants import constant_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOLDOUT_SCHEMA = "stratum string, x double, good boolean, base_failed boolean"


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    noise = [
        "".join(
            rng.choices(["a ", "b ", "#\n", "\r\n"], [30, 4, 2, 1], k=rng.randrange(90))
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a " * 8,
        "a " * 9,
        f"{generate_text(rng, 30_000)}\n" * 2 + generate_text(rng, 30_000),
    ]
    actual = (
        compute_quality_metrics(
            with_conflicting_columns(documents(spark, texts), "stratum n_words words")
        )
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert [tuple(row) for row in actual.collect()] == [
        reference_counts(text or "") for text in texts
    ]


@pytest.mark.parametrize("trials", [0, 58, 59, 400, 30_000])
def test_binomial_quantile_is_exact(spark, trials):
    cumulative, expected = 0, -1
    while 20 * cumulative <= 20**trials:
        expected += 1
        cumulative += math.comb(trials, expected) * 19 ** (trials - expected)
    assert (
        spark.range(1).select(binomial_quantile(0.05, lit(trials), 0.05)).head()[0]
        == expected
    )


def test_false_rejection_rate_is_within_limit_in_every_stratum(spark):
    """Good documents are uniform on both metrics; bad ones dominate the upper half, favoring aggressive cutoffs."""
    is_good = col("id") < 20 * 600
    metrics = {
        name: when(is_good, uniform(name, "id")).otherwise(
            0.5 + uniform(name, "id") / 2
        )
        for name in "xy"
    }
    columns = {
        "stratum": (col("id") % 20).cast("string"),
        "good": is_good,
        "base_failed": lit(False),
        **metrics,
    }
    cutoffs = calibrate_cutoffs(
        spark.range(20 * 9000).withColumns(columns), {"x": "x", "y": "y"}, 0.1
    ).collect()
    rejection_rates = [1 - row.cutoffs["x"] * row.cutoffs["y"] for row in cutoffs]
    assert (
        len(rejection_rates) == 21
        and 0.02 < min(rejection_rates)
        and max(rejection_rates) <= 0.1
    )


def test_cutoffs_are_per_stratum_with_fallback_for_small_strata(spark):
    samples = [
        ("a", 1.0, True),
        ("a", 3.01, False),
        ("b", 5.0, True),
        ("b", 9.01, False),
        ("b", 99.0, None),
    ]
    holdout = constant_rows(
        spark,
        [(*row, False) for row in samples * 200 + [("thin", 1.0, True)]],
        HOLDOUT_SCHEMA,
    )
    cutoffs = calibrate_cutoffs(holdout, {"x": "x"})
    assert {row.stratum: row.cutoffs["x"] for row in cutoffs.collect()} == {
        "a": 2,
        "b": 7,
        None: 7,
    }

    cases = [
        ("a", 2.0),
        ("a", 4.0),
        ("b", 4.0),
        ("thin", 4.0),
        ("thin", 8.0),
        (None, 8.0),
    ]
    metrics = constant_rows(
        spark, [(*case, None, False) for case in cases], HOLDOUT_SCHEMA
    )

    def get_verdicts(use_fallback: bool) -> list[tuple]:
        verdicts = {
            row[:2]: row[-2:]
            for row in apply_cutoffs(
                metrics, cutoffs, {"x": "x"}, use_fallback
            ).collect()
        }
        return [verdicts[case] for case in cases]

    calibrated_verdicts = [(True, True), (False, True), (True, True)]
    assert get_verdicts(True) == [
        *calibrated_verdicts,
        (True, False),
        (False, False),
        (False, False),
    ]
    assert get_verdicts(False) == [*calibrated_verdicts, *[(True, True)] * 3]


def test_only_base_rule_applies_without_labels(spark):
    docs = documents(
        spark, [generate_text(random.Random(1), 50).upper(), "short", None]
    )
    metrics = compute_quality_metrics(docs.union(docs).union(with_null_id(docs)))
    cutoffs = calibrate_cutoffs(metrics.withColumn("good", lit(None).cast("boolean")))
    assert Counter(row.kept for row in apply_cutoffs(metrics, cutoffs).collect()) == {
        True: 3,
        False: 6,
    }
    assert not apply_cutoffs(compute_quality_metrics(docs.limit(0)), cutoffs).collect()


def test_drops_low_quality_and_keeps_high_quality_documents(spark, small_dir):
    labeled = document_quality(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled.filter("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
