"""Learn a lexicon of words and stems that indicate toxicity from labelled texts in any language."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log,
    substring,
    try_divide,
    when,
)

from pharmalake.llm.arrays import make_text_udf
from pharmalake.llm.toxic_features import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    Lexicon,
    skeleton_lists,
)
from pharmalake.storage.scratch import CheckpointFn

NUM_FOLDS = 5
# The lexicon version trained on all folds. Each lower version `k` is trained with fold `k` held out.
ALL_FOLDS = NUM_FOLDS
# A term's minimum toxic-to-clean frequency ratio and minimum G-statistic (a p-value of about 1e-5).
MIN_RATIO, MIN_EVIDENCE = 10, 20


def _sum_excluding_fold(counts: list, excluded_fold: int):
    return sum(count for fold, count in enumerate(counts) if fold != excluded_fold)


def _log_ratio_weight(
    n_toxic: Column, n_clean: Column, total_toxic: int, total_clean: int
) -> Column:
    """Return a term's toxic-to-clean log frequency ratio if it is large and statistically significant, else 0."""
    prior = (total_toxic + 1) / (total_toxic + total_clean + 2)

    def compute_g_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0,
            count * log(try_divide(count, (n_toxic + n_clean) * expected_share)),
        ).otherwise(0.0)

    g_statistic = 2 * (
        compute_g_term(n_toxic, prior) + compute_g_term(n_clean, 1 - prior)
    )
    log_ratio = log((n_toxic + prior) / prior) - log(
        (n_clean + 1 - prior) / (1 - prior)
    )
    return when(
        (g_statistic >= MIN_EVIDENCE) & (log_ratio >= math.log(MIN_RATIO)), log_ratio
    ).otherwise(0.0)


def fit_lexicon(
    examples_df: DataFrame, max_terms: int, checkpoint: CheckpointFn
) -> Lexicon:
    """Fit a lexicon of the `max_terms` most frequent predictive terms from examples with `text`, `label` and `fold`.

    A word is counted once per text that contains it. A stem's count is the sum over the words that start with it.
    """
    toxic_cols, clean_cols = (
        [f"{kind}_{fold}" for fold in range(NUM_FOLDS)] for kind in ("toxic", "clean")
    )
    count_exprs = [
        count_if((col("label") == label) & (col("fold") == fold)).alias(name)
        for label, names in enumerate((clean_cols, toxic_cols))
        for fold, name in enumerate(names)
    ]
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in toxic_cols + clean_cols
    ]
    distinct_words = array_remove(
        array_distinct(make_text_udf(skeleton_lists, "array<string>")("text")), ""
    )
    words_df = checkpoint(
        examples_df.select("label", "fold", explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    totals = words_df.agg(*sum_exprs).head()

    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    )
    terms_df = (
        words_df.withColumn("term", explode(array_compact(array("word", *stems))))
        .groupBy("term")
        .agg(*sum_exprs)
    )
    counts = [
        [source[name] for name in names]
        for source in (terms_df, totals)
        for names in (toxic_cols, clean_cols)
    ]
    weights = array(
        *(
            _log_ratio_weight(
                *(_sum_excluding_fold(fold_counts, fold) for fold_counts in counts)
            )
            for fold in range(NUM_FOLDS + 1)
        )
    )
    predictive_df = terms_df.withColumn("weights", weights).filter(
        array_max("weights") > 0
    )
    top_terms = (
        predictive_df.orderBy(sum(counts[0]).desc(), "term")
        .limit(max_terms)
        .select("term", "weights")
        .collect()
    )
    weight_matrix = np.array([row.weights for row in top_terms], np.float32).reshape(
        -1, NUM_FOLDS + 1
    )
    return Lexicon(
        pa.array([row.term for row in top_terms], pa.string()), weight_matrix
    )
