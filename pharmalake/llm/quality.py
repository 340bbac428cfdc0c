"""Quality rules whose cutoffs come with a guarantee, made of built-in functions only.

`measure` counts, `calibrate` picks cutoffs on a labelled holdout, and `apply_cutoffs` gives the verdicts. With the
stated confidence, the rules together reject at most the stated share of good documents, in all strata at once. That
speaks of documents that pass the fixed base rule, and takes the holdout's good documents to be a random sample.

The bound is exact. Cutting `m` of `n` sample points off the ends of any measures leaves out a share of the
population that exceeds `a` with probability `P(Binomial(n, a) < m)` (Tukey's statistically equivalent blocks).
The largest `m` that keeps this under the risk is shared out evenly among the rules, which covers every rule and
every candidate cutoff together, and the risk is divided among the strata by Bonferroni's correction.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lead,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from pharmalake.functions.text import as_column, null_to_empty
from pharmalake.llm.distributions import binomial_quantile
from pharmalake.llm.expressions import WHITESPACE_CHARS, bind, split_words
from pharmalake.storage.scratch import materialize, temporary_tables

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule is a SQL expression over the counts, and rejects documents where it lies above the cutoff.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "1 - ln(n_distinct_words) / ln(n_words)",
    "capitals": "n_capitals / word_chars",
    "long_words": "word_chars / n_words",
}
STEPS_PER_UNIT = 100


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Sorting brings equal windows together."""

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry.window == get(ordered, at - 1).window) | (
                entry.window == get(ordered, at + 1).window
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def count(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        repeats = size(array_distinct(windows)) < size(windows)
        return when(
            repeats, bind(bind(sort_array(numbered), repeated_starts), covered)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, bind(windows, count)).otherwise(0)


def _compute_text_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compute_quality_metrics(
    docs: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """For each row: `doc_id`, `stratum`, the counts of its whole `text`, and `base_failed`. Other columns go.

    Words are runs between ASCII white space, and only lines with a word count. A document fails the base rule if
    it has under 20 words, or over 30 % of them lie in repeated eight-word windows. Null text is empty, and fails.
    The result is stored, so calibrating and judging don't read the texts again.
    """
    text = null_to_empty("text")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    parts = array(struct(split_words(text).alias("words"), lines.alias("lines")))
    # As the output of a generator, the counts are worked out once whatever is later asked of them.
    counts = inline(
        transform(
            parts, lambda part: _compute_text_counts(text, part.words, part.lines)
        )
    )
    measured = docs.select(
        "doc_id", as_column(stratum).cast("string").alias("stratum"), counts
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return materialize(
        measured.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Cutoffs from measured documents with a boolean `good`; rows where that is null are ignored.

    One row per stratum that has enough good documents for the guarantee, and one with a null `stratum` for the
    corpus as a whole: `n_good`, the good documents that each rule was `allowed` to reject, and `cutoffs` by rule.
    An empty holdout gives no row.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    with temporary_tables(holdout.sparkSession) as keep:
        histogram = keep(_build_histogram(holdout, rules))
        strata = histogram.groupBy("stratum").agg(
            (F.sum("good") / len(rules)).cast("long").alias("n_good")
        )
        risk = (1 - confidence) / max(strata.count(), 1)
        blocks = binomial_quantile(risk, col("n_good"), max_false_rejection)
        budgets = keep(
            strata.withColumn("allowed", floor(blocks / len(rules)) - 1).filter(
                col("allowed") >= 0
            )
        )
        return materialize(
            _select_best_cutoffs(_generate_candidate_cutoffs(histogram), budgets)
        )


def _build_histogram(holdout: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Good and bad documents by stratum, rule and the rule's measure, rounded up to a step."""
    steps = (
        struct(lit(name).alias("rule"), ceil(expr(rule) * STEPS_PER_UNIT).alias("step"))
        for name, rule in rules.items()
    )
    own_and_whole = array_distinct(array("stratum", lit(None)))
    return (
        holdout.filter(~col("base_failed") & col("good").isNotNull())
        .select("stratum", "good", inline(array(*steps)))
        .withColumn("stratum", explode(own_and_whole))
        .groupBy("stratum", "rule", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )


def _generate_candidate_cutoffs(histogram: DataFrame) -> DataFrame:
    """A cutoff in the middle of the gap below each occupied step, with the documents that it would reject."""
    downwards = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    return histogram.select(
        col("stratum").alias("candidate_stratum"),
        "rule",
        ((col("step") - 1 + lead("step").over(downwards)) / (2 * STEPS_PER_UNIT)).alias(
            "cutoff"
        ),
        F.sum("good").over(downwards).alias("lost"),
        F.sum("bad").over(downwards).alias("caught"),
    )


def _select_best_cutoffs(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Of the cutoffs within the budget, the one that pays best, where a good document is worth ten bad ones.

    The budget is a ceiling, not a target: a rule that catches too little gets no cutoff and rejects nothing.
    """
    gain = col("caught") - 10 * col("lost")
    certified = when(
        (col("lost") <= col("allowed")) & (gain > 0), struct(gain, "cutoff")
    )
    chosen = when(col("cutoff").isNotNull(), struct("rule", "cutoff"))
    return (
        candidates.join(budgets, col("candidate_stratum").eqNullSafe(col("stratum")))
        .groupBy(*budgets.columns, "rule")
        .agg(F.max(certified).cutoff.alias("cutoff"))
        .groupBy(*budgets.columns)
        .agg(map_from_entries(sort_array(collect_list(chosen))).alias("cutoffs"))
    )


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    rules: Mapping[str, str] = RULES,
    borrow: bool = True,
) -> DataFrame:
    """Each measured row, repeated ones too, with `failed_rules`, `kept` and `guaranteed`.

    A measure equal to its cutoff passes. Documents whose stratum is null or has no cutoffs are judged by those of
    the whole corpus; the bound doesn't speak of their stratum, so `guaranteed` is false. With `borrow` off, or no
    cutoffs at all, only the base rule applies to them.
    """
    whole = cutoffs.filter(col("stratum").isNull()).head() if borrow else None
    borrowed = whole.cutoffs if whole else {}
    own = col("cutoffs").isNotNull()

    def failure(name: str) -> Column:
        cutoff = when(own, try_element_at("cutoffs", lit(name))).otherwise(
            borrowed.get(name)
        )
        return when(~col("base_failed"), when(expr(rules[name]) > cutoff, name))

    return (
        measured.join(cutoffs.select("stratum", "cutoffs"), "stratum", "left")
        .withColumn("failed_rules", array_compact(array(*map(failure, rules))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select(
            *measured.columns,
            "failed_rules",
            "kept",
            (own | lit(not borrowed)).alias("guaranteed"),
        )
    )
