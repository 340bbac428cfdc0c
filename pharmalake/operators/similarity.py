"""Exact best-match search by Jaccard similarity of word sets.

Based on prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). With each text's words sorted by ascending frequency, the first two words that similar
texts share appear early in both, and all other shared words are in the suffixes (`tail`) that start there. Texts
are joined only on such a word pair and on sizes at which both suffixes could still meet the threshold, and
identical suffixes of equally sized texts are compared once. A very frequent pair can be followed only by the
few words that are even more frequent, so the texts containing it deduplicate to a small number of suffixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    sequence,
    sort_array,
    struct,
)

from pharmalake.functions.text import words
from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.operators.ranking import min_row_per_key
from pharmalake.storage.scratch import materialize

# Size bands are logarithmic: sizes in the same band differ by at most about one sixth.
BANDS_PER_LOG = 6


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _sort_words_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text's word count and its words that occur in both queries and candidates, least frequent first."""
    occurrences = texts.withColumn("words", words("text")).select(
        "is_query",
        "text",
        F.size("words").alias("size"),
        explode_outer("words").alias("word"),
    )
    frequencies = (
        occurrences.groupBy("word")
        .agg(count_if("is_query").alias("in_queries"), count("*").alias("frequency"))
        .filter(col("in_queries").between(1, col("frequency") - 1))
    )
    return (
        join_lookup(occurrences, frequencies, "word", "inner")
        .groupBy("is_query", "text", "size")
        .agg(
            sort_array(collect_list(struct("frequency", "word")))["word"].alias("words")
        )
    )


def _generate_prefix_pairs(tokenized: DataFrame, threshold: float) -> DataFrame:
    """Return each pair that could be a text's first two shared words, with the suffix starting at the second.

    An empty-string sentinel is appended to every text. It acts as the second word when only one word is shared, and
    in the intersection of two suffixes it counts in place of the first word, which neither suffix contains.
    """
    words = col("words")
    first_word = col("first")
    second_index = col("second")
    return (
        tokenized.withColumn("words", array_append("words", ""))
        .withColumn("second", explode(sequence(lit(1), F.size(words) - 1)))
        .filter((F.size(words) - second_index) / col("size") >= threshold)
        .withColumn("first", explode(F.slice(words, 1, second_index)))
        .select(
            "text",
            "size",
            concat_ws(" ", first_word, words[second_index]),
            F.slice(words, second_index + 1, F.size(words)),
        )
        .toDF("text", "size", "pair", "tail")
    )


def _add_size_bands(
    suffixes: DataFrame, threshold: float, own_band: str, other_band: str
) -> DataFrame:
    """Add the text's size band as `own_band`, with one row per `other_band` in which it could meet the threshold."""

    def to_band(size: Column) -> Column:
        return floor(log(greatest(size, lit(1))) * BANDS_PER_LOG)

    size, max_overlap = col("size"), F.size("tail")
    min_size = ceil(size * threshold - 1e-9)
    max_size = floor(max_overlap / threshold + max_overlap - size + 1e-9)
    return suffixes.withColumn(own_band, to_band(size)).withColumn(
        other_band, explode(sequence(to_band(min_size), to_band(max_size)))
    )


def find_best_jaccard_matches(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar `candidate` text for each `query` text, if their `similarity` meets the threshold.

    Both inputs have a single string column. Ties go to the lexicographically smallest candidate.
    """
    inputs = {True: queries.toDF("text"), False: candidates.toDF("text")}
    texts = materialize(tagged_union("is_query", inputs).distinct())
    tokenized = materialize(_sort_words_by_frequency(texts))

    suffix_key = ["pair", "tail", "size"]
    query_suffixes = _generate_prefix_pairs(tokenized.filter("is_query"), threshold)
    candidate_suffixes = (
        _generate_prefix_pairs(tokenized.filter(~col("is_query")), threshold)
        .groupBy(*suffix_key)
        .agg(F.min("text").alias("candidate"))
    )
    bands = ["query_band", "candidate_band"]
    banded_candidates = _add_size_bands(candidate_suffixes, threshold, *reversed(bands))
    similarity = _jaccard(
        F.size(array_intersect("tail", "other_tail")), col("size"), col("other_size")
    )
    scored = (
        _add_size_bands(
            query_suffixes.select(*suffix_key).distinct(), threshold, *bands
        )
        .join(
            banded_candidates.withColumnsRenamed(
                {"tail": "other_tail", "size": "other_size"}
            ),
            ["pair", *bands],
        )
        .filter(similarity >= threshold)
        .select(*suffix_key, "candidate", (-similarity).alias("negated_similarity"))
    )
    order_by = ["negated_similarity", "candidate"]
    matches = join_lookup(
        query_suffixes,
        min_row_per_key(scored, suffix_key, order_by),
        suffix_key,
        "inner",
    )
    return min_row_per_key(
        matches.select("text", *order_by), ["text"], order_by
    ).select(
        col("text").alias("query"),
        "candidate",
        (-col("negated_similarity")).alias("similarity"),
    )
