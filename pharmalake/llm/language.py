"""Language identification: select the language whose byte-level n-gram model best compresses the text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    least,
    lit,
    when,
)

from pharmalake.llm.arrays import (
    reduce_per_row,
    configure_arrow_batch_size,
    split_batches,
    make_text_udf,
    to_utf8_buffers,
)
from pharmalake.llm.context_tree import MAX_ORDER, ContextTree, ngram_keys
from pharmalake.llm.expressions import uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one immutable context tree per language, in the order of `languages`."""

    languages: tuple[str, ...]
    trees: Broadcast
    order: int

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang`, `score` and `bits_per_byte`, computed over the full text without a shuffle.

        The score is the best language's likelihood, normalized over all languages and a baseline of eight bits per
        byte, so it is near 0 for a script that no model compresses. Ties go to the language that sorts first.
        Returns 'und' with score 0 if the text is null, empty or has no letters, or if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        trees = self.trees
        order = self.order

        def identify_batch(texts: pa.Array) -> pa.Array:
            data, offsets = to_utf8_buffers(texts)
            byte_lengths = np.diff(offsets)
            bits = np.stack(
                [*_code_lengths(trees.value, data, offsets, order), 8.0 * byte_lengths]
            )
            is_identifiable = (byte_lengths > 0) & (len(labels) > 1)
            best_idx = np.where(
                is_identifiable, bits[: max(len(labels) - 1, 1)].argmin(axis=0), -1
            )
            best_bits = bits[best_idx, np.arange(len(byte_lengths))]
            score = np.exp2(np.minimum(-best_bits - np.logaddexp2.reduce(-bits), 0))
            columns = [
                labels[best_idx],
                score * is_identifiable,
                pa.array(
                    best_bits / np.maximum(byte_lengths, 1), mask=~is_identifiable
                ),
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang", "score", "bits_per_byte"]
            )

        identify_udf = make_text_udf(
            identify_batch, "lang string, score double, bits_per_byte double"
        )
        return identify_udf(when(text.rlike(r"\p{L}"), text))


def _code_lengths(
    trees: list[tuple], data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the texts' code lengths in bits for each tree. Each distinct n-gram is scored only once per tree."""
    ngrams = pa.array(ngram_keys(data, offsets, order)).dictionary_encode()
    unique_keys = ngrams.dictionary.to_numpy()
    indices = ngrams.indices.to_numpy().astype(np.intp)
    for tree in trees:
        yield reduce_per_row(
            np.add,
            ContextTree(*tree).code_lengths(unique_keys, order)[indices],
            offsets,
        )


def fit_language_model(
    docs: DataFrame, order: int = 3, sample_size: int = 2000, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring other columns and rows where either is null or empty.

    About `sample_size` whole documents are sampled per language by hashing `doc_id`, so a dominant language costs
    no more than a rare one. Only the top `max_nodes` n-grams across all trees are kept, ranked by frequency within
    their language, which bounds the data collected and broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    configure_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.select("doc_id", "lang", "text").filter(col("lang") != "")
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    language_id = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    doc_count = get(lit(list(doc_counts.values())).cast("array<long>"), "language")
    sample = labelled_docs.withColumn("language", language_id).filter(
        uniform("languages", "doc_id") * doc_count < sample_size
    )
    ngram_counts = _count_ngrams(sample.select("language", "text"), order)
    # A suffix is at least as frequent as its n-gram and has a smaller key, so it is never pruned first.
    frequency = col("count") / least(doc_count, lit(sample_size))
    top_ngrams = (
        ngram_counts.orderBy(frequency.desc(), "key", "language")
        .limit(max_nodes)
        .toArrow()
    )

    language_ids, keys, counts = (
        top_ngrams[name].to_numpy() for name in ("language", "key", "count")
    )
    trees = {
        lang: tuple(ContextTree.from_counts(keys[mask], counts[mask]))
        for idx, lang in enumerate(doc_counts)
        if (mask := language_ids == idx).any()
    }
    return LanguageModel(
        tuple(trees),
        docs.sparkSession.sparkContext.broadcast(list(trees.values())),
        order,
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language. Tasks count only the longest n-grams, which are then rolled up to their suffixes."""

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_utf8_buffers(batch["text"])
            language_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
            ngrams = pa.table(
                {"language": language_ids, "key": ngram_keys(data, offsets, order)}
            )
            batch_counts = ngrams.group_by(
                ["language", "key"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from batch_counts.to_batches()

    partial_counts = texts.mapInArrow(
        count_longest_ngrams, "language int, key long, count_all long"
    )
    suffixes = array(
        *(col("key") % 256**length + 256**length for length in range(1, order + 2))
    )
    suffix_counts = partial_counts.select(
        "language", explode(suffixes).alias("key"), "count_all"
    )
    return suffix_counts.groupBy("language", "key").agg(
        F.sum("count_all").alias("count")
    )
