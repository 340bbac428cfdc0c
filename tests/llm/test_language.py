import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, octet_length

from pharmalake.llm.context_tree import ContextTree
from pharmalake.llm.language import fit_language_model
from pharmalake.llm.queries import document_languages
from tests.builders import results
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)

RNG = random.Random(1)
LANGS = list(SYLLABLES) * 20
TEXTS = [generate_text(RNG, 60, lang) for lang in LANGS]


def steps(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under textbook PPM method C, tracking an exclusion set for each byte."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        step for sample in training_texts for step in steps(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in steps(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*TEXTS, None, "", "unlabelled"], [*LANGS, "silent", "silent", None]
    )
    return fit_language_model(
        with_conflicting_columns(
            docs_df.union(with_null_id(docs_df)), "language key count"
        )
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    fitted_model = fit_language_model(documents(spark, TEXTS[::2], LANGS[::2]), order)
    texts = [TEXTS[0], TEXTS[1], "x", *EDGE_CASE_TEXTS[5:8]]
    actual = results(
        spark,
        fitted_model.identify(col("text")).bits_per_byte * octet_length("text"),
        texts,
    )
    assert actual == pytest.approx(
        {text: reference_code_length(TEXTS[::2], text, order) for text in texts}
    )


def test_pruned_tree_probabilities_sum_to_one(spark):
    [nodes, _] = fit_language_model(
        documents(spark, TEXTS, LANGS), max_nodes=150
    ).trees.value
    assert len(nodes[0]) < 150
    for context in (b"ne ", b"zzz", b"\xff\xff\xff"):
        ngrams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert np.exp2(
            -ContextTree(*nodes).code_lengths(ngrams, 3)
        ).sum() == pytest.approx(1)


def test_handles_edge_case_texts(spark, model):
    predictions = results(
        spark, model.identify(col("text")), [*EDGE_CASE_TEXTS, "совсем другой алфавит"]
    )
    assert model.languages == ("north", "south")
    assert {
        text for text, row in predictions.items() if (row.lang, row.score) == ("und", 0)
    } == {*EDGE_CASE_TEXTS[:3], "12 345"}
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert predictions["совсем другой алфавит"].score < 0.01


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        f"{generate_text(RNG, 60_000, 'north')} {generate_text(RNG, 200_000, 'south')}"
    )
    assert list(
        results(spark, model.identify(col("text")).lang, [text, TEXTS[0]]).values()
    ) == ["south", "north"]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(documents(spark, [TEXTS[0]] * 2, ["b", "a"]))
    [prediction] = results(spark, tied_model.identify(col("text")), TEXTS[:1]).values()
    assert (prediction.lang, prediction.score) == ("a", pytest.approx(0.5))


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert results(
        spark, fit_language_model(empty_df).identify(col("text")).lang, ["word"]
    ) == {"word": "und"}
    assert not empty_df.select(model.identify(col("text"))).collect()


def test_classifies_held_out_documents_in_one_pass(spark, small_dir):
    predictions_df = document_languages(spark, small_dir)
    assert get_physical_plan(predictions_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(predictions_df)
    held_out_df = predictions_df.filter("held_out").join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).head()[0]
        > 0.95
    )
