import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pharmalake.llm.queries import document_toxicity
from pharmalake.llm.toxic_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    deobfuscate_words,
)
from pharmalake.llm.toxicity import fit_toxicity
from pharmalake.sources.constants import constant_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)

# Insults made up for the tests.
INSULTS = ("blatwit", "zolpcheek", "dwimple")
LABELS_SCHEMA = "doc_id long, toxic int"
RNG = random.Random(6)


def generate_toxic_text(insults=INSULTS) -> str:
    return " ".join(
        f"{generate_text(RNG, 20)} you {RNG.choice(insults)}" for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_flags = [int(doc_id % 5 == 0) for doc_id in range(600)]
    docs = documents(
        spark,
        [
            *(
                generate_toxic_text() if toxic else generate_text(RNG, 60)
                for toxic in toxic_flags
            ),
            None,
        ],
    )
    labels = constant_rows(
        spark,
        [*enumerate(toxic_flags), (0, 1), (600, 0), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    return fit_toxicity(
        with_conflicting_columns(docs, "label weight fold toxic"),
        labels,
        sample_size=300,
        n_trees=5,
    )


def score_texts(model, spark, texts: list) -> list[float]:
    return [row.score for row in sorted(model.score(documents(spark, texts)).collect())]


def test_obfuscated_words_are_normalized_and_flagged():
    words = [
        "Blatwit!",
        "bl4tw1t",
        "b.l.a.t.w.i.t",
        "blaaatwit",
        "2024",
        "well-lit",
        "",
    ]
    normalized, is_obfuscated = deobfuscate_words(pa.array(words))
    assert normalized.to_pylist()[:4] == ["blatwit"] * 4
    assert is_obfuscated.tolist() == [False, True, True, True, False, False, False]


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["blatwit", "dwim*"]), np.array([[2], [3]], np.float32))
    texts = pa.array(["YOU bl4twit!! a b c d e f g dwimple", "you", None])
    first, second, empty = (
        dict(zip(FEATURES, row))
        for row in extract_dense_features(texts, lexicon, np.zeros(3, int))
    )
    expected = {"lexicon_density": 0.2, "weight_density": 0.5, "punctuation_rate": 0.2}
    expected |= {"lexicon_hits": 2, "distinct_hits": 2}
    assert first == pytest.approx(dict.fromkeys(FEATURES, 0.1) | expected)
    assert second == dict.fromkeys(FEATURES, 0) | {"second_person_rate": 1}
    assert not any(empty.values())


def test_detects_unseen_and_obfuscated_toxic_text(spark, model):
    plain, obfuscated, clean = score_texts(
        model,
        spark,
        [
            generate_toxic_text(),
            generate_toxic_text(["BL4TW1T", "dwiiimple"]),
            generate_text(RNG, 60),
        ],
    )
    assert min(plain, obfuscated) > 0.9 and clean < 0.1


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert (
        score_texts(
            model, spark, [f"{generate_text(RNG, 100_000)} " + "you blatwit " * 6000]
        )[0]
        > 0.9
    )


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = score_texts(model, spark, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] and 0 <= min(scores) and max(scores) < 0.3


def test_scoring_preserves_rows_and_columns(spark, model):
    docs = documents(spark, [generate_toxic_text(), "calm"])
    docs = with_conflicting_columns(
        docs.union(docs).union(with_null_id(docs)), "features probability row score"
    )
    scored = model.score(docs)
    assert (
        scored.columns == docs.columns
        and scored.filter("features = 'extra' and score > 0.5").count() == 3
    )
    assert not model.score(docs.limit(0)).collect()


@pytest.mark.parametrize("marks, expected", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, marks, expected):
    fitted = fit_toxicity(
        documents(spark, ["a", "b"]),
        constant_rows(spark, list(enumerate(marks)), LABELS_SCHEMA),
    )
    assert score_texts(fitted, spark, ["a", None]) == [expected] * 2


def test_held_out_documents_are_scored_in_one_pass(spark, small_dir):
    scored = document_toxicity(spark, small_dir)
    assert get_physical_plan(scored).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(scored)
    held_out = scored.filter("held_out").join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / F.sum(col("predicted") + col("toxic"))
    )
    assert held_out.agg(f1).head()[0] > 0.8
