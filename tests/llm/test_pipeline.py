import random
from collections import Counter

import numpy as np

import corpus_pipeline
from pharmalake.llm.pre_tokens import encode_texts
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    with_null_id,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_produces_expected_output_with_edge_case_rows(
    spark, tmp_path, tokenizer
):
    rng = random.Random(12)
    langs = list(SYLLABLES) * 150
    clean_texts = [generate_text(rng, 80, lang) for lang in langs]
    # "blatwit" is a synthetic insult used only for testing.
    toxic_texts = [
        f"{generate_text(rng, 40)} blatwit {generate_text(rng, 40)} blatwit"
        for _ in range(60)
    ]
    unknown_lang_texts = [None, "", "12 34", "совсем другой алфавит"]
    duplicates = [clean_texts[0], f"{clean_texts[1]} ma"]
    texts = [
        *clean_texts,
        generate_text(rng, 30_000),
        *duplicates,
        *unknown_lang_texts,
        *toxic_texts,
    ]
    docs_df = documents(
        spark,
        texts,
        [*langs, *[None] * 67],
        rng.choices(["web", "books", None], [8, 1, 1], k=367),
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 5")).union(
        with_null_id(documents(spark, [None]))
    )
    labels = [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    constant_rows(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score kept copy ids row"),
                str(tmp_path),
            )
        )
        rows_by_stage[name] = docs_df.collect()

    doc_id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert doc_id_counts["toxicity"] == Counter([*range(307), 5, None])
    assert doc_id_counts["language"] == Counter([*range(303), 5])
    assert doc_id_counts["near_duplicates"] == Counter(range(301))
    assert max(doc_id_counts["mixing"].values()) > 1 and doc_id_counts[
        "mixing"
    ].keys() < set(range(301))
    packed_token_counts = Counter(
        token
        for row in rows_by_stage["packing"]
        for token in np.frombuffer(row.ids, "<u2").tolist()
    )
    encoded_texts = encode_texts(
        tokenizer, [row.text for row in rows_by_stage["mixing"]]
    )
    assert packed_token_counts == Counter(
        token for token_ids in encoded_texts for token in (*token_ids, 1)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    constant_rows(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
