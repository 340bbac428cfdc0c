import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from pharmalake.llm import tokens
from pharmalake.llm.pre_tokens import (
    TOKEN_IDS_TYPE,
    PreTokenTable,
    PreTokenSplitter,
    encode_texts,
)
from pharmalake.llm.queries import TOKENIZER_FILE, token_counts
from pharmalake.llm.tokens import TokenCache, fit_encoder, load_tokenizer
from tests.builders import results
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aJIsé1.,!'<|> \t\n\r\x1c\x85\u00a0\u2003\u0301\u0307\u030cΣ你😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
]


def build_lookup(tokenizer: Tokenizer, keys: list[str]) -> TokenCache:
    table = PreTokenTable.of(
        pa.array(keys, pa.string()),
        pa.array(encode_texts(tokenizer, keys), TOKEN_IDS_TYPE),
    )
    return TokenCache(tokenizer, PreTokenSplitter.of(tokenizer), table, {})


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_for_any_text(file_name):
    lookup = build_lookup(load_tokenizer(file_name), ["a", " a", ".", " "])

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def assert_ids_match(texts: list[str]) -> None:
        ids, offsets = lookup.encode(pa.array(texts, pa.string()))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == encode_texts(lookup.tokenizer, texts)

    assert_ids_match()


def test_cache_stores_only_table_misses_and_stays_bounded(tokenizer, monkeypatch):
    lookup = build_lookup(tokenizer, ["the", " cat"])
    lookup.count(pa.array(["The cat sat " + "x" * 100]))
    assert set(lookup.cache) == {" sat"}
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 10)
    text = generate_text(random.Random(1), 500)
    assert (
        lookup.count(pa.array([text]))[0] == len(encode_texts(tokenizer, [text])[0])
        and len(lookup.cache) <= 10
    )


def test_rejects_tokenizer_that_merges_across_spaces():
    with pytest.raises(ValueError, match="independently"):
        PreTokenSplitter.of(
            Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
        )


def test_token_counts_are_independent_of_lookup_table(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 100_000),
        "the " * 30_000,
    ]
    expected = {
        text: len(ids)
        for text, ids in zip(
            texts, encode_texts(tokenizer, [text or "" for text in texts])
        )
    }
    docs = with_conflicting_columns(
        documents(spark, texts * 2), "key keys ids"
    ).repartition(20)
    small = fit_encoder(docs, tokenizer, table_entries=5)
    empty = fit_encoder(docs.limit(0), tokenizer)
    assert (
        len(small.lookup().table.keys) == 5
        and " the" in small.lookup().table.keys.to_pylist()
    )
    assert (
        results(spark, small.count("text"), texts)
        == results(spark, empty.count("text"), texts)
        == expected
    )


def test_token_counts_are_exact_and_avoid_shuffle(spark, tiny_dir, tokenizer):
    counts = token_counts(spark, tiny_dir)
    assert get_physical_plan(counts).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(counts)
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    encoded = zip(docs["doc_id"], docs["text"], encode_texts(tokenizer, docs["text"]))
    expected = {
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in encoded
    }
    assert set(counts.collect()) == expected
