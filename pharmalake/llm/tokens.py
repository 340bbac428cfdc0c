"""Exact token counts and ids using a two-tier map-side lookup.

A few hundred thousand pre-tokens cover nearly all of a corpus. These are encoded once and broadcast as a hash
table. Other pre-tokens are looked up in a cache local to each Python worker, falling back to the tokenizer on a
miss. Texts are never shuffled, and neither tier affects the result.
"""

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode
from tokenizers import Tokenizer

from pharmalake.llm.arrays import (
    lengths_to_offsets,
    reduce_per_row,
    configure_arrow_batch_size,
    split_batches,
    span_indices,
    make_text_udf,
    to_utf8_buffers,
)
from pharmalake.llm.pre_tokens import (
    TOKEN_IDS_TYPE,
    PreTokenTable,
    PreTokenSplitter,
    encode_texts,
)

# Longer pre-tokens are never cached. Together with the entry limits, this bounds the memory use of both tiers.
MAX_KEY_BYTES = 48
CACHE_ENTRIES = 2**18
SUMMARIES_PER_MERGE = 16
SUMMARY_SCHEMA = "keys array<string>, counts array<long>"


def load_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a `tokenizers` JSON file from `tokenizer_dir` (default: $TOKENIZER_DIR). Executors don't need the file."""
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCache(NamedTuple):
    """A Python worker's two lookup tiers: the broadcast table and the local cache."""

    tokenizer: Tokenizer
    splitter: PreTokenSplitter
    table: PreTokenTable
    cache: dict[str, bytes]

    def count(self, texts: pa.Array) -> np.ndarray:
        ids, indices, offsets = self._resolve(texts)
        return reduce_per_row(np.add, ids.value_lengths().to_numpy()[indices], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, along with per-text offsets."""
        ids, indices, offsets = self._resolve(texts)
        starts = ids.offsets.to_numpy()[indices]
        lengths = ids.value_lengths().to_numpy()[indices]
        return (
            ids.values.to_numpy()[span_indices(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _resolve(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids per distinct pre-token, each pre-token's index into them, and per-text offsets."""
        pre_tokens, offsets = self.splitter.split(texts)
        dict_array = pre_tokens.dictionary_encode()
        table_indices = self.table.find(dict_array.dictionary)
        hits = np.flatnonzero(table_indices >= 0)
        misses = np.flatnonzero(table_indices < 0)
        ids = pa.concat_arrays(
            [
                self.table.ids.take(table_indices[hits]),
                self._cached(dict_array.dictionary.take(misses)),
            ]
        )
        index_map = np.empty(len(table_indices), np.intp)
        index_map[np.concatenate([hits, misses])] = np.arange(len(table_indices))
        return ids, index_map[dict_array.indices.to_numpy()], offsets

    def _cached(self, pre_tokens: pa.Array) -> pa.Array:
        packed_ids = [
            self.cache.get(key) or self._encode_and_cache(key)
            for key in pre_tokens.to_numpy(False)
        ]
        data, offsets = to_utf8_buffers(pa.array(packed_ids, pa.binary()))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )

    def _encode_and_cache(self, key: str) -> bytes:
        packed_ids = np.array(
            self.tokenizer.encode(key, add_special_tokens=False).ids, np.int32
        ).tobytes()
        if len(self.cache) >= CACHE_ENTRIES:
            self.cache.clear()
        if len(key.encode()) <= MAX_KEY_BYTES:
            self.cache[key] = packed_ids
        return packed_ids


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer and lookup table. Each worker deserializes it once, so the cache persists across tasks."""

    shared: Broadcast
    vocabulary_size: int

    def lookup(self) -> TokenCache:
        tokenizer, splitter, table, cache = self.shared.value
        return TokenCache(
            tokenizer, PreTokenSplitter(*splitter), PreTokenTable(*table), cache
        )

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text without adding special tokens. Null or empty text returns 0.

        Special tokens that appear literally in the text are counted as the tokenizer counts them. This is a scalar
        expression, so duplicate rows, empty tables and other columns need no special handling.
        """
        return make_text_udf(
            lambda texts: pa.array(self.lookup().count(texts), pa.int64()), "long"
        )(text)


def fit_encoder(
    docs_df: DataFrame, tokenizer: Tokenizer, table_entries: int = 2**19
) -> Encoder:
    """Build an encoder whose lookup table holds up to `table_entries` of the most frequent pre-tokens in `text`.

    Results are also exact for unseen text, so one encoder can be reused across batches of a corpus.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    splitter = PreTokenSplitter.of(tokenizer)
    sc = docs_df.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(tokenizer)

    def encode(keys: pa.Array) -> pa.Array:
        return pa.array(
            encode_texts(broadcast_tokenizer.value, keys.to_pylist()), TOKEN_IDS_TYPE
        )

    frequent_df = _find_frequent_pre_tokens(
        docs_df.select("text"), splitter, table_entries
    )
    repartitioned_df = frequent_df.repartition(sc.defaultParallelism)
    entries = repartitioned_df.withColumn(
        "ids", make_text_udf(encode, "array<int>")("key")
    ).toArrow()
    keys = entries["key"].cast(pa.string())
    ids = entries["ids"].cast(TOKEN_IDS_TYPE)
    table = PreTokenTable.of(keys.combine_chunks(), ids.combine_chunks())
    return Encoder(
        sc.broadcast((tokenizer, tuple(splitter), tuple(table), {})),
        tokenizer.get_vocab_size(),
    )


def _find_frequent_pre_tokens(
    texts_df: DataFrame, splitter: PreTokenSplitter, capacity: int
) -> DataFrame:
    """Return the frequent pre-tokens as `key`, by tree-aggregating one bounded-size summary row per partition."""

    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        keys, counts = splitter.split(texts)[0].value_counts().flatten()
        return pa.table({"key": keys, "count": counts}).filter(
            pc.less_equal(pc.binary_length(keys), MAX_KEY_BYTES)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _summarize_top_keys(
            (count_pre_tokens(batch["text"]) for batch in split_batches(batches)),
            capacity,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["keys"], batch["counts"]))
        yield _summarize_top_keys(
            (
                pa.table({"key": keys.values, "count": counts.values})
                for keys, counts in rows
            ),
            capacity,
        )

    summaries_df = texts_df.mapInArrow(summarize_partition, SUMMARY_SCHEMA)
    n_partitions = texts_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(n_partitions).mapInArrow(
            merge_summaries, SUMMARY_SCHEMA
        )
    return summaries_df.select(explode("keys").alias("key"))


def _summarize_top_keys(
    count_tables: Iterable[pa.Table], capacity: int
) -> pa.RecordBatch:
    """Return one row of the top keys that occur more than once, buffering only a small multiple of `capacity`."""

    def merge_top_keys(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).sort_by(
            [("count", "descending")]
        )[:capacity]

    buffer = [pa.schema({"key": pa.string(), "count": pa.int64()}).empty_table()]
    for table in count_tables:
        buffer.append(table.cast(buffer[0].schema))
        if sum(map(len, buffer)) > 2 * capacity:
            buffer = [merge_top_keys(buffer)]
    top_keys = merge_top_keys(buffer).filter(pc.field("count") > 1)
    arrays = [
        pa.ListArray.from_arrays([0, len(top_keys)], top_keys[name].combine_chunks())
        for name in ("key", "count")
    ]
    return pa.record_batch(arrays, ["keys", "counts"])
