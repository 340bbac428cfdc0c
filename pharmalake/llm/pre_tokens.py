"""Split text into pre-tokens (spans a tokenizer encodes independently) and index them in a compact hash table."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pharmalake.llm.arrays import (
    IS_SPACE,
    build_byte_mask,
    hash_spans,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
IS_LETTER = build_byte_mask(string.ascii_letters.encode())
IS_PUNCTUATION = build_byte_mask(b".,;:!?")
# Control characters, space, and the UTF-8 lead bytes of other Unicode whitespace.
MAY_START_SPACE = build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
FIRST_COMBINING_BYTE = 0xCC
PROBE_TEXT = "It's a Test,  twice.\n\nÉté 2024: naïve\tJ̌   ΟΔΟΣ, x=1;y?! 'll 你好 "


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


class PreTokenSplitter(NamedTuple):
    """Splits text only at tokenizer boundaries, so the concatenated pre-token ids equal the ids of the full text.

    Splits before the last space of a run and between a letter and sentence punctuation, leaving finer splits to
    the tokenizer. To reduce the number of distinct pre-tokens, it first applies the tokenizer's normalization of
    single ASCII characters, such as lowercasing, except in special tokens and before combining marks.
    """

    normal_bytes: bytes
    special_tokens: re.Pattern

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PreTokenSplitter:
        """Build a splitter for `tokenizer`. Raises ValueError if its tokens cross pre-token boundaries."""
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        normalized_chars = (normalize(chr(code)).encode() for code in range(128))
        translation_table = bytes(
            char[0] if len(char) == 1 else code
            for code, char in enumerate(normalized_chars)
        ) + bytes(range(128, 256))
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pattern = b"|".join(
            re.escape(token.encode().translate(translation_table))
            for token in special_tokens
        )
        splitter = cls(translation_table, re.compile(pattern or b"\xff"))

        probe_text = PROBE_TEXT + "".join(
            f"a {token} b{token}{token.swapcase()}" for token in special_tokens
        )
        pre_tokens, _ = splitter.split(pa.array([probe_text]))
        concatenated_ids = [
            token_id
            for ids in encode_texts(tokenizer, pre_tokens.to_pylist())
            for token_id in ids
        ]
        if [concatenated_ids] != encode_texts(tokenizer, [probe_text]):
            raise ValueError(
                "this tokenizer doesn't encode words independently of each other"
            )
        return splitter

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offsets into it."""
        raw_bytes, offsets = to_utf8_buffers(texts)
        data = self._normalized(raw_bytes)
        candidate_idx = np.flatnonzero(data[1:-1] <= ord("?")) + 1
        candidate_bytes = data[candidate_idx]
        before_word = (
            IS_SPACE[candidate_bytes] & ~MAY_START_SPACE[data[candidate_idx + 1]]
        )
        after_word = (
            IS_PUNCTUATION[candidate_bytes] & IS_LETTER[data[candidate_idx - 1]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[candidate_idx[before_word | after_word]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

    def _normalized(self, raw_bytes: np.ndarray) -> np.ndarray:
        translated = raw_bytes.tobytes().translate(self.normal_bytes)
        data = np.frombuffer(translated, np.uint8).copy()
        before_marks = np.flatnonzero(raw_bytes[1:] >= FIRST_COMBINING_BYTE)
        data[before_marks] = raw_bytes[before_marks]
        for match in self.special_tokens.finditer(translated):
            data[slice(*match.span())] = raw_bytes[slice(*match.span())]
        return data


class PreTokenTable(NamedTuple):
    """A hash table backed by flat arrays, with entries sorted by bucket and their offsets stored in `buckets`.

    Keys are compared in full, so hash collisions never cause false matches. An entry's token count is the length
    of its `ids`.
    """

    buckets: np.ndarray
    keys: pa.Array
    ids: pa.Array

    @classmethod
    def of(cls, keys: pa.Array, ids: pa.Array) -> PreTokenTable:
        num_buckets = 2 * len(keys) + 1
        bucket_idx = _hash_to_bucket(keys, num_buckets)
        order = np.argsort(bucket_idx, kind="stable")
        return cls(
            lengths_to_offsets(np.bincount(bucket_idx, minlength=num_buckets)).astype(
                np.int32
            ),
            keys.take(order),
            ids.take(order),
        )

    def find(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the entry index of each pre-token, or -1 if not found."""
        bucket_idx = _hash_to_bucket(pre_tokens, len(self.buckets) - 1)
        entry_idx = self.buckets[bucket_idx]
        bucket_end = self.buckets[bucket_idx + 1]
        match_idx = np.full(len(pre_tokens), -1)
        pending = np.flatnonzero(entry_idx < bucket_end)
        while len(pending):
            is_match = np.asarray(
                pc.equal(self.keys.take(entry_idx[pending]), pre_tokens.take(pending))
            )
            match_idx[pending[is_match]] = entry_idx[pending[is_match]]
            entry_idx[pending] += 1
            pending = pending[~is_match & (entry_idx[pending] < bucket_end[pending])]
        return match_idx


def _hash_to_bucket(keys: pa.Array, num_buckets: int) -> np.ndarray:
    data, offsets = to_utf8_buffers(keys)
    return (
        hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(num_buckets)
    ).astype(np.intp)
