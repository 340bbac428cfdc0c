"""Dense toxicity features computed over full texts. Each distinct word in a batch is processed once."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pharmalake.llm.arrays import (
    build_byte_mask,
    lengths_to_offsets,
    reduce_per_row,
    from_utf8_buffers,
    to_utf8_buffers,
)

FEATURES = """lexicon_density word_density stem_density weight_density lexicon_hits distinct_hits
    second_person_proximity second_person_rate capitals_rate punctuation_rate obfuscation_rate""".split()

STEM_LENGTHS = range(4, 9)
STEM_WILDCARD = "*"
PROXIMITY_WINDOW_WORDS = 5
# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre
    tú usted ustedes vosotros""".split()
# Map leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
IS_LETTER = build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
IS_JOINER = build_byte_mask(b"'-")
IS_EMPHASIS = build_byte_mask(b"!?")


class Lexicon(NamedTuple):
    """Normalized words, and stems ending in `*`. Each term has a row of weights, one per lexicon version."""

    terms: pa.Array
    weights: np.ndarray

    def weights_of(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        weights = np.zeros((len(terms), self.weights.shape[1]), np.float32)
        weights[indices >= 0] = self.weights[indices[indices >= 0]]
        return weights


def deobfuscate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized words and whether each was obfuscated, e.g. 'Id1ooot!' and 'i.d.i.o.t' become 'idiot'."""
    data, offsets = to_utf8_buffers(
        pc.utf8_trim(pc.utf8_lower(words), string.punctuation + "«»“”‘’„…¿¡")
    )
    translated = LEETSPEAK_TABLE[data]
    is_repeat = np.append(
        (translated == np.roll(translated, 1)) & (translated < 128), False
    )
    is_repeat[offsets] = False
    is_repeat = is_repeat[:-1]
    is_suspicious = ~(IS_LETTER | IS_JOINER)[data] | is_repeat & np.roll(is_repeat, 1)
    is_obfuscated = reduce_per_row(np.maximum, is_suspicious, offsets) & reduce_per_row(
        np.maximum, IS_LETTER[data], offsets
    )
    keep_mask = IS_LETTER[translated] & ~is_repeat
    return (
        from_utf8_buffers(
            translated[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        ),
        is_obfuscated,
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's index into them, and per-text offsets.

    Every text has at least one word, which may be empty.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    dict_array = words.flatten().dictionary_encode()
    return (
        dict_array.dictionary,
        dict_array.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(words.value_lengths().to_numpy()),
    )


def skeleton_lists(texts: pa.Array) -> pa.Array:
    vocab, word_ids, offsets = _dictionary_encode_words(texts)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), deobfuscate_words(vocab)[0].take(word_ids)
    )


def _proximity_mask(
    is_match: np.ndarray, is_context: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag matched words that have a context word within `PROXIMITY_WINDOW_WORDS` in the same text."""
    match_indices = np.flatnonzero(is_match)
    context_indices = np.flatnonzero(is_context)
    end_indices = np.searchsorted(offsets, match_indices, side="right")
    start = np.maximum(match_indices - PROXIMITY_WINDOW_WORDS, offsets[end_indices - 1])
    stop = np.minimum(match_indices + PROXIMITY_WINDOW_WORDS + 1, offsets[end_indices])
    is_near = np.zeros(len(is_match), bool)
    is_near[match_indices] = np.searchsorted(context_indices, start) < np.searchsorted(
        context_indices, stop
    )
    return is_near


def _count_distinct_matches(
    is_match: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the distinct matched words in each text."""
    match_indices = np.flatnonzero(is_match)
    pairs = np.unique(
        np.stack(
            [
                np.searchsorted(offsets, match_indices, side="right") - 1,
                word_ids[match_indices],
            ]
        ),
        axis=1,
    )
    return np.bincount(pairs[0], minlength=len(offsets) - 1)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one row of `FEATURES` per text, using the lexicon version given for that text. Rates are per word."""
    vocab, word_ids, offsets = _dictionary_encode_words(texts)
    normalized, is_obfuscated = deobfuscate_words(vocab)
    n_words = np.diff(offsets)
    word_versions = np.repeat(versions, n_words)

    def compute_rate(values: np.ndarray) -> np.ndarray:
        return reduce_per_row(np.add, values, offsets) / n_words

    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, n), STEM_WILDCARD, ""
        )
        for n in STEM_LENGTHS
    )
    stem_weights = np.maximum.reduce([lexicon.weights_of(terms) for terms in stems])[
        word_ids, word_versions
    ]
    word_weights = lexicon.weights_of(normalized)[word_ids, word_versions]
    weights = np.maximum(word_weights, stem_weights)
    is_match = weights > 0
    is_second_person = np.asarray(
        pc.is_in(normalized, deobfuscate_words(pa.array(SECOND_PERSON_PRONOUNS))[0])
    )[word_ids]
    data, word_offsets = to_utf8_buffers(vocab)
    features = {
        "lexicon_density": compute_rate(is_match),
        "word_density": compute_rate(word_weights > 0),
        "stem_density": compute_rate(stem_weights > 0),
        "weight_density": compute_rate(weights),
        "lexicon_hits": reduce_per_row(np.add, is_match, offsets),
        "distinct_hits": _count_distinct_matches(is_match, word_ids, offsets),
        "second_person_proximity": compute_rate(
            _proximity_mask(is_match, is_second_person, offsets)
        ),
        "second_person_rate": compute_rate(is_second_person),
        "capitals_rate": compute_rate(
            (np.asarray(pc.utf8_is_upper(vocab)) & (np.diff(word_offsets) > 2))[
                word_ids
            ]
        ),
        "punctuation_rate": compute_rate(
            reduce_per_row(np.add, IS_EMPHASIS[data], word_offsets)[word_ids]
        ),
        "obfuscation_rate": compute_rate(is_obfuscated[word_ids]),
    }
    return np.column_stack([features[name] for name in FEATURES])
