"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    split,
    transform,
    translate,
    xxhash64,
)

from pharmalake.functions.text import null_to_empty

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Returns an empty array for null."""
    return array_remove(split(null_to_empty(text), f"[{WHITESPACE_CHARS}]+"), "")


def uniform(seed: str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2**52


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Check whether a document is in the fixed 25% evaluation split, excluded from training. False for a null id."""
    return (crc32(col(doc_id).cast("string")) % 4).eqNullSafe(2)
