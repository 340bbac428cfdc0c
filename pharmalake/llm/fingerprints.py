"""Document fingerprints by a homomorphic multiset hash, made of built-in functions only.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors, lane by lane,
modulo 2**32. The order of the paragraphs therefore doesn't matter while their number does, a paragraph can be
inserted or deleted without reading the others, and fingerprints of documents add up to those of shards.

A paragraph's lanes are 16-bit values around zero, so a document's sum is also a random projection of its
paragraph counts. That is what lets `likeness` compare unequal texts. The hash guards against accidents, not forgery.

A paragraph is a non-empty line. Null and empty texts have none and get the zero vector. Everything here is a
column expression over one whole text, so repeated rows, empty tables and other columns need no care.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pharmalake.functions.text import null_to_empty

LANES = 64


def _wrap_to_int32(lane: Column) -> Column:
    """A long modulo 2**32, as a signed integer."""
    return shiftright(shiftleft(lane, 32), 32).cast("int")


def compute_fingerprint(text: Column | str, lanes: int = LANES) -> Column:
    """The text's fingerprint, as an array of `lanes` integers."""
    paragraphs = array_remove(split(null_to_empty(text), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(
            sums, lambda total, lane: total + shiftright(xxhash64(lane, digest), 48)
        )

    zeros = array_repeat(lit(0).cast("long"), lanes)
    return aggregate(
        digests, zeros, add_paragraph, lambda sums: transform(sums, _wrap_to_int32)
    )


def add(first: Column, second: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return zip_with(
        first, second, lambda one, other: _wrap_to_int32(one.cast("long") + other)
    )


def subtract(whole: Column, part: Column) -> Column:
    """The fingerprint of the paragraphs that remain."""
    return zip_with(
        whole, part, lambda one, other: _wrap_to_int32(one.cast("long") - other)
    )


def update_fingerprint(
    stored: Column, inserted: Column, deleted: Column, lanes: int = LANES
) -> Column:
    """A stored fingerprint after an edit, from the inserted and the deleted paragraphs alone."""
    return subtract(
        add(stored, compute_fingerprint(inserted, lanes)),
        compute_fingerprint(deleted, lanes),
    )


def aggregate_fingerprints(fingerprints: Column, lanes: int = LANES) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group. Tasks add up their own rows before any shuffle."""
    return array(
        *(
            _wrap_to_int32(coalesce(F.sum(fingerprints[lane]), lit(0)))
            for lane in range(lanes)
        )
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """From 0 to 1: the cosine of two texts' paragraph counts, give or take `1 / sqrt(lanes)`; 1 if they are equal."""

    def dot(one: Column, other: Column) -> Column:
        products = zip_with(one, other, lambda left, right: left.cast("double") * right)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(
        dot(first, second), sqrt(dot(first, first) * dot(second, second))
    )
    return when(first == second, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(stored: Column) -> Column:
    """A fingerprint as text, with eight lower-case digits for each lane."""
    digits = transform(
        stored,
        lambda lane: lpad(F.hex(lane.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(digits, ""))
