"""Strict JSON validation and parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, from_json, get, lit, when, xxhash64

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the entire string is a single JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an array and
    append a sentinel object containing its hash. The text is valid only if the sentinel is the second element.
    """
    text_hash = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"end_of_text":'), text_hash.cast("string"), lit("}]")
    )
    second_element = get(
        from_json(wrapped, "array<struct<end_of_text: bigint>>", STRICT_JSON_OPTIONS), 1
    )
    return btrim(text, lit(" \t\r\n")).startswith(
        "{"
    ) & second_element.end_of_text.eqNullSafe(text_hash)


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct. Malformed JSON returns null rather than a partial result."""
    return when(is_json_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))
