"""String functions with explicit null handling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    split_part,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate in one JVM call. `isin` makes several per value, which adds up in large plans."""
    return expr(f"{column} IN ({', '.join(map(repr, values))})")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the first match. Return null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    """Extract all non-overlapping regex matches from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def piece(text: Column | str, delimiter: str, position: int) -> Column:
    """Split on a literal delimiter and return the part at the 1-based `position`, or '' if out of range."""
    return split_part(text, lit(delimiter), lit(position))


def remove_substring(text: Column | str, substring: str) -> Column:
    return replace(text, lit(substring))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase ASCII alphanumeric tokens."""
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return array_remove(array_distinct(split(normalized, " ")), "")


def decode(
    code: Column | str, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up a code's label in a small mapping. Return `default` for null or unmapped codes."""
    (first_code, first_label), *remaining = labels.items()
    code = as_column(code)
    case_expr = when(code == first_code, first_label)
    for next_code, next_label in remaining:
        case_expr = case_expr.when(code == next_code, next_label)
    return case_expr.otherwise(default)
