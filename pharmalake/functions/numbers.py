"""Strict numeric parsing for raw text. Anything other than a plain number becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, when

from pharmalake.functions.text import as_column, remove_substring

NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def parse_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse digits with an optional sign and decimal point. Unlike a plain cast, this rejects 'NaN' and '1e3'."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_dollar_amount(text: Column | str) -> Column:
    return parse_number(remove_substring(text, "$"))


def array_product(factors: Column) -> Column:
    """Multiply an array of doubles in array order. Return null for an empty array."""
    return aggregate(
        factors, lit(None).cast("double"), lambda acc, x: coalesce(acc * x, x)
    )
