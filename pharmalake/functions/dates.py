"""Strict date parsing and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, next_day, trunc, try_to_date, when

from pharmalake.functions.text import as_column

# Source date formats, each mapped to the regex that its input must fully match.
DATE_PATTERNS = {
    "yyyyMMdd": "[0-9]{8}",
    "MM/dd/yyyy": "[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "MMM d, yyyy": "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}",
    "MMMM d, yyyy": "[A-Za-z]+ [0-9]{1,2}, [0-9]{4}",
}


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse a date in a format from `DATE_PATTERNS`. Return null for malformed text or an invalid date."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{DATE_PATTERNS[date_format]}\z"), try_to_date(text, date_format)
    )


def weekday_on_or_before(date: Column | str, weekday: str) -> Column:
    """Return the latest `weekday` (such as 'Wednesday') on or before `date`."""
    return next_day(date_sub(date, 7), weekday)


def quarter_start(date: Column | str) -> Column:
    return trunc(date, "quarter")
