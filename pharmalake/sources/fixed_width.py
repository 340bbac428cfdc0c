"""Parse fixed-width lines into string columns."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, trim


class Field(NamedTuple):
    """A fixed-width field with a 1-based start position. A width of None extends to the end of the line."""

    name: str
    start: int
    width: int | None


def parse_field_widths(spec: str) -> list[Field]:
    """Parse a layout of consecutive 'name:width' entries. The last width may be '*' for the rest of the line."""
    fields, start = [], 1
    for entry in spec.split():
        name, width = entry.split(":")
        fields.append(Field(name, start, None if width == "*" else int(width)))
        start += fields[-1].width or 0
    return fields


def parse_sas_input_fields(sas_program: str) -> list[Field]:
    """Parse a data file's layout from entries like '@11 DUPERSID $10.0' in its accompanying SAS program."""
    entries = re.findall(r"@(\d+)\s+(\w+)\s+\$?(\d+)\.", sas_program)
    return [
        Field(name.lower(), int(start), int(width)) for start, name, width in entries
    ]


def _field_sql(field: Field) -> str:
    span = f"{field.start}" if field.width is None else f"{field.start}, {field.width}"
    # Indexing a UTF-8 string scans from the start, so extracting all fields of a wide line is quadratic.
    # Most lines are pure ASCII, where byte offsets equal character offsets and allow constant-time access.
    substring_sql = f"if(is_ascii, string(substring(line_bytes, {span})), substring(line_text, {span}))"
    return f"nullif(trim({substring_sql}), '') AS `{field.name}`"


def parse_fixed_width(
    lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Split each non-blank `line_text` into trimmed fields. Fields that are empty or past the line's end are null."""
    prepared = lines.filter(trim("line_text") != "").withColumns(
        {
            "is_ascii": length("line_text") == octet_length("line_text"),
            "line_bytes": col("line_text").cast("binary"),
        }
    )
    return prepared.selectExpr(*keep, *map(_field_sql, fields))
