"""Parse delimited lines into records of string fields.

Spark's CSV reader pads short lines, tolerates unclosed quotes and doesn't expose line numbers. Loads must
quarantine exactly the malformed lines, so lines are split with built-in string functions instead.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
)

from pharmalake.functions.lists import evaluate_once
from pharmalake.operators.joins import union_all
from pharmalake.plans.model import Layer, Model
from pharmalake.sources.landed import landed_lines

REJECT_COLUMNS = ("dataset", "file_name", "line_no", "line_text", "problem")


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into field names."""
    return tuple(text.split())


@dataclass(frozen=True)
class Layout:
    """The delimited file format of a dataset.

    A valid record is a line after `header_line` (0 for files without a header) that has exactly these fields,
    with all `required` fields non-null. An empty field is parsed as null. If `quoted` is set, a field may be
    enclosed in double quotes, with embedded quotes escaped by doubling, and `""` is an empty string.
    """

    dataset: str
    fields: Sequence[str]
    separator: str = ","
    quoted: bool = True
    header_line: int = 1
    required: Sequence[str] = ()

    @property
    def _field_pattern(self) -> str:
        unquoted_pattern = f"[^{re.escape(self.separator)}]*+"
        return (
            f'(?:"(?:[^"]++|"")*+"|(?!"){unquoted_pattern})'
            if self.quoted
            else unquoted_pattern
        )

    def cut(self, line: Column) -> Column:
        """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
        separator = re.escape(self.separator)
        simple_split = split(line, separator, -1)
        if not self.quoted:
            return simple_split
        field_pattern = self._field_pattern
        has_valid_quoting = line.rlike(
            rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z"
        )
        terminated_line = concat(line, lit(self.separator))
        return when(~line.contains('"'), simple_split).when(
            has_valid_quoting,
            regexp_extract_all(
                terminated_line, lit(f"({field_pattern}){separator}"), 1
            ),
        )

    def value_sql(self, field_sql: str) -> str:
        """Build a SQL expression that parses the raw field `field_sql`, handling quotes and empty fields."""
        content_sql = f"substring({field_sql}, 2, length({field_sql}) - 2)"
        unquote_clause = f"""WHEN startswith({field_sql}, '"') THEN replace({content_sql}, '""', '"')"""
        return f"CASE {unquote_clause if self.quoted else ''} WHEN {field_sql} != '' THEN {field_sql} END"

    def values(self) -> Column:
        """Return the parsed values of the raw fields in the `written` column."""
        return expr(f"transform(written, field -> {self.value_sql('field')})")

    def own_lines(self, lines: DataFrame) -> DataFrame:
        return lines.filter(col("dataset") == self.dataset)

    def body(self, lines: DataFrame) -> DataFrame:
        """Return this dataset's landed lines that follow each file's header."""
        return self.own_lines(lines).filter(col("line_no") > self.header_line)

    def check(self, data_lines: DataFrame, width: Column | None = None) -> DataFrame:
        """Validate each `line_text`, adding its raw fields as `written` and any rejection reason as `problem`.

        `width` overrides the expected field count when it varies from line to line.
        """
        raw_fields = col("written")
        reject_reason = when(raw_fields.isNull(), "broken quoting").when(
            size(raw_fields) != (len(self.fields) if width is None else width),
            "wrong number of fields",
        )
        for name in self.required:
            reject_reason = reject_reason.when(
                raw_fields[self.fields.index(name)] == "", f"no {name}"
            )
        return data_lines.withColumn(
            "written", evaluate_once(self.cut(col("line_text")))
        ).withColumn("problem", reject_reason)

    def refused(self, data_lines: DataFrame) -> DataFrame:
        """Return malformed lines with their `problem`. A regex prefilter avoids splitting the many valid lines."""
        separator = re.escape(self.separator)
        non_empty_pattern = f"(?=[^{separator}]){self._field_pattern}"
        record_pattern = separator.join(
            non_empty_pattern if name in self.required else self._field_pattern
            for name in self.fields
        )
        return self.check(
            data_lines.filter(~col("line_text").rlike(rf"\A{record_pattern}\z"))
        )

    def parse(self, data_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the valid lines, returning the `keep` columns followed by one string column per field."""
        columns = (
            f"{self.value_sql(f'written[{i}]')} AS `{name}`"
            for i, name in enumerate(self.fields)
        )
        return (
            self.check(data_lines).filter("problem IS NULL").selectExpr(*keep, *columns)
        )

    def records(self, lines: DataFrame) -> DataFrame:
        return self.parse(self.body(lines))

    def rejects(self, lines: DataFrame) -> DataFrame:
        return self.refused(self.body(lines)).select(*REJECT_COLUMNS)

    @cached_property
    def table(self) -> Model:
        """The dataset's raw table."""
        description = f"The records of the {self.dataset} files."
        return Model(
            self.dataset,
            Layer.RAW,
            description,
            (landed_lines,),
            self.records,
            dataset=self.dataset,
        )

    @cached_property
    def rejects_table(self) -> Model:
        return rejects_table(self.dataset, self.rejects)


def rejects_table(
    source: str, *reject_finders: Callable[[DataFrame], DataFrame]
) -> Model:
    """Build the model for the table that quarantines the malformed lines returned by `reject_finders`."""

    def find_rejected_lines(lines: DataFrame) -> DataFrame:
        return union_all(find_rejects(lines) for find_rejects in reject_finders)

    description = f"The lines of the {source} files that are no records, with file, number and problem."
    return Model(
        f"{source}_rejects",
        Layer.RAW,
        description,
        (landed_lines,),
        find_rejected_lines,
    )


def with_rejects(*sources) -> tuple[Model, ...]:
    """Return the raw table and the rejects table for each layout or sheet."""
    return tuple(
        table for source in sources for table in (source.table, source.rejects_table)
    )
