"""Parse spreadsheet CSV exports, where title rows precede a free-text header that defines each file's columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    transform,
    when,
    zeroifnull,
)

from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.text import null_to_empty
from pharmalake.plans.model import Layer, Model
from pharmalake.sources.delimited import REJECT_COLUMNS, Layout, rejects_table
from pharmalake.sources.landed import landed_lines
from pharmalake.storage.scratch import materialize


def snake_case(heading: Column) -> Column:
    """Convert a heading like 'Street Address (1)' to 'street_address_1'. Placeholders like 'Unnamed: 3' become null."""
    name = lower(btrim(regexp_replace(heading, "[^A-Za-z0-9]+", "_"), lit("_")))
    return when(~name.startswith("unnamed"), name)


@dataclass(frozen=True)
class Sheet:
    """A spreadsheet source whose files may differ in column count and order.

    A valid record is a line below the header with the same number of cells as its file's header. The `expected`
    columns are always in the output schema, even if no header contains them.
    """

    dataset: str
    header_line: int
    expected: Sequence[str] = ()
    column_name: Callable[[Column], Column] = snake_case

    @cached_property
    def table(self) -> Model:
        description = (
            f"The rows of the {self.dataset} sheet, under the names in its headers."
        )
        return Model(
            self.dataset,
            Layer.RAW,
            description,
            (landed_lines,),
            self.rows,
            dataset=self.dataset,
        )

    @cached_property
    def rejects_table(self) -> Model:
        return rejects_table(self.dataset, self.rejects)

    @cached_property
    def _csv(self) -> Layout:
        return Layout(self.dataset, (), header_line=self.header_line)

    def rows(self, lines: DataFrame) -> DataFrame:
        """Union the records of all files by column name, dropping unnamed columns and empty rows.

        If a file has duplicate column names, the first is used. Only distinct names are collected, to build the schema.
        """
        headers = self._headers(lines)
        names_df = headers.select(posexplode("names").alias("position", "name")).filter(
            col("name") != ""
        )
        inferred = [
            name
            for _, name in sorted(
                row[::-1] for row in names_df.groupBy("name").min("position").collect()
            )
        ]
        columns = list(dict.fromkeys([*inferred, *self.expected]))
        positions = transform(
            lit(columns).cast("array<string>"),
            lambda name: array_position("names", name),
        )
        records = self._records(
            lines, headers.withColumn("places", positions.cast("array<int>"))
        )
        values = [get("cells", col("places")[i] - 1) for i in range(len(columns))]
        non_empty_df = records.filter(coalesce(*values, lit(None)).isNotNull())
        return non_empty_df.select(*values).toDF(*columns)

    def cells(self, lines: DataFrame) -> DataFrame:
        """Return each record's `cells` as a positional array, ignoring column names."""
        return self._records(lines, self._headers(lines)).select("cells")

    def rejects(self, lines: DataFrame) -> DataFrame:
        return (
            self._checked(lines, self._headers(lines))
            .filter("problem IS NOT NULL")
            .select(*REJECT_COLUMNS)
        )

    def _headers(self, lines: DataFrame) -> DataFrame:
        """Return each file's column `names`, materialized so Spark has size statistics for the join to the lines."""
        headers = self._csv.check(
            self._csv.own_lines(lines).filter(col("line_no") == self.header_line)
        )
        names = transform(
            self._csv.values(), lambda heading: self.column_name(null_to_empty(heading))
        )
        return materialize(headers.select("file_name", names.alias("names")).distinct())

    def _checked(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        body = self._csv.body(lines).join(headers, "file_name", "left")
        return self._csv.check(body, width=zeroifnull(array_size("names")))

    def _records(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        valid_df = self._checked(lines, headers).filter("problem IS NULL")
        return valid_df.withColumn("cells", evaluate_once(self._csv.values()))
