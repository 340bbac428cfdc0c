"""Helpers for building small landed tables and files from inline test data."""

import io
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column, DataFrame, SparkSession

from pharmalake.plans.model import Model
from pharmalake.sources.constants import constant_rows
from pharmalake.sources.landed import landed_lines


def table(spark: SparkSession, model: Model, columns: str, *rows: tuple) -> DataFrame:
    """Build a landed table with the given values in `columns` and nulls in all other columns."""
    row_dicts = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return constant_rows(
        spark,
        [tuple(map(row.get, model.column_types)) for row in row_dicts],
        model.schema,
    )


def lines(spark: SparkSession, dataset: str, *files: list[str]) -> DataFrame:
    """Build the landed lines for one dataset, naming the files file_1, file_2, etc."""
    rows = [
        (f"file_{file_no}", line_no, dataset, text)
        for file_no, file_lines in enumerate(files, 1)
        for line_no, text in enumerate(file_lines, 1)
    ]
    return constant_rows(spark, rows, landed_lines.schema)


def results(spark: SparkSession, expression: Column, inputs) -> dict:
    """Evaluate an expression over the `text` column and return a mapping from each input to its result."""
    return dict(
        constant_rows(spark, [(text,) for text in inputs], "text string")
        .select("text", expression)
        .collect()
    )


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data.encode() if isinstance(data, str) else data)
    return str(folder)
