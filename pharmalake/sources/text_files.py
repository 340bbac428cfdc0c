"""Ingest downloaded text files as numbered lines."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    translate,
    when,
)

from pharmalake.functions.text import as_column
from pharmalake.plans.lake import Lake
from pharmalake.sources.landed import landed_lines
from pharmalake.storage.copies import replacing
from pharmalake.storage.folders import list_entry_names
from pharmalake.storage.scratch import materialize

UTF_8, WINDOWS_1252 = "utf-8", "windows-1252"

# Windows-1252 differs from Latin-1 only in these bytes. Spark decodes Latin-1 but needs a legacy flag for Windows-1252.
_WINDOWS_1252_REMAPPED_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode(WINDOWS_1252, "ignore")
)
LATIN_1_READINGS = _WINDOWS_1252_REMAPPED_BYTES.decode("latin-1")
WINDOWS_1252_READINGS = _WINDOWS_1252_REMAPPED_BYTES.decode(WINDOWS_1252)


def redecode_as_windows_1252(latin_1_text: Column | str) -> Column:
    """Fix Windows-1252 text that was decoded as Latin-1."""
    text = as_column(latin_1_text)
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(
        translate(text, LATIN_1_READINGS, WINDOWS_1252_READINGS)
    )


def decode_bytes(data: Column, charset: str) -> Column:
    """Decode a binary column as UTF-8 or Windows-1252. Invalid UTF-8 sequences are replaced with U+FFFD."""
    if charset == UTF_8:
        return make_valid_utf8(data.cast("string"))
    if charset == WINDOWS_1252:
        return redecode_as_windows_1252(decode(data, "iso-8859-1"))
    raise ValueError(f"unknown charset {charset!r}; choose {UTF_8} or {WINDOWS_1252}")


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str], dataset: str, charset: str = UTF_8
) -> DataFrame:
    """Read files into the `landed_lines` schema: file_name, line_no, dataset and line_text.

    Large files are read in blocks. Lines are numbered within each block, then offset by the line counts of
    the preceding blocks, so no task has to process a whole file. Positions depend on how Spark splits the
    files and may differ between scans, so they are materialized once.
    """
    block_keys = ["file_name", "block_start"]
    raw_lines = spark.read.text(paths).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        decode_bytes(col("value").cast("binary"), charset).alias("line_text"),
    )
    lines = materialize(raw_lines)
    cumulative_line_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    block_offsets = materialize(
        lines.groupBy(*block_keys)
        .agg(count("*").alias("line_count"), F.max("position").alias("last_position"))
        .select(
            *block_keys, (cumulative_line_count - col("last_position")).alias("shift")
        )
    )
    return lines.join(block_offsets, block_keys).select(
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        lit(dataset).alias("dataset"),
        "line_text",
    )


def land_files(
    lake: Lake,
    paths: str | list[str],
    dataset: str,
    charset: str = UTF_8,
    add: bool = False,
) -> None:
    """Overwrite the dataset's partition of `landed_lines` with the given files, leaving other partitions unchanged.

    With `add`, append the files to the current release instead, replacing only previously landed files
    with the same path. If the job is interrupted, the existing lines remain readable.
    """
    table_path = lake.landed_path(landed_lines)
    if not re.fullmatch(r"\w+", dataset, re.ASCII):
        raise ValueError(
            f"dataset {dataset!r} names a folder, so it may hold only letters, digits and '_'"
        )
    if not all(
        name.startswith(("dataset=", "_", "."))
        for name in list_entry_names(lake.spark, table_path)
    ):
        raise ValueError(
            f"{table_path} is not partitioned by dataset; land into a new data folder"
        )
    lines = read_numbered_lines(lake.spark, paths, dataset, charset)
    if add and lake.can_compute(landed_lines):
        existing_lines = lake.compute(landed_lines).filter(col("dataset") == dataset)
        lines = lines.unionByName(
            existing_lines.join(
                lines.filter(col("line_no") == 1), "file_name", "left_anti"
            )
        )
    with replacing(lake.spark, f"{table_path}/dataset={dataset}") as staging_path:
        lines.drop("dataset").write.parquet(staging_path)
