"""Extract zip archives of any size in parallel, including nested zips.

Archives are opened in place and read member by member, so no row or task has to hold a whole archive in memory.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from zipfile import ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, replace, split
from pyspark.sql.types import StructType

from pharmalake.functions.lists import explode_with_position
from pharmalake.sources.documents import parse_documents

BLOCK_BYTES = 16 * 1024
ROWS_PER_BATCH = 64


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a location within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


@contextmanager
def _open_archive(path: str) -> Iterator[ZipFile]:
    file_system, location = resolve_arrow_path(path)
    with file_system.open_input_file(location) as stream, ZipFile(stream) as archive:
        yield archive


def list_members(
    spark: SparkSession, paths: str | list[str], pattern: str
) -> DataFrame:
    """Return the archive `path` and `member` name of every zip member matching `pattern`."""

    def read_member_names(path: str) -> dict:
        with _open_archive(path) as archive:
            return {"path": path, "members": archive.namelist()}

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    archives = parse_documents(
        reader.load(paths).select("path"),
        "path",
        read_member_names,
        "path string, members array<string>",
    )
    return archives.select("path", explode("members").alias("member")).filter(
        col("member").rlike(pattern)
    )


def _repartition_members(members: DataFrame) -> DataFrame:
    """Repartition to an explicit count, since the rows are tiny and their size doesn't reflect the cost of reading."""
    spark = members.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return members.repartition(num_partitions).sortWithinPartitions("path")


def _flat_map_members(
    members: DataFrame,
    read_member: Callable[[str, ZipFile, str], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map `read_member` over the members, opening each archive once per partition."""
    columns = StructType.fromDDL(schema).names

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, archive_entries in groupby(entries, itemgetter("path")):
            with _open_archive(path) as archive:
                for entry in archive_entries:
                    yield from read_member(path, archive, entry["member"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), columns)

    return _repartition_members(members).mapInArrow(read_partition, schema)


def _iter_text_files(archive: ZipFile, member: str) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the member if it is a text file, or recursively yield its text files if it is a zip."""
    if member.lower().endswith(".txt"):
        with archive.open(member) as stream:
            yield member, stream
    elif member.lower().endswith(".zip"):
        with archive.open(member) as stream, ZipFile(stream) as inner_zip:
            for inner_member in inner_zip.namelist():
                yield from (
                    (f"{member}/{name}", file)
                    for name, file in _iter_text_files(inner_zip, inner_member)
                )


def _iter_blocks(file_name: str, stream: BinaryIO) -> Iterator[tuple[str, int, bytes]]:
    """Yield the file in blocks of complete lines, each with its line offset."""
    line_offset = 0
    while block := stream.read(BLOCK_BYTES) + stream.readline():
        yield file_name, line_offset, block.removesuffix(b"\n").removesuffix(b"\r")
        line_offset += block.count(b"\n")


def read_text_blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read every '.txt' file in the archives, including nested zips, as `file_name`, `lines_before` and `block`.

    A compressed file is not splittable, so the task that reads it only decompresses it. Once the blocks
    are stored, they can be decoded and split into lines in parallel with `explode_block_lines`.
    """

    def read_member(path: str, archive: ZipFile, member: str) -> Iterator[tuple]:
        for name, stream in _iter_text_files(archive, member):
            yield from _iter_blocks(f"{path}/{name}", stream)

    members = list_members(spark, paths, r"(?i)\.(txt|zip)\z")
    return _flat_map_members(
        members, read_member, "file_name string, lines_before bigint, block binary"
    )


def explode_block_lines(blocks: DataFrame, text: Column) -> DataFrame:
    """Explode each block's decoded `text` into one row per line, adding `line_no` and `line_text`."""
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n", -1)
    numbered_lines = explode_with_position(blocks, lines, "line_no", "line_text")
    return numbered_lines.withColumn("line_no", col("lines_before") + col("line_no"))


def read_archived_files(members: DataFrame) -> DataFrame:
    """Read the `path` and `content` of each member, like Spark's binaryFile source. Intended for small members."""

    def read_member(path: str, archive: ZipFile, member: str) -> Iterator[tuple]:
        yield f"{path}/{member}", archive.read(member)

    return _flat_map_members(members, read_member, "path string, content binary")


def read_listed_files(files: DataFrame) -> DataFrame:
    """Read the `path` and `content` of each file selected by a query. Intended for small files."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, location = resolve_arrow_path(path)
            with file_system.open_input_file(location) as stream:
                yield pa.record_batch({"path": [path], "content": [stream.read()]})

    return _repartition_members(files.select("path")).mapInArrow(
        read_partition, "path string, content binary"
    )
