"""Build the label table, with one nested row per label version, from landed XML or zip archives."""

import io
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, regexp_extract, split

from pharmalake.labels.spl import LABEL_FIELD_TYPES, Label
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import raw, staging
from pharmalake.sources.archives import (
    list_members,
    read_archived_files,
    read_listed_files,
)
from pharmalake.sources.documents import parse_documents
from pharmalake.sources.landed import label_documents
from pharmalake.sources.markup import parse_xml

LABEL_SITE = "https://labels.example"
LABEL_FOLDERS = ("prescription", "otc")
ALL_LABEL_FIELDS = tuple(LABEL_FIELD_TYPES)


def label_url(set_id: Column | str) -> Column:
    return concat(lit(f"{LABEL_SITE}/drugInfo.cfm?setid="), set_id)


def _parse_label(document: str | bytes, facts: Sequence[str]) -> dict:
    root = parse_xml(document)
    if root is None:
        return {"well_formed": False}
    label = Label(root)
    return {"well_formed": True, **{field: getattr(label, field)() for field in facts}}


def _build_label_schema(facts: Sequence[str]) -> str:
    return ", ".join(
        [
            "well_formed boolean",
            *(f"{field} {LABEL_FIELD_TYPES[field]}" for field in facts),
        ]
    )


def parse_labels(
    documents: DataFrame, facts: Sequence[str] = ALL_LABEL_FIELDS
) -> DataFrame:
    """Parse each document into `zip_file`, `well_formed` and the fields in `facts` (null for malformed XML)."""
    xml_df = documents.select("zip_file", "xml_content")
    return parse_documents(
        xml_df,
        "xml_content",
        lambda text: _parse_label(text, facts),
        _build_label_schema(facts),
    )


@raw(label_documents)
def parsed_labels(
    documents: DataFrame, facts: Sequence[str] = ALL_LABEL_FIELDS
) -> DataFrame:
    """Return one row per label archive, with the fields parsed from its document.

    Deduplication runs after parsing, so only the parsed fields are shuffled, not the much larger XML.
    """
    return parse_labels(documents, facts).distinct()


@staging(parsed_labels)
def labels(parsed: DataFrame) -> DataFrame:
    """Return the labels with well-formed XML."""
    return parsed.filter("well_formed").drop("well_formed")


@raw(parsed_labels)
def broken_labels(parsed: DataFrame) -> DataFrame:
    """Return the archives quarantined for missing or malformed XML."""
    return parsed.filter(~col("well_formed")).select("zip_file")


@staging(parsed_labels)
def label_headers(parsed: DataFrame) -> DataFrame:
    """Return each label's header fields. `set_id` comes from the archive name, so malformed labels have one too."""
    return parsed.select(
        "zip_file",
        get(split("zip_file", "_"), 1).alias("set_id"),
        "well_formed",
        "document_id",
        "version_number",
        "effective_date",
        "market_status",
        "application_number",
        label_url("set_id").alias("label_url"),
    )


class LabelArchives(NamedTuple):
    """A listing of label archives by `name`, and a reader that returns `path` and `content` for the listed rows."""

    listed: DataFrame
    read: Callable[[DataFrame], DataFrame]


def list_label_folders(spark: SparkSession, release_dir: str) -> LabelArchives:
    """List the archives in the prescription and OTC folders of an extracted release."""
    files = spark.read.format("binaryFile").load(
        f"{release_dir}/{{{','.join(LABEL_FOLDERS)}}}", pathGlobFilter="*.zip"
    )
    return LabelArchives(files.selectExpr("path", "path AS name"), read_listed_files)


def list_label_bundles(spark: SparkSession, paths: str | list[str]) -> LabelArchives:
    """Like `list_label_folders`, but for a release that is still in its bulk download zips."""
    members = list_members(spark, paths, rf"\A({'|'.join(LABEL_FOLDERS)})/.*\.zip\z")
    return LabelArchives(members.withColumn("name", col("member")), read_archived_files)


def _extract_xml(content: bytes) -> bytes:
    """Return the archive's XML document, or empty bytes (treated as malformed) if it has none or is corrupt."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return next(
                (
                    archive.read(name)
                    for name in archive.namelist()
                    if name.endswith(".xml")
                ),
                b"",
            )
    except (BadZipFile, zlib.error, EOFError):
        return b""


def _extract_zip_name(path_col: str) -> Column:
    return regexp_extract(path_col, r"(?s)([^/]*)\.zip\z", 1).alias("zip_file")


def load_label_archives(lake: Lake, archives: LabelArchives) -> Lake:
    """Append new archives to the label table. Already loaded archives are matched by name only and never opened."""
    warehouse = lake.warehouse
    new_archives = archives.listed.select("*", _extract_zip_name("name"))
    if warehouse.exists(parsed_labels.table):
        new_archives = new_archives.join(
            warehouse.read(parsed_labels.table).select("zip_file"),
            "zip_file",
            "left_anti",
        )
    contents = archives.read(new_archives).select(_extract_zip_name("path"), "content")
    parsed = parse_documents(
        contents,
        "content",
        lambda content: _parse_label(_extract_xml(content), ALL_LABEL_FIELDS),
        _build_label_schema(ALL_LABEL_FIELDS),
    )
    warehouse.append(parsed_labels.table, parsed.dropDuplicates(["zip_file"]))
    return lake.use(parsed_labels, warehouse.read(parsed_labels.table)).store(
        broken_labels
    )
