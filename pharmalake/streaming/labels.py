"""Streaming job that maintains the latest version of each label set."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    sort_array,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from pharmalake.functions.ndc import ndc11
from pharmalake.functions.numbers import parse_integer
from pharmalake.labels.documents import parse_labels
from pharmalake.operators.ranking import max_row_per_key
from pharmalake.sources.landed import label_documents
from pharmalake.storage.merged import MergedTable
from pharmalake.storage.warehouse import Warehouse
from pharmalake.streaming.inbox import Inbox


def _parse_label_versions(documents: DataFrame) -> DataFrame:
    parsed_df = parse_labels(
        documents, ("set_id", "version_number", "document_id", "ndcs")
    )
    normalized_ndcs = array_compact(transform("ndcs", ndc11))
    return parsed_df.filter(col("set_id") != "").select(
        "set_id",
        "zip_file",
        parse_integer("version_number", "bigint").alias("version_number"),
        "document_id",
        sort_array(array_distinct(normalized_ndcs)).alias("ndcs"),
    )


def _keep_latest_versions(versions: DataFrame) -> DataFrame:
    return max_row_per_key(versions, ["set_id"], ["version_number", "zip_file"])


CURRENT_LABELS = MergedTable("current/label_versions", _keep_latest_versions)


def follow_label_updates(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert incoming labels into `CURRENT_LABELS`, skipping malformed labels and outdated versions."""
    versions = _parse_label_versions(
        inbox.read(warehouse.spark, label_documents.schema)
    )
    return inbox.start(
        versions,
        warehouse,
        CURRENT_LABELS.table,
        partial(CURRENT_LABELS.upsert, warehouse),
    )
