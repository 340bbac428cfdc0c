"""Python-side parsing for formats Spark's built-in functions can't read: HTML, mixed-content XML and zip files."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pharmalake.session import apply_defaults

# Pickle helper functions by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

# Keep batches small: a Python worker holds several copies of each input batch, and parsed results
# use far more memory as Python objects than in Arrow.
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `SLICE_BYTES` of document data."""
    for batch in batches:
        start = size = 0
        for stop, document in enumerate(batch[column], 1):
            size += document.as_buffer().size if document.is_valid else 0
            if size >= SLICE_BYTES or stop == len(batch):
                yield batch[start:stop]
                start, size = stop, 0


def parse_documents(
    df: DataFrame, column: str, parse_fn: Callable[[str | bytes], dict], schema: str
) -> DataFrame:
    """Replace a document column with the fields extracted by `parse_fn`, processing one small slice at a time.

    Fields omitted by `parse_fn` are null, as are all fields of a null document. The Arrow batch size defaults to
    `BATCH_BYTES` unless set on the session, so task memory scales with the largest document, not the document count.
    """
    apply_defaults(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    parsed_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(parsed_schema))
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, column):
            parsed_rows = [
                parse_fn(document.as_py()) if document.is_valid else {}
                for document in batch[column]
            ]
            columns = (
                batch.select(passthrough_names).columns
                + pa.array(parsed_rows, arrow_type).flatten()
            )
            yield pa.record_batch(columns, passthrough_names + parsed_schema.names)

    return df.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )
