"""Check Arrow batch sizes in parsing tasks, using synthetic documents."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import Accumulator, AddingAccumulatorParam

from pharmalake.labels.documents import parsed_labels
from pharmalake.labels.queries import label_establishment_items
from pharmalake.plans.lake import Lake
from pharmalake.sources.documents import parse_documents
from tests.comparison import to_multiset, collect_multiset

MB = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

LABEL_COUNT = 400
INTERACTIONS = "x" * 50_000
LONG_LABEL = """<document xmlns="urn:hl7-org:v3"><setId root="set {n}"/>
<author><assignedEntity><representedOrganization><assignedEntity><assignedOrganization><assignedEntity>
  <assignedOrganization><id extension="site {n}"/></assignedOrganization>
  <performance><actDefinition><code code="PACK" displayName="pack"/><product><manufacturedProduct>
    <manufacturedMaterialKind><code code="item {n}"/></manufacturedMaterialKind>
  </manufacturedProduct></product></actDefinition></performance>
</assignedEntity></assignedOrganization></assignedEntity></representedOrganization></assignedEntity></author>
<section><code code="34073-7"/>{interactions}</section>
</document>"""


@pytest.fixture(scope="module")
def label_dir(tmp_path_factory) -> str:
    """Write 20 MB of labels to a Parquet file that compresses enough to be read by a single task."""
    data_dir = tmp_path_factory.mktemp("long_labels")
    labels = [
        {
            "zip_file": f"zip {n}",
            "xml_content": LONG_LABEL.format(n=n, interactions=INTERACTIONS),
        }
        for n in range(LABEL_COUNT)
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "label_documents.parquet")
    return str(data_dir)


@pytest.fixture
def batch_sizes(spark, monkeypatch) -> Iterator[tuple[Accumulator, Accumulator]]:
    """Record the byte size of each mapInArrow input and output batch, with the session's batch size unset."""
    input_sizes, output_sizes = (
        spark.sparkContext.accumulator([], AddingAccumulatorParam([])) for _ in range(2)
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def track_sizes(batches, sizes):
        for batch in batches:
            sizes.add([batch.nbytes])
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: track_sizes(
                func(track_sizes(batches, input_sizes)), output_sizes
            ),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    spark.conf.unset(BATCH_SETTING)
    yield input_sizes, output_sizes
    spark.conf.unset(BATCH_SETTING)


def test_label_table_is_built_in_small_batches(spark, label_dir, batch_sizes, tmp_path):
    input_sizes, output_sizes = batch_sizes
    stored = (
        Lake(spark, label_dir, str(tmp_path)).store(parsed_labels).get(parsed_labels)
    )
    assert collect_multiset(
        stored.selectExpr("zip_file", "set_id", "length(interaction_text)")
    ) == to_multiset(
        (f"zip {n}", f"set {n}", len(INTERACTIONS)) for n in range(LABEL_COUNT)
    )
    assert max(input_sizes.value) < 5 * MB
    assert max(output_sizes.value) < 2 * MB


def test_establishment_items_are_read_in_small_batches(spark, label_dir, batch_sizes):
    input_sizes, _ = batch_sizes
    assert collect_multiset(label_establishment_items(spark, label_dir)) == to_multiset(
        (f"zip {n}", f"set {n}", 2, f"site {n}", "PACK", "pack", f"item {n}")
        for n in range(LABEL_COUNT)
    )
    assert max(input_sizes.value) < 5 * MB


def test_large_session_batch_size_is_respected_and_batch_is_parsed_in_slices(
    spark, label_dir, batch_sizes
):
    input_sizes, output_sizes = batch_sizes
    spark.conf.set(BATCH_SETTING, str(64 * MB))
    assert Lake(spark, label_dir).get(parsed_labels).count() == LABEL_COUNT
    assert len(input_sizes.value) == 1
    assert max(output_sizes.value) < 2 * MB


def test_null_empty_and_oversized_documents_stay_intact_and_row_aligned(spark):
    lengths = [None, 0, 6 * MB, 1, None, MB - 1, MB, 0, 7, None]
    documents = [
        (n, [str(n)], None if length is None else "x" * length)
        for n, length in enumerate(lengths)
    ]
    df = spark.createDataFrame(
        documents, "n int, tags array<string>, text string"
    ).coalesce(1)
    parsed = parse_documents(
        df, "text", lambda text: {"length": len(text)}, "length int"
    )
    assert parsed.collect() == [
        (n, [str(n)], length) for n, length in enumerate(lengths)
    ]
