import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from pharmalake.labels import queries
from pharmalake.labels.documents import (
    broken_labels,
    label_headers,
    list_label_bundles,
    list_label_folders,
    load_label_archives,
)
from pharmalake.labels.packages import label_ndcs
from pharmalake.labels.spl import Label
from pharmalake.sources.markup import parse_xml
from tests.builders import write_files, make_zip
from tests.comparison import to_multiset, find_reachable_sinks, collect_multiset
from tests.label_walk import (
    build_expected_label_results,
    parse_labels,
    extract_repackaging_links,
)

# Synthetic label in which each kind of element is missing, duplicated or out of order at least once.
EDGE_CASE_LABEL = """<document xmlns="urn:hl7-org:v3" xmlns:x="urn:other">
<id/><id root="doc"/><setId root="odd"/><versionNumber value="2"/>
<author><assignedEntity><representedOrganization><id root="r"/><id extension="111"/><name>A <b>&amp;</b> B</name>
  <assignedEntity><assignedOrganization><assignedEntity>
    <assignedOrganization><id extension="fei"/><id root="1.3.6.1.4.1.519.1" extension="222"/></assignedOrganization>
    <assignedOrganization><name>Second</name><name>unused</name></assignedOrganization>
    <performance><actDefinition><code code="PACK"/></actDefinition></performance>
    <performance><actDefinition><code displayName="no code"/></actDefinition></performance>
    <performance><actDefinition><code code="TEST" displayName="analysis"/></actDefinition>
      <actDefinition><code code="PACK" displayName="late name"/><product><manufacturedProduct>
        <manufacturedMaterialKind><code code="1-2"/><code code="1-2"/><code/></manufacturedMaterialKind>
      </manufacturedProduct></product></actDefinition></performance>
  </assignedEntity></assignedOrganization></assignedEntity>
</representedOrganization></assignedEntity></author>
<containerPackagedProduct>
  <containerPackagedProduct><code code="1111-2222-33" codeSystem="2.16.840.1.113883.6.69"/></containerPackagedProduct>
  <code codeSystem="2.16.840.1.113883.6.69"/><x:code code="other" codeSystem="2.16.840.1.113883.6.69"/>
</containerPackagedProduct>
<product><code/><code code="9-9"/><asEquivalentEntity><code code="C64637"/>
  <definingMaterialKind><code code="9-9"/><code/></definingMaterialKind></asEquivalentEntity></product>
<section><code code="34073-7"/>outer<section><code code="34073-7"/><![CDATA[<inner>]]></section></section>
<text>Made in a far longer place</text><text>Distri<!-- cut -->butor é</text><text>Distributor x</text>
<section><code code="51945-4"/>9999-999-99 <b>1111</b> –
  2222 – 33 123456789012345678901<renderMultiMedia/><renderMultiMedia referencedObject="gone"/>
  <renderMultiMedia referencedObject="M"/></section>
<observationMedia ID="M"><value><reference value="a01111222233.jpg"/></value></observationMedia>
<observationMedia ID="M"/><observationMedia/>
</document>"""
EMPTY_LABEL = '<document xmlns="urn:hl7-org:v3"/>'


@pytest.fixture(scope="module")
def documents(small_dir) -> list[tuple[str, str]]:
    landed = pq.read_table(f"{small_dir}/label_documents.parquet").to_pydict()
    edge_cases = [
        ("1_odd", EDGE_CASE_LABEL),
        ("1_odd", EDGE_CASE_LABEL),
        ("2_odd", EDGE_CASE_LABEL[:-5]),
        ("bare", EMPTY_LABEL),
        ("none", ""),
    ]
    return [*zip(landed["zip_file"], landed["xml_content"]), *edge_cases]


@pytest.fixture(scope="module")
def label_dir(documents, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("labels")
    pq.write_table(
        pa.table(list(zip(*documents)), ["zip_file", "xml_content"]),
        data_dir / "label_documents.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def expected(documents) -> dict[str, list[tuple]]:
    labels = parse_labels(dict(documents))
    return build_expected_label_results(labels) | {
        "repackager_origins": find_reachable_sinks(extract_repackaging_links(labels))
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.label_ndcs,
        queries.label_texts,
        queries.label_organizations,
        queries.label_establishment_items,
        queries.label_organization_metrics,
        queries.label_panel_images,
        queries.label_panel_ndcs,
        queries.ndc_label_images,
        queries.repackager_origins,
    ],
)
def test_job_matches_reference_implementation(spark, label_dir, expected, job):
    assert expected[job.__name__]
    assert collect_multiset(job(spark, label_dir)) == to_multiset(
        expected[job.__name__]
    )


def test_load_deduplicates_archives_and_flags_malformed_labels(spark, lake, tmp_path):
    edge_case_zip = make_zip({"picture.jpg": b"\xff\xd8", "label.xml": EDGE_CASE_LABEL})
    first_batch = {
        "prescription/1_odd.zip": edge_case_zip,
        "otc/2_cut.zip": make_zip({"a.xml": "<doc"}),
        "animal/3_skipped.zip": edge_case_zip,
    }
    load_label_archives(
        lake, list_label_folders(spark, write_files(tmp_path / "unpacked", first_batch))
    )
    second_batch = {
        "otc/1_odd.zip": edge_case_zip,
        "otc/bare.zip": make_zip({"a.xml": EMPTY_LABEL}),
        "otc/4_noise.zip": b"no zip",
    }
    load_label_archives(
        lake,
        list_label_bundles(
            spark, write_files(tmp_path / "packed", {"day.zip": make_zip(second_batch)})
        ),
    )

    headers = lake.get(label_headers).select(
        "zip_file", "set_id", "well_formed", "document_id", "label_url"
    )
    assert collect_multiset(headers) == to_multiset(
        [
            (
                "1_odd",
                "odd",
                True,
                "doc",
                "https://labels.example/drugInfo.cfm?setid=odd",
            ),
            ("bare", None, True, "", "https://labels.example/drugInfo.cfm?setid="),
            ("2_cut", "cut", False, None, None),
            ("4_noise", "noise", False, None, None),
        ]
    )
    assert collect_multiset(lake.get(broken_labels)) == to_multiset(
        [("2_cut",), ("4_noise",)]
    )
    assert collect_multiset(
        lake.get(label_ndcs).select("ndc_no", "ndc")
    ) == to_multiset([(1, "1111-2222-33"), (2, "")])


def test_pickled_parser_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: Label(parse_xml(EDGE_CASE_LABEL)).ndcs())
    executor_command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)())",
    ]
    assert (
        subprocess.check_output(
            executor_command, input=pickled_task, cwd=tmp_path
        ).strip()
        == b"['1111-2222-33', '']"
    )


def test_incremental_load_reads_only_new_archives(spark, lake, tmp_path):
    archive_dir = write_files(
        tmp_path / "unpacked", {"otc/known.zip": make_zip({"a.xml": EMPTY_LABEL})}
    )
    load_label_archives(lake, list_label_folders(spark, archive_dir))
    write_files(
        tmp_path / "unpacked", {"otc/new one.zip": make_zip({"a.xml": EMPTY_LABEL})}
    )
    archives = list_label_folders(spark, archive_dir)
    files_read = []

    def spy_read(new_archives):
        files_read.extend(row.zip_file for row in new_archives.collect())
        return archives.read(new_archives)

    load_label_archives(lake, archives._replace(read=spy_read))
    assert (
        files_read == ["new one"]
        and lake.get(label_headers).filter("well_formed").count() == 2
    )
