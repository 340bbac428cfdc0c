from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pharmalake.cli import main
from pharmalake.directory.packages import gtins
from pharmalake.directory.packaging import pack_size
from pharmalake.labels.queries import ndc_label_images
from pharmalake.plans.build import (
    DESCRIPTIONS_TABLE,
    MART_FAMILIES,
    MARTS,
    MONITORED_SOURCES,
    refresh_sources,
)
from pharmalake.plans.export import export
from pharmalake.plans.freshness import source_freshness
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import intermediate, landed_table
from pharmalake.plans.publish import AUDIT_TABLE, publish, publish_with_ancestors
from pharmalake.plans.queries import build_marts, export_marts
from pharmalake.quality.statements import render_statement
from pharmalake.sources.landed import nadac, rxnconso, source_runs
from pharmalake.storage.warehouse import Warehouse
from pharmalake.terminology.concepts import concepts
from tests.builders import table
from tests.comparison import to_multiset, connect, collect_multiset


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module")
def report(spark, tiny_dir, warehouse) -> list:
    return build_marts(
        spark, tiny_dir, warehouse.root, list(MART_FAMILIES), run_id="first"
    ).collect()


def list_stored_tables(warehouse: Warehouse) -> set[str]:
    return {
        str(marker.parents[1].relative_to(warehouse.root))
        for marker in Path(warehouse.root).rglob("_SUCCESS")
    }


def test_only_stale_sources_are_copied_and_views_are_not_materialized(
    warehouse, report
):
    tables = list_stored_tables(warehouse)
    assert {
        "raw/rxnconso",
        "raw/ndc_package_unfinished",
        "raw/dye_list",
        "intermediate/ndc_to_product",
    } <= tables
    assert "raw/ndc_package_finished" not in tables
    assert not any(name.startswith("staging/") for name in tables)


def test_every_mart_column_has_description(warehouse, report):
    descriptions = warehouse.read(DESCRIPTIONS_TABLE).collect()
    assert {row.mart for row in descriptions} == set(MARTS)
    assert all(row.description and row.mart_description for row in descriptions)
    assert "barcode" in warehouse.read(gtins.table).schema["gtin14"].metadata["comment"]


def test_resuming_completed_build_is_noop_and_rebuild_is_idempotent(
    spark, tiny_dir, warehouse, report
):
    mart = "marts/product_atc_classes"
    paths = warehouse.paths(mart)
    rows = collect_multiset(warehouse.read(mart))
    build_marts(spark, tiny_dir, warehouse.root, ["classification"], run_id="first")
    assert warehouse.paths(mart) == paths
    build_marts(spark, tiny_dir, warehouse.root, ["classification"], run_id="second")
    assert warehouse.paths(mart) != paths
    assert collect_multiset(warehouse.read(mart)) == rows
    assert warehouse.last_run_id(gtins.table) == "first"


def test_source_logged_as_fresh_is_reloaded_when_newer_data_lands(spark, lake):
    now = datetime(2024, 12, 31, tzinfo=UTC)
    runs = table(
        spark,
        source_runs,
        "source execution_date",
        *((source, now) for source in MONITORED_SOURCES),
    )
    runs.write.parquet(lake.landed_path(source_runs))
    lake.load({rxnconso: table(spark, rxnconso, "str", ("earlier",))})
    table(spark, rxnconso, "str", ("newer",)).write.parquet(lake.landed_path(rxnconso))
    assert lake.is_outdated(rxnconso)
    refresh_sources(lake, [concepts], now, run_id=None)
    assert lake.warehouse.read(rxnconso.table).first().str == "newer"
    assert not lake.is_outdated(rxnconso)


def test_export_keeps_earlier_snapshots_and_skips_unknown_marts(
    warehouse, report, tmp_path
):
    for day in (24, 31):
        export(warehouse, str(tmp_path), date(2024, 12, day), ["gtins", "never_built"])
    snapshots = ("gtins", "gtins_2024-12-24", "gtins_2024-12-31")
    expected = {
        f"gtins/{snapshot}.{suffix}"
        for snapshot in snapshots
        for suffix in ("csv", "parquet")
    }
    assert {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/[!_]*")
    } == expected
    for part_file in tmp_path.glob("gtins/gtins.parquet/*.parquet"):
        codes = pq.read_table(part_file).column(0).drop_null().to_pylist()
        assert codes == sorted(codes)


def test_all_four_exports_contain_full_mart(spark, tiny_dir):
    outputs = export_marts(
        spark, tiny_dir, marts=["ndc_descriptions", "ndc_sources"]
    ).collect()
    assert len({output.path for output in outputs}) == 8
    for output in outputs:
        rows = connect(tiny_dir).sql(render_statement(output.mart)).fetchall()
        char_count = sum(
            len(value) for row in rows for value in row if isinstance(value, str)
        )
        assert (output.row_count, output.characters) == (len(rows), char_count)


def test_only_non_empty_tables_are_published(spark, tiny_dir, tmp_path):
    absent = landed_table("absent", "Never landed.", "ndc")

    @intermediate(nadac)
    def empty(prices):
        return prices.select("ndc").filter("false")

    for _ in range(2):
        lake = Lake(spark, tiny_dir, f"{tmp_path}/warehouse")
        audit = publish(
            lake,
            f"{tmp_path}/published",
            [source_runs, absent],
            [concepts],
            [gtins, empty],
        )
    assert collect_multiset(audit.drop("column_names")) == to_multiset(
        [
            ("source_runs", "source", True, True, lake.get(source_runs).count()),
            ("concepts", "view", True, False, None),
            ("gtins", "table", True, True, lake.get(gtins).count()),
            ("empty", "table", False, False, None),
        ]
    )
    assert {path.name for path in Path(tmp_path, "published").glob("[!_]*")} == {
        "source_runs",
        "gtins",
    }
    assert lake.warehouse.read(AUDIT_TABLE).filter(
        "table_name = 'empty'"
    ).first().columns == [("ndc", "string", True)]


def test_mart_is_published_with_its_ancestors(spark, tiny_dir, tmp_path):
    audit = publish_with_ancestors(Lake(spark, tiny_dir), str(tmp_path), [pack_size])
    assert dict(audit.select("table_name", "materialized").collect()) == {
        "ndc_package": "source",
        "package_descriptions": "view",
        "parsed_packaging": "view",
        "pack_size": "table",
    }


def test_source_becomes_stale_after_six_full_days(spark):
    now = datetime(2024, 12, 31, 5, tzinfo=UTC)
    ages = {
        "old": timedelta(days=6),
        "recent": timedelta(days=6, seconds=-1),
        "ahead": timedelta(hours=-1),
    }
    runs = table(
        spark,
        source_runs,
        "source execution_date",
        *((source, now - age) for source, age in ages.items()),
    )
    assert collect_multiset(
        source_freshness(runs, [*ages, "never"], now).drop("last_run")
    ) == to_multiset(
        [
            ("old", 6, True),
            ("recent", 5, False),
            ("ahead", -1, False),
            ("never", None, True),
        ]
    )


def test_cli_processes_downloaded_file_end_to_end(spark, tmp_path):
    Path(tmp_path, "groups.csv").write_text("header\n1234-5678-90" + "," * 12 + "\n")
    path_args = ["--data", f"{tmp_path}/data", "--warehouse", f"{tmp_path}/warehouse"]
    main(["land", "qumi", f"{tmp_path}/groups.csv", *path_args])
    main(["run", "qumi_load", "--output", f"{tmp_path}/result", *path_args])
    assert spark.read.parquet(f"{tmp_path}/result").first().ndc11 == "01234567890"
    main(
        [
            "model",
            "interchangeable_packages",
            "--output",
            f"{tmp_path}/again",
            *path_args[2:],
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/again").first().ndc11 == "01234567890"
