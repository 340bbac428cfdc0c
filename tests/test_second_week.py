"""Test the warehouse across multiple source releases. All input files are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from pharmalake.cli import main
from pharmalake.directory.groupings import GROUPINGS
from pharmalake.plans import build
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import mart
from pharmalake.plans.queries import package_profiles
from pharmalake.plans.views import run_sql, register_views
from pharmalake.pricing.queries import pricing_marts_delivery
from pharmalake.quality.statements import render_statement
from pharmalake.sources.landed import nadac, rxnconso, rxnrel, rxnsat
from pharmalake.sources.releases import load_release
from pharmalake.sources.text_files import land_files
from pharmalake.terminology.concepts import concepts
from tests.builders import table, write_files
from tests.comparison import to_multiset, connect, collect_multiset

NOW = datetime(2024, 12, 31, 5, tzinfo=UTC)


def write_rxnorm_tables(lake: Lake, concept_name: str) -> None:
    for model in (rxnconso, rxnrel, rxnsat):
        df = table(
            lake.spark, model, "rxcui sab tty str", ("1", "RXNORM", "IN", concept_name)
        )
        df.write.parquet(lake.landed_path(model), mode="overwrite")


@pytest.fixture
def outages(monkeypatch) -> list[Exception]:
    """Register a family with one small mart that raises the errors added to the returned list, one per attempt."""
    pending_errors = []

    @mart(concepts)
    def concept_names(df):
        if pending_errors:
            raise pending_errors.pop()
        return df.select("name")

    monkeypatch.setitem(build.MART_FAMILIES, "names", (concept_names,))
    return pending_errors


def test_builds_and_jobs_read_only_latest_loaded_release(
    spark, lake, tmp_path, outages
):
    path_args = ["--data", lake.data_dir, "--warehouse", lake.warehouse.root]
    for name in ("first", "second"):
        files = {
            "RXNCONSO.RRF": f"1|ENG||||||A1||||RXNORM|IN|1|{name}||N||\n",
            "RXNREL.RRF": "",
            "RXNSAT.RRF": "",
        }
        main(
            [
                "load",
                "terminology",
                write_files(tmp_path / "release", files),
                *path_args,
            ]
        )
    write_rxnorm_tables(lake, "older")
    main(["build", "--families", "names", *path_args])
    main(["run", "concept_catalog", "--output", f"{tmp_path}/catalog", *path_args])
    main(
        [
            "sql",
            "SELECT name FROM concept_names",
            "--output",
            f"{tmp_path}/names",
            *path_args,
        ]
    )
    for output_name in ("catalog", "names"):
        assert [
            row.name
            for row in spark.read.parquet(f"{tmp_path}/{output_name}").collect()
        ] == ["second"]


def test_failed_build_resumes_automatically_and_next_build_starts_fresh(
    spark, lake, outages
):
    def run_build(now: datetime) -> list[str]:
        build.build(Lake(spark, lake.data_dir, lake.warehouse.root), ["names"], now)
        return lake.warehouse.paths(concepts.table)

    write_rxnorm_tables(lake, "first")
    outages.append(RuntimeError("stopped"))
    with pytest.raises(RuntimeError, match="stopped"):
        run_build(NOW)
    completed_paths = lake.warehouse.paths(concepts.table)
    assert run_build(NOW) == completed_paths
    write_rxnorm_tables(lake, "second")
    assert run_build(NOW + timedelta(weeks=1)) != completed_paths
    assert (
        run_sql(lake.warehouse, "SELECT name FROM concept_names").first().name
        == "second"
    )


def test_text_release_replaces_table_and_reports_changes(lake, tmp_path):
    def load(name: str, *codes: str) -> tuple:
        text = "".join(
            ["header\n", *(code + "," * 12 + "\n" for code in codes), "damaged\n"]
        )
        return load_release(
            lake.warehouse,
            GROUPINGS,
            write_files(tmp_path / name, {f"{name}.csv": text}),
        ).first()

    assert load("one", "a", "bb", "bb") == ("qumi", 3, 5, 1, 2, 0)
    assert load("two", "bb", "c", "d") == ("qumi", 3, 4, 1, 2, 1)
    land_files(lake, f"{tmp_path}/one", "another_dataset")
    assert not lake.is_outdated(GROUPINGS.table)


def test_views_reflect_reloads_and_are_not_materialized(spark, lake):
    for price in map(Decimal, "12"):
        lake.load({nadac: table(spark, nadac, "nadac_per_unit", (price,), (price,))})
        assert run_sql(
            lake.warehouse, "SELECT nadac_per_unit FROM Distinct_Prices"
        ).collect() == [(price,)]
    view_names = register_views(lake.warehouse)
    assert {"nadac", "distinct_prices", "price_history"} <= set(
        view_names
    ) and "gtins" not in view_names
    assert lake.warehouse.names("staging") == []


def test_package_profiles_join_marts_by_table_name(spark, rough_dir, rough_database):
    def collect_values_by_key(
        table: str, key_column: str, column: str, where: str = "true"
    ) -> defaultdict[str, set]:
        values_by_key = defaultdict(set)
        for key, value in (
            rough_database.sql(render_statement(table))
            .filter(where)
            .select(key_column, column)
            .fetchall()
        ):
            values_by_key[key] |= {value} - {None}
        return values_by_key

    classes = collect_values_by_key("product_atc_classes", "rxcui", "atc_4_code")
    barcodes = collect_values_by_key("gtins", "ndc11", "gtin14")
    sizes = collect_values_by_key("pack_size", "ndc11", "total_product")
    recalls = collect_values_by_key("recall_ndcs", "ndc11", "recall_number")
    prices = collect_values_by_key(
        "price_history", "ndc", "nadac_per_unit", "is_last_price"
    )
    shortages = collect_values_by_key("shortage_ndcs", "ndc_11", "ndc_type")
    expected = [
        (
            ndc,
            rxcui,
            rxnorm_description,
            fda_description,
            sorted(classes[rxcui or ""]),
            min(barcodes[ndc], default=None),
        )
        + (
            max(sizes[ndc], default=None),
            len(recalls[ndc]),
            *(prices[ndc] or [None]),
            "affected" in shortages[ndc],
        )
        for ndc, rxcui, rxnorm_description, fda_description, *_ in rough_database.sql(
            render_statement("ndc_descriptions")
        ).fetchall()
    ]
    assert collect_multiset(package_profiles(spark, rough_dir)) == to_multiset(expected)
