"""Tests for the per-source metrics in the refresh report. All rows are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest

from pharmalake.directory.listings import LISTING_TABLES
from pharmalake.plans.lake import Lake
from pharmalake.plans.refresh import refresh
from pharmalake.sources.landed import (
    api_responses,
    ndc_package,
    ndc_product,
    rxnconso,
    rxnrel,
    rxnsat,
)
from tests.builders import table
from tests.comparison import to_multiset, collect_multiset

NOW = datetime(2024, 12, 31, 5, tzinfo=UTC)

RXNSAT_ROWS = [("A1", "NDC", "RXNORM", "00001000203")] * 2 + [(None, None, None, None)]
PACKAGE_ROWS = [("finished", "0001-0002-03")] * 2 + [
    ("finished", "0001-0002-04"),
    ("finished", None),
]
EMPTY_SOURCES = ("fda_excluded", "fda_unfinished", "rxclass", "rxnorm_historical")
EXPECTED_SOURCE_METRICS = to_multiset(
    [("fda_ndc", 4, 2), ("rxnorm", 3, 1), *((source, 0, 0) for source in EMPTY_SOURCES)]
)


def land(lake: Lake, model, columns: str = "", *rows: tuple) -> None:
    table(lake.spark, model, columns, *rows).write.parquet(lake.landed_path(model))


@pytest.fixture(autouse=True)
def landed_terminology(lake) -> None:
    land(
        lake,
        rxnconso,
        "rxcui rxaui sab tty str",
        ("1", "A1", "RXNORM", "SCD", "a drug"),
    )
    land(lake, rxnsat, "rxaui atn sab atv", *RXNSAT_ROWS)
    land(lake, rxnrel)
    land(lake, api_responses)


def test_row_counts_handle_duplicates_nulls_and_empty_sources_without_scanning_raw_tables(
    spark, lake
):
    land(
        lake,
        ndc_package,
        "listing ndcpackagecode",
        *PACKAGE_ROWS,
        (None, "0001-0002-05")
    )
    land(lake, ndc_product)
    for day_offset, expect_reload in ((0, True), (1, False)):
        report = refresh(
            Lake(spark, lake.data_dir, lake.warehouse.root),
            NOW + timedelta(days=day_offset),
        )
        assert (
            collect_multiset(report.select("source", "stored_rows", "mart_rows"))
            == EXPECTED_SOURCE_METRICS
        )
        assert {(row.reloaded, row.last_run is None) for row in report.collect()} == {
            (expect_reload, expect_reload)
        }
        assert not any("/raw/" in path for path in report.inputFiles())


def test_listings_that_were_never_loaded_are_reported_as_empty(spark, lake):
    packages = table(spark, ndc_package, "listing ndcpackagecode", *PACKAGE_ROWS)
    source_dfs = {ndc_package: packages, ndc_product: table(spark, ndc_product, "")}
    lake.load(
        {LISTING_TABLES["finished", model]: df for model, df in source_dfs.items()}
    )
    assert (
        collect_multiset(
            refresh(lake, NOW).select("source", "stored_rows", "mart_rows")
        )
        == EXPECTED_SOURCE_METRICS
    )
