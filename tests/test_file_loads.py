"""Tests for loading downloaded files. All files, including the malformed ones, are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from pharmalake.directory.listings import (
    LISTING_REJECTS,
    LISTING_TABLES,
    DUPLICATE_ID_TABLES,
    load_listings,
)
from pharmalake.directory.packages import directory_packages
from pharmalake.households.persons import (
    load_persons,
    meps_persons,
    population_by_region,
    region_states,
)
from pharmalake.payers import release as plan_release
from pharmalake.payers.benefits import plan_networks
from pharmalake.plans.lake import Lake
from pharmalake.pricing.acquisition import (
    distinct_prices,
    incomplete_prices,
    load_prices,
)
from pharmalake.providers.cost_reports import (
    COST_REPORT_TABLES,
    cost_reports,
    repeated_report_numbers,
)
from pharmalake.providers.covered_entities import ADDRESSES, ENTITY_ID, load_workbook
from pharmalake.safety.recalls import load_reports, reports_with_codes
from pharmalake.safety.shortages import load_shortages, shortages
from pharmalake.sources.fixed_width import parse_field_widths, parse_sas_input_fields
from pharmalake.sources.landed import (
    landed_lines,
    nadac,
    ndc_product,
    recall_reports,
    rxnconso,
    scraped_pages,
)
from pharmalake.storage.warehouse import Warehouse
from pharmalake.terminology import release as terminology_release
from tests.builders import lines, table, write_files, make_zip
from tests.comparison import to_multiset, collect_multiset


def reopen_lake(lake: Lake) -> Lake:
    return Lake(lake.spark, lake.data_dir, lake.warehouse.root)


def test_loads_terminology_release(lake, tmp_path):
    atom_template = "007|ENG||||||A1||||RXNORM|IN|007|{}||N||\n"
    release = {
        "RXNCONSO.RRF": atom_template.format(' "é\\ ') * 2
        + atom_template.format("")
        + "cut|short\n",
        "RXNREL.RRF": "",
        "RXNSAT.RRF": "007||||||||NDC|RXNORM|1|||\n",
        "RXNSTY.RRF": "007|T1||Substance|||\n",
    }
    for _ in range(2):
        report = terminology_release.load_release(
            lake, write_files(tmp_path / "release", release)
        )
    assert collect_multiset(report) == to_multiset(
        [("rxnconso", "RXNORM", "IN", 3, 31, 70), ("rxnsat", "RXNORM", "NDC", 1, 9, 13)]
    )
    reopened_lake = reopen_lake(lake)
    assert collect_multiset(
        reopened_lake.get(rxnconso).select("rxcui", "str")
    ) == to_multiset([("007", ' "é\\ ')] * 2 + [("007", None)])
    assert reopened_lake.get(terminology_release.rxnsty).first().sty == "Substance"
    problems = reopened_lake.get(terminology_release.release_problems).select("problem")
    assert collect_multiset(problems) == to_multiset(
        [("no str",), ("wrong number of fields",)]
    )


@pytest.mark.parametrize(
    ("odd_line", "problem", "stored_rows"),
    [
        ("", "wrong number of fields", 2),
        ("|" * 14, "wrong number of fields", 2),
        ("|" * 13, "no atn", 4),
    ],
)
def test_only_release_files_with_invalid_rows_are_read_twice(
    lake, tmp_path, monkeypatch, odd_line, problem, stored_rows
):
    files_read = []
    original_replace = Warehouse.replace

    def spy_replace(warehouse, name, df, run_id=None):
        files_read.extend(Path(path).name for path in df.inputFiles())
        return original_replace(warehouse, name, df, run_id)

    def load_and_get_problems(rxnsat_content: str):
        files_read.clear()
        terminology_release.load_release(
            lake,
            write_files(tmp_path / "release", release | {"RXNSAT.RRF": rxnsat_content}),
        )
        return collect_multiset(
            reopen_lake(lake).get(terminology_release.release_problems)
        )

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    valid_lines = "007||||||||NDC|RXNORM|1|||\n" * 2
    release = {
        "RXNCONSO.RRF": "7|ENG||||||A1||||RXNORM|IN|7|a||N||\n",
        "RXNREL.RRF": "||||||||||RXNORM||||||\n",
    }

    problems = load_and_get_problems(valid_lines + f"{odd_line}\n" * 2)
    assert problems == to_multiset(
        [(f"file:{tmp_path}/release/RXNSAT.RRF", odd_line, problem)] * 2
    )
    assert lake.warehouse.read("raw/rxnsat").count() == stored_rows
    assert sorted(files_read) == [*release, "RXNSAT.RRF", "RXNSAT.RRF"]

    assert load_and_get_problems(valid_lines) == to_multiset([])
    assert sorted(files_read) == [*release, "RXNSAT.RRF"]


def test_loads_unfinished_listing_with_fewer_columns(lake, tmp_path):
    product_line = 'p1\t0001-0002\tBULK\t"Café – ""™""\t x"' + "\t" * 10 + "\r\n"
    malformed_lines = "p2\tcut short\r\n" + "p3" + "\t" * 14
    files = {
        "unfinished_product.txt": (
            "H\t" * 13 + "H\r\n" + product_line * 2 + malformed_lines
        ).encode("windows-1252"),
        "unfinished_package.txt": "H\t" * 5
        + "H\r\n"
        + "p1\t0001-0002\t0001-0002-03\t 1 kg \t\t\r\n",
    }
    load_listings(lake, write_files(tmp_path / "directory", files), ["unfinished"])
    packages = lake.get(directory_packages).select(
        "ndc11", "nonproprietaryname", "routename", "packagedescription"
    )
    assert collect_multiset(packages) == to_multiset(
        [("00001000203", 'Café – "™"\t x', None, " 1 kg ")] * 2
    )
    assert collect_multiset(lake.get(DUPLICATE_ID_TABLES["unfinished"])) == to_multiset(
        [("unfinished.productid", "unique", "p1", 2)]
    )
    assert collect_multiset(
        lake.get(LISTING_REJECTS["unfinished", ndc_product]).select("line_no")
    ) == to_multiset([(4,), (5,)])
    assert not lake.is_stored(LISTING_TABLES["finished", ndc_product])
    csv_paths = Path(lake.warehouse.root).glob("csv/ndc_product_unfinished/*/*.csv")
    assert any("Café – " in path.read_text("utf-8") for path in csv_paths)


def test_price_load_overwrites_table_unless_input_is_malformed(lake, tmp_path):
    row = '"A, ""B""",00001000203,0.12345,01/03/2024,EA,,,,,,,01/10/2024\n'
    load_prices(
        lake,
        write_files(
            tmp_path / "first", {"prices.csv": "header\n" + row.replace("EA", "ML")}
        ),
    )
    load_prices(
        lake,
        write_files(
            tmp_path / "second", {"prices.csv": "header\n" + row * 2 + "C" + "," * 11}
        ),
    )
    prices = lake.get(distinct_prices).select(
        "ndc_description", "nadac_per_unit", "pricing_unit", "as_of_date"
    )
    assert collect_multiset(prices) == to_multiset(
        [
            ('A, "B"', Decimal("0.12345"), "EA", date(2024, 1, 10)),
            ("C", None, None, None),
        ]
    )
    assert lake.get(incomplete_prices).first().missing == ["ndc", "effective_date"]

    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_prices(
            lake,
            write_files(
                tmp_path / "third",
                {"prices.csv": "header\n" + row.replace("0.12345", "call")},
            ),
        )
    assert reopen_lake(lake).get(nadac).count() == 3


def test_recall_load_preserves_nested_openfda_object(lake, tmp_path):
    openfda = {"package_ndc": ["b", "a"], "application_number": [], "unii": ["X"]}
    reports = [
        {"recall_number": "D-1", "city": "", "code_info": "a\nb", "openfda": openfda},
        {"status": None},
    ]
    load_reports(
        lake,
        write_files(
            tmp_path / "recalls",
            {"all.json": json.dumps({"results": reports}, indent=2)},
        ),
    )
    result = lake.get(reports_with_codes).select(
        "city", "code_info", "package_ndc", "application_number"
    )
    assert collect_multiset(result) == to_multiset(
        [("", "a\nb", ["b", "a"], []), (None, None, None, None)]
    )
    assert (
        json.loads(lake.get(recall_reports).dropna(subset="openfda").first().openfda)
        == openfda
    )


def test_drug_plan_release_matches_published_file_names(lake, tmp_path):
    plans = ("header\r\nH1|001|000|Médico’s" + "|" * 10 + "\r\n").encode("windows-1252")
    release = {
        "plan information  Q1.zip": make_zip({"plan information  Q1.txt": plans}),
        "pricing 1.zip": make_zip(
            {"Pricing file part 1.txt": "header\nH1|001||é|30|1\n|001||n|30|1\n\n"}
        ),
        "pricing 2.zip": make_zip(
            {"Pricing file part 2.txt": "header\n", "readme.txt": "no data"}
        ),
        "methodology.pdf": b"%PDF",
    }
    report = plan_release.load_release(
        lake, write_files(tmp_path / "plans", {"Q1.zip": make_zip(release)})
    )
    assert collect_multiset(report) == to_multiset(
        [("plan_information", 1, 1, 0, 10, 16), ("plan_pricing", 2, 1, 2, 1, 9)]
    )
    assert lake.get(plan_release.PLANS.table).first().contract_name == "Médico’s"
    assert collect_multiset(
        lake.get(plan_release.plan_rejects).select("line_no")
    ) == to_multiset([(3,), (4,)])

    renamed_files = {
        "Q2.zip": make_zip({"plan details.txt": plans, "pricing file.txt": "header\n"})
    }
    plan_release.load_release(lake, write_files(tmp_path / "next", renamed_files))
    reopened_lake = reopen_lake(lake)
    assert (
        reopened_lake.get(plan_release.unknown_plan_files)
        .first()
        .file_name.endswith("plan details.txt")
    )
    assert (
        reopened_lake.get(plan_release.PLANS.table).count(),
        reopened_lake.get(plan_release.PLAN_PRICES.table).count(),
    ) == (1, 0)


def test_mean_fee_handles_very_large_and_small_values(spark, lake):
    fees = [("large", "1"), ("large", "1" + "0" * 19), ("small", "0.0000000004")]
    records = [
        f"{contract_id}|001" + "|" * 13 + fee + "|" * 5 for contract_id, fee in fees
    ]
    lake.use(
        landed_lines, lines(spark, plan_release.NETWORKS.dataset, ["header", *records])
    )
    mean_fees = dict(
        lake.get(plan_networks).select("contract_id", "mean_generic_fee_30").collect()
    )
    assert mean_fees == {"large": 5e18, "small": 4e-10}


def test_loads_wide_fixed_width_person_file(spark, lake):
    fields = parse_sas_input_fields(
        "\n".join(f"@{1 + 5 * n} FIELD{n} 5.0" for n in range(1500))
    )
    line = "".join(f"{n:5}" for n in range(1500))
    load_persons(lake, lines(spark, "persons", [line, f"é{line[1:-5]}"]), fields)
    complete_row, truncated_row = sorted(lake.get(meps_persons).collect())
    assert complete_row[2:] == tuple(map(str, range(1500)))
    assert (truncated_row.field0, truncated_row.field1498, truncated_row.field1499) == (
        "é   0",
        "1498",
        None,
    )


def test_persons_are_counted_by_region(spark, lake):
    persons = lines(spark, "persons", ["p1 1  1.5", "p2 1  2.0", "p3-1  4.0", ""])
    load_persons(lake, persons, parse_field_widths("dupersid:2 region18:2 perwt18f:5"))
    regions = lake.get(population_by_region).selectExpr(
        "region_name", "persons", "population", "size(states)"
    )
    assert collect_multiset(regions) == to_multiset(
        [("Northeast", 2, Decimal("3.5"), 9), (None, 1, Decimal("4"), 0)]
    )
    assert lake.get(region_states).select("state").distinct().count() == 51


def test_cost_reports_cast_types_and_report_duplicates(spark, lake):
    report = "7 ,1,000001,,1,01/02/2023" + "," * 12
    lake.use(
        landed_lines,
        lines(spark, "hcris_rpt", ["header", report, report, "8" + report[1:]]),
    )
    lake.store(*COST_REPORT_TABLES)
    assert lake.get(cost_reports).first().fy_bgn_dt == date(2023, 1, 2)
    assert collect_multiset(lake.get(repeated_report_numbers)) == to_multiset(
        [("7", 2)]
    )


def test_empty_sheet_does_not_overwrite_table(spark, lake):
    header_lines = ["", "", "", "340B ID,,,,,,,"]
    for rows in (["DSH1,,,,,,,"], [",only an unnamed cell,,,,,,"]):
        load_workbook(
            reopen_lake(lake).use(
                landed_lines, lines(spark, ADDRESSES.dataset, header_lines + rows)
            )
        )
    assert collect_multiset(
        reopen_lake(lake).get(ADDRESSES.table).select(ENTITY_ID)
    ) == to_multiset([("DSH1",)])


def test_scrape_without_links_does_not_overwrite_shortages(spark, lake):
    for html in (
        '<table id="1_dsGridView"><tr><td><a href="page?id=5">Drug</a>',
        "<p>Access denied",
    ):
        pages = table(
            spark, scraped_pages, "url site html", ("list", "shortage_list", html)
        )
        load_shortages(reopen_lake(lake).use(scraped_pages, pages))
    assert collect_multiset(
        reopen_lake(lake).get(shortages).select("name", "id", "shortage_reasons")
    ) == to_multiset([("Drug", 5, None)])
