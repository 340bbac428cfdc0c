"""Unit tests for edge cases in individual models, using small synthetic inputs."""

import json
from datetime import date

import pytest

from pharmalake.classification.daily_doses import INDEX_URL, atc_index, daily_doses
from pharmalake.classification.value_sets import (
    latest_measure_versions,
    value_set_codes,
)
from pharmalake.directory.descriptions import ndc_descriptions
from pharmalake.directory.packages import directory_classes
from pharmalake.directory.packaging import pack_size, packaging_kit_parts
from pharmalake.plans.lake import Lake
from pharmalake.products.substances import product_excipients
from pharmalake.safety.recalls import recall_ndcs
from pharmalake.safety.shortages import SHORTAGE_SITE, shortage_ndcs, shortages
from pharmalake.sources import landed
from pharmalake.sources.constants import constant_rows
from pharmalake.terminology.concepts import concept_ids, concepts
from pharmalake.terminology.history import latest_historical_ndcs
from tests.builders import table
from tests.comparison import to_multiset, collect_multiset


@pytest.fixture
def given(spark):
    """Return a function that populates one landed table in a lake whose landed tables all start empty."""
    lake = Lake(spark)
    for model in landed.LANDED_TABLES:
        lake.use(model, table(spark, model, ""))
    return lambda model, columns, *rows: lake.use(
        model, table(spark, model, columns, *rows)
    )


def make_history_response(rxcui: str, *periods: tuple) -> tuple:
    ndc_times = [{"ndc": [ndc], "endDate": end_date} for ndc, end_date in periods]
    response = {"historicalNdcConcept": {"historicalNdcTime": [{"ndcTime": ndc_times}]}}
    return f"/rxcui/{rxcui}/history", "ndc_history", json.dumps(response)


def test_concept_ids_filters_by_type_and_status(given):
    atoms = [
        ("1", "RXNORM", "IN", "N"),
        ("1", "RXNORM", "IN", "O"),
        ("2", "RXNORM", "IN", None),
        ("3", "X", "IN", "N"),
    ]
    concepts_df = given(landed.rxnconso, "rxcui sab tty suppress", *atoms).get(concepts)
    assert collect_multiset(concept_ids(concepts_df, ["IN"])) == to_multiset(["1", "2"])
    assert collect_multiset(
        concept_ids(concepts_df, ["IN"], active_only=True)
    ) == to_multiset(["1"])


def test_ndc_with_tied_or_null_end_date_has_no_latest_product(given):
    first_response = make_history_response(
        "1", ("moved", "201001"), ("tied", "202001"), ("open", None)
    )
    second_response = make_history_response(
        "2", ("moved", "202001"), ("tied", "202001"), ("open", "202001")
    )
    latest = given(
        landed.api_responses,
        "url source response",
        first_response,
        second_response,
        second_response,
    ).get(latest_historical_ndcs)
    assert collect_multiset(latest.select("ndc", "rxcui")) == to_multiset(
        [("moved", "2")]
    )


def test_ndc_descriptions_follow_source_precedence(given):
    ndc = "00001000203"
    given(
        landed.api_responses,
        "url source response",
        make_history_response("1", (ndc, "202001"), ("old", "202001")),
    )
    given(
        landed.rxnconso,
        "rxcui rxaui sab tty str",
        ("9", "A9", "RXNORM", "SCD", "current"),
    )
    given(
        landed.rxnsat, "rxaui atn sab atv suppress", ("A9", "NDC", "RXNORM", ndc, "N")
    )
    products = [
        (listing, "p", "Drug", "TABLET", "Brand")
        for listing in ("unfinished", "excluded")
    ]
    given(
        landed.ndc_product,
        "listing productid nonproprietaryname dosageformname proprietaryname",
        *products,
    )
    packages = [
        ("unfinished", "p", "0001-0002-03"),
        ("excluded", "p", "00001-002-03"),
        ("finished", "?", "1" * 11),
    ]
    lake = given(landed.ndc_package, "listing productid ndcpackagecode", *packages)
    assert collect_multiset(lake.get(ndc_descriptions)) == to_multiset(
        [
            (ndc, "9", "current", "Drug   tablet [Brand]", True, False),
            ("old", "1", None, None, False, False),
            ("1" * 11, None, None, "", None, None),
        ]
    )


def test_parses_pack_sizes_and_kit_parts(given):
    kit_description = "1 KIT in 1 BOX * 2 mL in 1 VIAL / 1 g in 1 CAP *"
    expected_sizes = {
        "10 VIAL in 1 CARTON (0002-1234-01) / 5 mL in 1 VIAL": ("CARTON", 50.0, "mL"),
        "0 VIAL in 1 CASE | .5 g in 2 VIAL": ("CASE", 1.0, "g"),
        "some VIAL in 1 BAG / loose": ("BAG", None, None),
        kit_description: (kit_description.removeprefix("1 KIT in 1 "), 1.0, "KIT"),
    }
    lake = given(
        landed.ndc_package,
        "ndcpackagecode packagedescription",
        *(("0002-1234-01", text) for text in expected_sizes),
    )
    assert {
        row.packagedescription: row[2:] for row in lake.get(pack_size).collect()
    } == expected_sizes
    parts = lake.get(packaging_kit_parts).select(
        "part_line", "subpart_line", "subpart_text"
    )
    assert collect_multiset(parts) == to_multiset(
        [
            (1, None, None),
            (2, 1, "2 mL in 1 VIAL"),
            (2, 2, "1 g in 1 CAP"),
            (3, None, None),
        ]
    )


def test_class_name_is_split_on_embedded_comma(given):
    lake = given(
        landed.ndc_product,
        "listing pharm_classes",
        ("finished", "Agents, Topical [EPC],Zinc []"),
    )
    assert collect_multiset(
        lake.get(directory_classes).drop("listing", "productid")
    ) == to_multiset([(1, "Zinc", None), (2, "Agent", None), (3, "Topical", "EPC")])


def test_recall_ndc_extraction_requires_word_boundaries(given):
    text = "NDC 0001-0002-03, x0001-0002-04, é0001-0002-05, 0001-0002-06_, 000010002070, 1-2-3\n(00001000208)"
    result = given(landed.recall_reports, "product_description", (text,)).get(
        recall_ndcs
    )
    assert collect_multiset(result.select("ndc11")) == to_multiset(
        [("00001000203",), ("00001000208",)]
    )


def test_atc_index_is_traversed_from_roots_to_dose_tables(given):
    def make_index_page(entries: str) -> str:
        return f"<p>menu</p><div id='content'><p>search</p><p>{entries}</p><p>A09 footer</p></div>"

    dose_html = "<table><tr><th>U<th>ATC Code<th>DDD<tr><td>g<td>&nbsp;A01AA01<td>1<tr><td>mg<td><td>2<tr><td>g<td>A01<td>3"
    pages = {
        "A": make_index_page(
            "A01 FIRST &nbsp;GROUP 2,5 g<br>A02 <b>NAME</b><br>A03 1 g<br>A04B SKIPS 1.2.3<br>B01 ALIEN"
        ),
        "A01": make_index_page("A01AA DEEP<br>A01 ITSELF"),
        "A04B": make_index_page("A04BC BELOW"),
        "A05": make_index_page("A05AA UNREACHED"),
        "A01AA": dose_html,
        "A05AA": dose_html.replace("A01", "A05"),
    }
    lake = given(
        landed.scraped_pages,
        "url html",
        *((INDEX_URL + code, html) for code, html in pages.items()),
    )
    expected_names = {
        "A01": "FIRST GROUP",
        "A02": "N/A",
        "A03": "",
        "A04B": "SKIPS 1.2.3",
        "A01AA": "DEEP",
        "A04BC": "BELOW",
    }
    assert collect_multiset(
        lake.get(atc_index).select("atc_code", "atc_name")
    ) == to_multiset(expected_names.items())
    result = lake.get(daily_doses).select("atc_code", "ddd", "uom", "note")
    assert collect_multiset(result) == to_multiset(
        [("A01AA01", "1", "g", None), ("A01AA01", "2", "mg", None)]
    )


def test_value_set_expansion_handles_cycles(given):
    def make_value_set_response(oid: str, *child_oids: str) -> tuple:
        includes = [
            {"concept": [{"code": oid}]},
            {"valueSet": [f"sets/{child_oid}" for child_oid in child_oids]},
        ]
        return "value_set", json.dumps(
            {"id": oid, "name": "N", "compose": {"include": includes}}
        )

    responses = [
        make_value_set_response("1", "3", "2"),
        make_value_set_response("2", "4", "1"),
        make_value_set_response("3", "4", "9"),
        make_value_set_response("4", "4", "2"),
    ]
    search_response = ("value_set_search", '<r><DescribedValueSet ID="1"/></r>')
    lake = given(
        landed.api_responses,
        "source response",
        search_response,
        *responses,
        make_value_set_response("unreached", "1"),
    )
    assert collect_multiset(
        lake.get(value_set_codes).select("code", "parent_oid", "depth")
    ) == to_multiset([("1", None, 0), ("2", "1", 1), ("3", "1", 1), ("4", "2", 2)])


def test_measure_versions_compare_lexicographically(given):
    tags = "<tags><value>CMS9</value><value>CMS-12</value><value>cms1</value><value/></tags>"
    latest = given(landed.api_responses, "source response", ("measure_tags", tags)).get(
        latest_measure_versions
    )
    assert collect_multiset(latest) == to_multiset(
        [("CMS", "9", "CMSv9"), ("cms", "1", "cmsv1")]
    )


def test_shortage_with_two_names_does_not_duplicate_ndcs(given):
    list_html = "<table id='1_dsGridView'><a href='d?id=7'>A</a><a href='d?id=7'>B</a></table><a href='d?id=8'>menu</a>"
    detail_html = """<div id='1_lblProducts'><li>Drug (a, b, c), Maker, 5 mg, vial, 00001-0002-03</li><li>A remark</li></div>
        <div id='1_lblUpdated'><p>Updated February 30, 2024. Created March 5, 2024.</p></div>"""
    pages = [
        ("list", "shortage_list", list_html),
        (f"{SHORTAGE_SITE}d?id=7", "shortage_detail", detail_html),
    ]
    lake = given(landed.scraped_pages, "url site html", *pages)
    shortage_dates = lake.get(shortages).select("name", "created_date", "updated_date")
    assert collect_multiset(shortage_dates) == to_multiset(
        (name, date(2024, 3, 5), None) for name in "AB"
    )
    assert collect_multiset(lake.get(shortage_ndcs)) == to_multiset(
        [(7, "Drug (a", " b c)", " Maker, 5 mg, vial", "00001000203", "affected")]
    )


def test_excipients_with_null_duplicate_and_ambiguous_identifiers(spark):
    substances = [
        ("U1", "2", "water"),
        ("U1", "2", "water"),
        ("U1", "2", "aqua"),
        (None, "1", None),
        ("1", None, "a"),
    ]
    substances += [("NOCODE", "1", "b"), ("NOCODE", "U2", "c"), ("NOCODE", None, "d")]
    excipients = constant_rows(
        spark,
        [
            (*substance, "000010002", "1-2", None, "drug", True, False)
            for substance in substances
        ],
        """substance_unii string, substance_rxcui string, substance_name string, ndc9 string, ndc string,
        product_rxcui string, product_name string, active boolean, prescribable boolean""",
    )
    entries = [
        ("U1", "WATER", "1", "listed"),
        ("U1", "WATER", "1", None),
        ("U1", "ICE", None, "other"),
    ]
    entries += [
        ("U2", None, "1", None),
        (None, "LOST", "1", "listed"),
        ("NOCODE", "NONE", "3", None),
    ]
    registry = constant_rows(
        spark,
        [(*entry, None) for entry in entries] * 2,
        "unii string, display_name string, rxcui string, rn string, pubchem string",
    )
    preservatives = constant_rows(
        spark, [("listed",), ("listed",), (None,)], "cas_rn string"
    )
    result = product_excipients(excipients, registry, preservatives)
    water_matches = [("U1", "WATER", 1), ("U1", "ICE", None)]
    no_match = (None, None, None)
    assert collect_multiset(
        result.select(
            "substance_name", "fda_unii_code", "fda_unii_display_name", "preservative"
        )
    ) == to_multiset(
        [
            *(("aqua | water", *entry) for entry in water_matches),
            *(
                ("b", *entry)
                for entry in (*water_matches, ("U2", None, None), no_match)
            ),
            *((name, *no_match) for name in (None, "a", "c", "d")),
        ]
    )
