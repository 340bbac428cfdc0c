"""Test models against hand-calculated results for a small, synthetic drug catalog.

Drug `d1` contains ingredient `a`, as precise ingredient `ap`, and has two dose forms. Drug `d2` contains the multiple
ingredient `ab`. Drug `d3` has no ingredient dose form, and `pack` contains `d1` and `d2`. Brand `bn` sells `d2` as `b2`.
"""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from pharmalake.classification.diseases import disease_crosswalk, product_diseases
from pharmalake.classification.memberships import class_memberships
from pharmalake.households.estimates import ingredient_estimates
from pharmalake.households.fills import MAIN_FIELDS, meps_medicines
from pharmalake.labels import versions
from pharmalake.operators.joins import union_all
from pharmalake.payers.coverage import plan_drug_coverage
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import landed_table
from pharmalake.pricing.markets import acquisition_price_index, generic_competition
from pharmalake.pricing.packs import pack_pricing
from pharmalake.products.marts import product_sheet
from pharmalake.products.substances import product_excipients
from pharmalake.quality.suites import MODEL_EXPECTATIONS, failed_model_tests
from pharmalake.safety.recalls import recall_excipients
from pharmalake.safety.shortages import shortage_alternatives, shortage_items
from pharmalake.sources import landed as given
from pharmalake.sources.constants import constant_rows
from pharmalake.terminology import products
from pharmalake.terminology.ingredients import brand_ingredients
from pharmalake.terminology.package_codes import clinical_product_ndcs, ndc_to_product
from tests.builders import lines, table
from tests.comparison import to_multiset, collect_multiset

CONCEPTS = """a IN Alpha; b IN Beta; ab MIN Alpha/Beta; ap PIN AlphaSalt; tab DF Tablet; cap DF Capsule; pill DFG Pill;
    a1 SCDC Alpha1; a2 SCDC Alpha2; b3 SCDC Beta3; f1 SCDF AlphaForm; f2 SCDF MixForm; d1 SCD One; d2 SCD Two;
    d3 SCD Three; pack GPCK Pack; bn BN Brand; idle BN Idle; b2 SBD Two[Brand]; bp BPCK BrandPack; d1 PSN one"""
RELATIONS = """d1 consists_of a1; d2 consists_of a2; d2 consists_of b3; d3 consists_of a1; a1 constitutes d1;
    a2 constitutes d2; b3 constitutes d2; a1 has_ingredient a; a2 has_ingredient a; b3 has_ingredient b;
    d2 has_ingredients ab; ab has_part a; ab has_part b; ap precise_ingredient_of a1; d1 isa f1; d2 isa f2;
    d1 has_dose_form tab; d1 has_dose_form cap; d2 has_dose_form tab; d2 has_dose_form tab; d3 has_dose_form tab;
    tab isa pill; cap isa pill; cap isa -; pack contains d1; pack contains d2; b2 tradename_of d2;
    b2 has_ingredient bn; bn ingredient_of b2; bn tradename_of a; bp contains b2; bp contains d1"""
GENERIC = "00001000101"
OTHER_GENERIC = "00002000101"
BRANDED = "00003000101"
JANUARY_DATES = {day: date(2024, 1, day) for day in (3, 10, 17)}
PRICE_COLUMNS = "ndc nadac_per_unit pricing_unit effective_date as_of_date"


def parse_rows(text: str) -> list[tuple]:
    """Parse semicolon-separated rows of whitespace-separated values, treating '-' as null."""
    return [
        tuple(None if value == "-" else value for value in row.split())
        for row in text.split(";")
    ]


def texts(spark, columns: str, text: str):
    return table(spark, landed_table("texts", "", columns), columns, *parse_rows(text))


def build_landed_lines(spark):
    approved_product_line = "~" * 5 + "N~000009~001" + "~" * 6
    files = {
        "unii": ["U1\tWater\t7-7" + "\t" * 22, "U2\tParaben\t9-9\t\t\ts2" + "\t" * 19],
        "preservative_list": ["9-9,paraben"],
        "ob_products": [approved_product_line],
        "ob_patent": ["N~000009~001~1~Mar 5, 2030" + "~" * 5],
        "ob_exclusivity": ["N~000009~001~X~Jun 1, 2031"],
        "plan_information": [f"H1|1|0|||F|||||{state}|||" for state in ("AL", "AK")]
        + ["H2|1|0|||none" + "|" * 8],
        "plan_formulary": [
            f"F|1||d2|{GENERIC}|1|Y|||||",
            f"F|2||d2|{GENERIC}|01|Y|||||",
            "F|1||?|9|x|N|||||",
        ],
        "plan_pricing": [f"H1|1|0|{GENERIC}|30|1.5", f"H1|1|0|{GENERIC}|90|n/a"],
        "plan_beneficiary_cost": ["H1|1|0|1|1|1|1|5" + "|" * 16],
    }
    return union_all(
        lines(spark, dataset, ["header", *records])
        for dataset, records in files.items()
    )


@pytest.fixture(scope="module")
def catalog(spark) -> Lake:
    atoms = [
        (rxcui, f"{rxcui}.{tty}", "RXNORM", tty, rxcui, name)
        for rxcui, tty, name in parse_rows(CONCEPTS)
    ]
    atoms += parse_rows(
        "d2 L MTHSPL DP 0001-0001 Label; s1 S1 MTHSPL SU U1 water; s2 S2 MTHSPL SU NOCODE paraben"
    )
    relations = [(*row, None, None, "RXNORM") for row in parse_rows(RELATIONS)]
    relations += [
        (None, "has_inactive_ingredient", None, "L", atom, "MTHSPL")
        for atom in ("S1", "S2")
    ]
    attributes = parse_rows(
        f"""d2 d2.SCD NDC {GENERIC}; d2 d2.SCD NDC {OTHER_GENERIC}; b2 b2.SBD NDC {BRANDED};
        a1 - RXN_STRENGTH 1MG; d1 - RXN_AVAILABLE_STRENGTH 1MG"""
    )
    prices = [(GENERIC, "1"), (OTHER_GENERIC, "2"), (BRANDED, "6")]
    packages = [
        ("finished", product, "0001-0001-01", "30 TABLET in 1 BOTTLE")
        for product in ("p1", "unlisted")
    ]
    retail_response = {
        "results": [
            {"ndc": GENERIC, "unit_price": "$1.50"},
            {"ndc": "9", "unit_price": "$2"},
        ]
    }
    tables = {
        given.rxnconso: ("rxcui rxaui sab tty code str", atoms),
        given.rxnrel: ("rxcui2 rela rxcui1 rxaui2 rxaui1 sab", relations),
        given.rxnsat: (
            "rxcui rxaui atn atv sab suppress",
            [(*row, "RXNORM", "N") for row in attributes],
        ),
        given.nadac: (
            PRICE_COLUMNS,
            [
                (ndc, Decimal(price), "EA", JANUARY_DATES[3], JANUARY_DATES[10])
                for ndc, price in prices
            ],
        ),
        given.ndc_package: (
            "listing productid ndcpackagecode packagedescription",
            [*packages, ("finished", "p3", "0003-0001-01", None)],
        ),
        given.ndc_product: (
            "listing productid labelername applicationnumber",
            parse_rows("finished p1 Maker ANDA000001; finished p3 Owner NDA000009"),
        ),
        given.recall_reports: (
            "recall_number product_description",
            [("R1", "NDC 0001-0001-99")],
        ),
        given.api_responses: (
            "source response",
            [("retail_prices", json.dumps(retail_response))],
        ),
    }
    lake = Lake(spark).use(given.landed_lines, build_landed_lines(spark))
    for model, (columns, rows) in tables.items():
        lake.use(model, table(spark, model, columns, *rows))
    return lake.keep(products.clinical_product_components, ndc_to_product)


@pytest.fixture
def check(catalog):
    def assert_model_rows(
        model, columns: str, expected: str | list[tuple], where: str = "true"
    ) -> None:
        expected_rows = parse_rows(expected) if isinstance(expected, str) else expected
        assert collect_multiset(
            catalog.get(model).filter(where).select(*columns.split())
        ) == to_multiset(expected_rows)

    return assert_model_rows


def test_brand_with_products_prefers_multiple_ingredient_concept(check):
    check(brand_ingredients, "rxcui ingredient_rxcui", "bn ab")


def test_brand_components(check):
    columns = "brand_product_rxcui component_rxcui clinical_component_rxcui brand_rxcui"
    check(
        products.brand_product_components,
        columns,
        "b2 b2 d2 bn; bp b2 d2 bn; bp d1 d1 -",
    )


def test_component_requires_ingredient_dose_form(check):
    check(
        products.clinical_product_components,
        "clinical_product_rxcui component_rxcui ingredient_rxcui dose_form_rxcui ingredient_dose_form_rxcui",
        "d1 d1 a tab f1; d1 d1 a cap f1; d2 d2 ab tab f2; pack d1 a tab f1; pack d1 a cap f1; pack d2 ab tab f2",
    )


def test_null_relation_target_yields_separate_dose_form_group(check):
    check(
        products.clinical_product_dose_forms,
        "clinical_product_rxcui dose_form_name dose_form_group_name",
        "d1 Tablet Pill; d1 Capsule Pill; d1 Capsule -; d2 Tablet Pill; d3 - -",
        where="clinical_product_tty = 'SCD'",
    )


def test_ingredient_and_dose_form_lists_align_by_position(check):
    expected = [
        ("d1", "Capsule | Tablet", "Alpha | Alpha"),
        ("d2", "Tablet", "Alpha/Beta"),
        ("d3", None, None),
        ("pack", "Capsule | Tablet | Tablet", "Alpha | Alpha | Alpha/Beta"),
    ]
    check(
        products.clinical_product_ingredients,
        "clinical_product_rxcui dose_form_name ingredient_name",
        expected,
    )


def test_strengths_join_on_component_and_ingredient(check):
    check(
        products.clinical_product_strengths,
        "clinical_product_rxcui dose_form_name ingredient_component_rxcui strength_rxcui strength_text"
        " precise_ingredient_rxcui",
        "d1 Tablet a a1 1MG ap; d1 Capsule a a1 1MG ap; d2 Tablet a a2 - -; d2 Tablet b b3 - -; d3 - - - - -",
        where="clinical_product_tty = 'SCD'",
    )


def test_clinical_products_include_generic_and_brand_ndcs(check):
    check(
        clinical_product_ndcs,
        "clinical_product_rxcui brand_product_rxcui ndc",
        f"d2 - {GENERIC}; d2 - {OTHER_GENERIC}; d2 b2 {BRANDED}; d3 - -",
        where="clinical_product_rxcui IN ('d2', 'd3')",
    )


def test_product_sheet_includes_every_product(check):
    check(
        product_sheet,
        "product_rxcui brand_vs_generic brand_name clinical_product_rxcui prescribable_name strength_name",
        """d1 generic - d1 one 1MG; d2 generic - d2 - -; d3 generic - d3 - -; pack generic - pack - -;
        b2 brand Brand d2 - -; bp brand - - - -""",
    )


def test_pack_is_not_classified_via_multiple_ingredient_of_one_component(
    spark, catalog, check
):
    columns = "rxcui tty class_id name rela rela_source class_name class_type"
    memberships = "a IN D1 - - - - -; ab MIN D2 - - - - -; ap PIN D2 - - - - -; b IN D3 - - - - -; b PIN D1 - - - - -"
    crosswalk_df = texts(
        spark, "mesh_code ui root_source name", "D1 x - -; D2 y - -; D3 old - -"
    )
    catalog.use(class_memberships, texts(spark, columns, memberships))
    catalog.use(
        disease_crosswalk, crosswalk_df.selectExpr("*", "ui = 'old' AS obsolete")
    )
    check(
        product_diseases,
        "clinical_product_rxcui via_ingredient_rxcui disease_id",
        "d1 a x; d1 ap y; d2 a x; d2 ab y; pack a x; pack ap y",
    )


def test_excipient_without_unii_is_matched_by_rxcui(check):
    expected = [("U1", "U1", "water", None), ("NOCODE", "U2", "paraben", 1)]
    check(
        product_excipients,
        "substance_unii fda_unii_code substance_name preservative",
        expected,
    )


def test_package_without_matching_product_adds_row_with_null_labeler(check):
    check(
        recall_excipients,
        "ndc11 active_ingredient_rxcui labeler recall_number inactive_ingredient_unii",
        f"""{GENERIC} ab Maker R1 U1; {GENERIC} ab Maker R1 NOCODE; {GENERIC} ab - R1 U1; {GENERIC} ab - R1 NOCODE;
        {OTHER_GENERIC} ab - - -; {BRANDED} ab Owner - -""",
    )


def test_shortage_alternative_is_cheapest_unaffected_package(spark, catalog, check):
    items = "?id=4 affected Two,Maker,00001-0001-01; ?id=4 available Two,Other,00002-0001-01"
    catalog.use(shortage_items, texts(spark, "detail_url ndc_type item", items))
    check(shortage_alternatives, "*", [(4, "d2", 1, 2, OTHER_GENERIC, 2)])


def test_pack_pricing_includes_ndcs_from_either_price_source(check):
    expected = [
        (GENERIC, "Two", 1, 30.0, 45.0),
        (OTHER_GENERIC, "Two", 2, None, None),
        (BRANDED, "Two[Brand]", 6, None, None),
        ("9", None, None, None, None),
    ]
    check(
        pack_pricing,
        "ndc product_name nadac_per_unit nadac_per_pack retail_per_pack",
        expected,
    )


def test_generic_competition_compares_generics_with_protected_brand(check):
    check(
        generic_competition,
        "*",
        [("d2", "Two", 1, 2, 2, 6.0, 1.5, 0.25, date(2031, 6, 1))],
    )


def test_plan_drug_coverage_is_deduplicated_across_counties(check):
    expected = [
        ("H1", "Two", 1, "30", 1.5, "initial coverage", "copay", 5),
        ("H1", "Two", 1, "90", None, None, None, None),
        ("H1", None, None, None, None, None, None, None),
    ]
    columns = "contract_id product_name tier days_supply unit_cost coverage_level cost_type_pref cost_amt_pref"
    check(plan_drug_coverage, columns, expected)


def test_standard_error_includes_sampling_units_without_ingredient(
    spark, catalog, check
):
    fills = parse_rows(
        f"""p1 1 {GENERIC} 5 2 S 1; p1 1 {GENERIC} 5 2 S 1; p1 2 {BRANDED} -1 3 S 1; p2 3 {GENERIC} 4 1 S 2;
        p3 4 unknown 7 1 S 3; p4 5 unknown 9 1 alone 1; p5 6 {GENERIC} 9 0 S 4"""
    )
    fills_model = landed_table("fills", "", " ".join(["dupersid", *MAIN_FIELDS]))
    catalog.use(
        meps_medicines,
        table(
            spark,
            fills_model,
            "dupersid rxrecidx rxndc rxxp18x perwt18f varstr varpsu",
            *fills,
        ),
    )
    standard_error = math.sqrt(
        3 / 2 * sum((total - 14 / 3) ** 2 for total in (10, 4, 0))
    )
    expected = [
        (ingredient, 3, 6.0, 4.0, 14.0, standard_error) for ingredient in "ab"
    ] + [(None, 2, 2.0, 2.0, 16.0, 7.0)]
    check(ingredient_estimates, "*", expected)


def test_price_index_reflects_only_price_changes_within_same_ndc(spark):
    quotes = "a 1 EA 3; a 1 EA 3; b 2 EA 3; a 4 EA 10; a 3 EA 10; new 9 EA 10; a 0 EA 17; b 8 EA 17; new 1 ML 17"
    rows = [
        (ndc, Decimal(price), unit, JANUARY_DATES[3], JANUARY_DATES[int(day)])
        for ndc, price, unit, day in parse_rows(quotes)
    ]
    actual_df = acquisition_price_index(table(spark, given.nadac, PRICE_COLUMNS, *rows))
    expected = [(3, 2, 0, 1.0, 100.0), (10, 2, 1, 4.0, 400.0), (17, 2, 1, 4.0, 1600.0)]
    assert collect_multiset(actual_df) == to_multiset(
        (None, JANUARY_DATES[day], *metrics) for day, *metrics in expected
    )


def test_consecutive_label_versions_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(versions, "VERSIONS_PER_BLOCK", 4)
    version_numbers = ["", "x", "1", "2", "2", "3", "9", "10", "40"]
    organizations = [("Functioner", "77"), ("Functioner", ""), ("Labeler", "5")]
    rows = [
        (f"z{i}", "set", version, ["0001-0001-01", "odd"], [], "same")
        for i, version in enumerate(version_numbers)
    ]
    rows += [
        ("z9", "set", "41", [BRANDED] * 2, organizations, "Same"),
        *((name, "", "1", [], [], "") for name in "ab"),
    ]
    schema = """zip_file string, set_id string, version_number string, ndcs array<string>,
        organizations array<struct<org_type: string, dun: string>>, interaction_text string"""
    changes_df = versions.label_version_changes(
        constant_rows(spark, rows[::-1], schema)
    ).drop("set_id", "version_number")
    unchanged_rows = [
        (f"z{i}", f"z{i - 1}", [], [], [], [], False) for i in range(1, 9)
    ]
    assert collect_multiset(changes_df) == to_multiset(
        [*unchanged_rows, ("z9", "z8", [BRANDED], [GENERIC], ["77"], [], True)]
    )


def test_every_model_test_detects_injected_violation(spark):
    tables, expected_failures = [], set()
    for model, expectations in MODEL_EXPECTATIONS.items():
        columns = " ".join(
            column
            for tested_columns in expectations.values()
            for column in tested_columns
        )
        tables.append(
            texts(
                spark,
                columns,
                ";".join(f"{value} " * len(columns.split()) for value in "-xx"),
            )
        )
        tests_by_kind = {
            "keys": ("not_null", "unique"),
            "accepted": ("accepted_values",),
        }
        for kind, tested_columns in expectations.items():
            expected_failures |= {
                (f"{model.name}.{column}", test)
                for column in tested_columns
                for test in tests_by_kind.get(kind, [kind])
            }
    assert collect_multiset(
        failed_model_tests(*tables).select("subject", "test")
    ) == to_multiset(expected_failures)
