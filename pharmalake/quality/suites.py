"""Data quality test suites. Each suite is a single job that runs all its tests, even if some fail."""

from pyspark.sql import DataFrame

from pharmalake.classification.atc import product_atc_classes
from pharmalake.directory.descriptions import ndc_descriptions
from pharmalake.directory.listings import LISTINGS, in_listing
from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.ndc import ndc11
from pharmalake.plans.model import intermediate
from pharmalake.pricing.history import PRICE, UNIT, latest_prices, price_history
from pharmalake.products.marts import product_sheet
from pharmalake.providers.cost_reports import (
    CELL_KEY,
    NUMERIC_CELLS,
    OWNERSHIP_TYPES,
    REPORT_KEY,
    REPORTS,
    TEXT_CELLS,
    hospital_profiles,
)
from pharmalake.providers.covered_entities import (
    ADDRESSES,
    ENTITIES,
    ENTITY_ID,
    PHARMACIES,
)
from pharmalake.quality.checks import (
    summarize_failures,
    find_orphans,
    find_failure_candidates,
)
from pharmalake.safety.shortages import shortages
from pharmalake.sources.landed import landed_lines, ndc_package, recall_reports
from pharmalake.sources.sheets import Sheet
from pharmalake.terminology.concepts import (
    available_strengths,
    concept_catalog,
    prescribable_names,
)
from pharmalake.terminology.ingredients import (
    brand_ingredients,
    ingredient_components,
    ingredient_strengths,
)
from pharmalake.terminology.label_substances import label_products, label_substances
from pharmalake.terminology.package_codes import ndc_to_product
from pharmalake.terminology.products import (
    brand_product_components,
    clinical_product_components,
    component_strengths,
    dose_form_groups,
)

REPORT_STATUSES = ("1", "2", "3", "4", "5")


@intermediate(
    ndc_package, recall_reports, ndc_to_product, ingredient_components, landed_lines
)
def failed_core_tests(
    packages: DataFrame,
    recalls: DataFrame,
    products: DataFrame,
    parts: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Return test failures for the identifiers and code lists that downstream tables depend on."""

    def get_entity_ids(sheet: Sheet) -> DataFrame:
        return sheet.cells(lines).selectExpr("cells[0]").toDF(ENTITY_ID)

    codes = packages.withColumn("ndc11", evaluate_once(ndc11("ndcpackagecode")))
    return summarize_failures(
        {
            **{
                listing: find_failure_candidates(
                    in_listing(listing, codes), keys=["ndc11"]
                )
                for listing in LISTINGS
            },
            "recall_reports": find_failure_candidates(recalls, keys=["recall_number"]),
            "ndc_to_product": find_failure_candidates(products, keys=["ndc"]),
            "ingredient_components": find_failure_candidates(
                parts, accepted={"ingredient_component_tty": ["IN"]}
            ),
            "hcris_rpt": find_failure_candidates(
                REPORTS.records(lines), accepted={"rpt_stus_cd": REPORT_STATUSES}
            ),
            "shipping_addresses": find_orphans(
                get_entity_ids(ADDRESSES), ENTITY_ID, get_entity_ids(ENTITIES)
            ),
            "contract_pharmacies": find_orphans(
                get_entity_ids(PHARMACIES), ENTITY_ID, get_entity_ids(ENTITIES)
            ),
        }
    )


@intermediate(
    landed_lines, ENTITIES.table, ADDRESSES.table, PHARMACIES.table, shortages
)
def failed_source_tests(
    lines: DataFrame,
    entities: DataFrame,
    addresses: DataFrame,
    pharmacies: DataFrame,
    shortages: DataFrame,
) -> DataFrame:
    """Return test failures for the source data as published: cost reports, the 340B workbook and the shortage list."""
    cell_columns = (REPORT_KEY, *CELL_KEY, "value")
    entity_columns = ("entity_type", "participating")
    accepted_participation = {"participating": ("True", "False")}
    same_street_column = "340b_id_street_address"
    return summarize_failures(
        {
            "hcris_rpt": find_failure_candidates(
                REPORTS.records(lines),
                not_null=[REPORT_KEY, "prvdr_num", "rpt_stus_cd"],
                accepted={
                    "prvdr_ctrl_type_cd": [
                        code.ljust(width)
                        for code in OWNERSHIP_TYPES
                        for width in (1, 2)
                    ]
                },
            ),
            "hcris_alpha": find_failure_candidates(
                TEXT_CELLS.records(lines), not_null=cell_columns
            ),
            "hcris_nmrc": find_failure_candidates(
                NUMERIC_CELLS.records(lines), not_null=cell_columns
            ),
            "covered_entities": find_failure_candidates(
                entities,
                keys=[ENTITY_ID, "ce_id"],
                not_null=[*entity_columns, "entity_name"],
                accepted=accepted_participation,
            ),
            "shipping_addresses": find_failure_candidates(
                addresses,
                not_null=[ENTITY_ID, "ce_id", *entity_columns, same_street_column],
                accepted=accepted_participation | {same_street_column: ("Yes", "No")},
            ),
            "contract_pharmacies": find_failure_candidates(
                pharmacies,
                keys=["contract_id"],
                not_null=[
                    ENTITY_ID,
                    "ce_id",
                    *entity_columns,
                    "pharmacy_name",
                    "pharmacy_id",
                ],
                accepted=accepted_participation,
            ),
            "shortages": find_failure_candidates(shortages, keys=["id"]),
        }
    )


# Expectations for each derived table, passed as keyword arguments to `find_failure_candidates`.
MODEL_EXPECTATIONS = {
    concept_catalog: {"keys": ["rxcui"]},
    prescribable_names: {"keys": ["rxcui"]},
    available_strengths: {"not_null": ["rxcui"]},
    brand_ingredients: {"keys": ["rxcui"]},
    ingredient_strengths: {"keys": ["rxcui"]},
    brand_product_components: {
        "not_null": [
            "brand_product_rxcui",
            "component_rxcui",
            "clinical_component_rxcui",
        ]
    },
    clinical_product_components: {
        "not_null": ["clinical_product_rxcui", "component_rxcui"]
    },
    ingredient_components: {
        "not_null": ["ingredient_rxcui", "ingredient_component_rxcui"]
    },
    component_strengths: {
        "not_null": ["component_rxcui", "ingredient_component_rxcui", "strength_rxcui"]
    },
    dose_form_groups: {"not_null": ["dose_form_rxcui", "dose_form_group_rxcui"]},
    label_products: {"not_null": ["product_rxcui"], "unique": ["product_rxaui"]},
    label_substances: {"not_null": ["substance_rxcui"]},
    hospital_profiles: {
        "not_null": ["cms_id"],
        "accepted": {"ownership_code": list(OWNERSHIP_TYPES)},
    },
    price_history: {"not_null": [PRICE, UNIT]},
    latest_prices: {"keys": ["ndc"]},
    ndc_descriptions: {"keys": ["ndc"]},
    product_sheet: {"keys": ["product_rxcui"]},
    product_atc_classes: {"keys": ["rxcui"]},
}


@intermediate(*MODEL_EXPECTATIONS)
def failed_model_tests(*tables: DataFrame) -> DataFrame:
    """Return test failures for derived tables, mostly duplicate keys from join fan-out on ambiguous relationships."""
    test_cases = zip(MODEL_EXPECTATIONS.items(), tables, strict=True)
    return summarize_failures(
        {
            model.name: find_failure_candidates(df, **expectations)
            for (model, expectations), df in test_cases
        }
    )
