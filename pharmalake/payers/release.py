"""File layouts for the nine datasets in a drug plan release, and a loader for the release's nested ZIP archives."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    substring_index,
    when,
    zeroifnull,
)

from pharmalake.operators.joins import union_all
from pharmalake.operators.profile import characters, null_fields
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model
from pharmalake.sources.archives import explode_block_lines, read_text_blocks
from pharmalake.sources.delimited import Layout, names, rejects_table
from pharmalake.sources.landed import landed_lines
from pharmalake.sources.text_files import UTF_8, WINDOWS_1252, decode_bytes
from pharmalake.storage.scratch import materialize

log = logging.getLogger(__name__)

PLAN_KEY = names("contract_id plan_id segment_id")

# Pharmacy channels: preferred and non-preferred, for retail and mail order.
CHANNELS = names("pref nonpref mail_pref mail_nonpref")
COST_AMOUNT_FIELDS = names("cost_amt cost_min_amt cost_max_amt")


def _build_layout(dataset: str, fields: tuple[str, ...]) -> Layout:
    """Build a pipe-delimited layout. The first two fields are required, as they are identifiers in every dataset."""
    return Layout(dataset, fields, "|", required=fields[:2])


PLANS = _build_layout(
    "plan_information",
    PLAN_KEY
    + names(
        """contract_name plan_name formulary_id premium deductible ma_region_code pdp_region_code state
        county_code snp plan_suppressed_yn"""
    ),
)
FORMULARIES = _build_layout(
    "plan_formulary",
    names(
        """formulary_id formulary_version contract_year rxcui ndc tier_level_value quantity_limit_yn
        quantity_limit_amount quantity_limit_days prior_authorization_yn step_therapy_yn selected_drug_yn"""
    ),
)
BENEFICIARY_COSTS = _build_layout(
    "plan_beneficiary_cost",
    (
        *PLAN_KEY,
        *names("coverage_level tier days_supply"),
        *(
            f"{field}_{channel}"
            for channel in CHANNELS
            for field in ("cost_type", *COST_AMOUNT_FIELDS)
        ),
        *names("tier_specialty_yn ded_applies_yn"),
    ),
)
NETWORKS = _build_layout(
    "plan_pharmacy_networks",
    (
        *PLAN_KEY,
        *names(
            "pharmacy_number pharmacy_zipcode preferred_status_retail preferred_status_mail"
        ),
        *names("pharmacy_retail pharmacy_mail in_area_flag floor_price"),
        *(
            f"{drug_type}_dispensing_fee_{days}"
            for drug_type in ("brand", "generic", "selected")
            for days in (30, 60, 90)
        ),
    ),
)
PLAN_PRICES = _build_layout(
    "plan_pricing", PLAN_KEY + names("ndc days_supply unit_cost")
)
INDICATIONS = _build_layout(
    "plan_indications", names("contract_id plan_id rxcui disease")
)
EXCLUDED_DRUGS = _build_layout(
    "plan_excluded_drugs",
    names(
        """contract_id plan_id rxcui tier quantity_limit_yn quantity_limit_amount quantity_limit_days
        prior_auth_yn step_therapy_yn capped_benefit_yn"""
    ),
)
INSULIN_COSTS = _build_layout(
    "plan_insulin_cost",
    (
        *PLAN_KEY,
        *names("tier days_supply"),
        *(
            f"{cost_type}_amt_{channel}_insln"
            for cost_type in ("copay", "coin")
            for channel in CHANNELS
        ),
    ),
)
GEOGRAPHY = _build_layout(
    "plan_geography",
    names(
        "county_code statename county ma_region_code ma_region pdp_region_code pdp_region"
    ),
)

# Prefixes of the published file names. A file name may also start with its dataset name.
LAYOUTS_BY_FILE_PREFIX = {
    "plan information": PLANS,
    "basic drugs formulary": FORMULARIES,
    "beneficiary cost": BENEFICIARY_COSTS,
    "pharmacy networks": NETWORKS,
    "pricing file": PLAN_PRICES,
    "indication based coverage": INDICATIONS,
    "excluded drugs formulary": EXCLUDED_DRUGS,
    "insulin beneficiary cost": INSULIN_COSTS,
    "geographic locator": GEOGRAPHY,
}
LAYOUTS = tuple(LAYOUTS_BY_FILE_PREFIX.values())
plan_rejects = rejects_table("plan_release", *(layout.rejects for layout in LAYOUTS))
unknown_plan_files = Model(
    "unknown_plan_files",
    Layer.RAW,
    "Text files of the last plan release of no known kind.",
)


def _infer_dataset(file_name_column: str) -> Column:
    basename = lower(substring_index(file_name_column, "/", -1))
    prefixes = LAYOUTS_BY_FILE_PREFIX | {layout.dataset: layout for layout in LAYOUTS}
    return coalesce(
        *(
            when(basename.startswith(prefix), layout.dataset)
            for prefix, layout in prefixes.items()
        )
    )


def _decode_release_lines(blocks: DataFrame) -> DataFrame:
    """Decode blocks into `landed_lines` rows. The plan information file is Windows-1252; all others are UTF-8."""
    data = col("block")
    is_plan_file = col("dataset") == PLANS.dataset
    text = when(is_plan_file, decode_bytes(data, WINDOWS_1252)).otherwise(
        decode_bytes(data, UTF_8)
    )
    return explode_block_lines(blocks, text).select(*landed_lines.column_types)


def load_release(lake: Lake, archives: str | list[str]) -> DataFrame:
    """Overwrite the nine raw tables from a release, quarantine rejected lines, and return load metrics per dataset.

    Unrecognized files are listed in `unknown_plan_files`. A dataset missing from the release keeps its existing
    table, since its file may simply have been renamed.
    """
    blocks = materialize(
        read_text_blocks(lake.spark, archives).withColumn(
            "dataset", _infer_dataset("file_name")
        )
    )
    files = blocks.filter(col("lines_before") == 0).select("file_name", "dataset")
    datasets = {row.dataset for row in files.select("dataset").distinct().collect()}
    delivered_layouts = [layout for layout in LAYOUTS if layout.dataset in datasets]
    retained_layouts = [
        layout
        for layout in LAYOUTS
        if layout not in delivered_layouts and lake.is_stored(layout.table)
    ]
    if None in datasets:
        log.warning(
            "%s holds text files of no known kind; see %s",
            archives,
            unknown_plan_files.table,
        )
    for layout in retained_layouts:
        log.warning(
            "%s holds no %s file; keeping the stored table", archives, layout.dataset
        )

    release_lake = Lake(lake.spark, warehouse_dir=lake.warehouse.root).use(
        landed_lines, _decode_release_lines(blocks)
    )
    release_lake.load(
        {unknown_plan_files: files.filter(isnull("dataset")).select("file_name")}
    )
    release_lake.store(
        plan_rejects,
        *(layout.table for layout in LAYOUTS if layout not in retained_layouts),
    )

    def compute_metrics(records: DataFrame) -> DataFrame:
        metrics = {
            "record_count": lit(1),
            "null_fields": null_fields(records),
            "characters": characters(records),
        }
        return records.withColumns(metrics).select(*metrics)

    metric_names = names(
        "file_count record_count rejected_count null_fields characters"
    )
    metric_dfs = [
        files.dropna().withColumns(
            dict.fromkeys(metric_names, lit(0)) | {"file_count": lit(1)}
        ),
        *(
            compute_metrics(release_lake.get(layout.table)).withColumn(
                "dataset", lit(layout.dataset)
            )
            for layout in delivered_layouts
        ),
        release_lake.get(plan_rejects).select(
            "dataset", lit(1).alias("rejected_count")
        ),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("dataset")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_names))
    )
