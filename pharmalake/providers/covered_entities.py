"""Load the three sheets of the 340B workbook: covered entities, shipping addresses and contract pharmacies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import staging
from pharmalake.sources.delimited import names
from pharmalake.sources.sheets import Sheet
from pharmalake.storage.concurrent import run_concurrently

log = logging.getLogger(__name__)

ENTITY_ID = "340b_id"
SHARED_FIELDS = (ENTITY_ID, "ce_id", "entity_type", "participating")
ENTITY_FIELDS = names(
    """participating_start_date termination_date entity_name entity_sub_division_name street_address_1
    street_city street_state street_zip"""
)
CONTRACT_FIELDS = names("pharmacy_name contract_id pharmacy_id")

ENTITIES = Sheet(
    "covered_entities", header_line=4, expected=(*SHARED_FIELDS, *ENTITY_FIELDS)
)
ADDRESSES = Sheet(
    "shipping_addresses",
    header_line=4,
    expected=(*SHARED_FIELDS, "340b_id_street_address"),
)
PHARMACIES = Sheet(
    "contract_pharmacies", header_line=4, expected=(*SHARED_FIELDS, *CONTRACT_FIELDS)
)
SHEETS = (ENTITIES, ADDRESSES, PHARMACIES)


def load_workbook(lake: Lake) -> Lake:
    """Overwrite each sheet's raw table. An empty sheet indicates a failed export, so its table is left unchanged."""

    def load_sheet(sheet: Sheet) -> None:
        tables = {
            table: lake.compute(table) for table in (sheet.table, sheet.rejects_table)
        }
        if tables[sheet.table].isEmpty():
            log.warning(
                "the %s sheet is empty; keeping the stored table", sheet.dataset
            )
            del tables[sheet.table]
        lake.load(tables)

    run_concurrently(lake.spark, load_sheet, SHEETS)
    return lake


@staging(ENTITIES.table, ADDRESSES.table, PHARMACIES.table)
def entity_networks(
    entities: DataFrame, addresses: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Return each covered entity with its shipping address and contract pharmacy counts."""
    sheets = {
        ADDRESSES.dataset: addresses.select(ENTITY_ID),
        PHARMACIES.dataset: pharmacies.select(ENTITY_ID),
    }
    counts = (
        tagged_union("sheet", sheets)
        .groupBy(ENTITY_ID)
        .agg(*(count_if(col("sheet") == name).alias(name) for name in sheets))
    )
    with_counts = join_lookup(
        entities.select(*ENTITIES.expected), counts, ENTITY_ID
    ).fillna(0, list(sheets))
    return with_counts.withColumnRenamed(ENTITY_ID, "id_340b")
