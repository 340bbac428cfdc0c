"""Pricing pipeline: build the price history and both pricing marts, and export them as sorted files."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pharmalake.operators.joins import tagged_union
from pharmalake.plans.export import FORMATS, write_sorted
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Model, find_shared_ancestors
from pharmalake.pricing.history import PRICE, price_history
from pharmalake.pricing.packs import pack_pricing, pack_pricing_history
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.copies import replacing

# Tables to export, mapped to the columns their output files are sorted by.
DELIVERY_SORT_KEYS = {
    price_history: ("ndc", "start_date"),
    pack_pricing: ("ndc",),
    pack_pricing_history: ("ndc", "start_date"),
}


def deliver_pricing(lake: Lake, delivery_dir: str) -> DataFrame:
    """Materialize the three pricing tables and replace `<delivery_dir>/latest` with their CSV and Parquet exports.

    All six exports are published together, only after every write completes. Returns the main columns of every
    exported Parquet row, with its part file name and 1-based row number in that file.
    """
    lake.store(*find_shared_ancestors(*DELIVERY_SORT_KEYS), *DELIVERY_SORT_KEYS)
    latest_dir = f"{delivery_dir}/latest"
    with replacing(lake.spark, latest_dir) as staging_dir:

        def write_export(export: tuple[Model, str]) -> None:
            table, file_format = export
            write_sorted(
                lake.get(table),
                DELIVERY_SORT_KEYS[table],
                file_format,
                f"{staging_dir}/{table.name}.{file_format}",
            )

        run_concurrently(lake.spark, write_export, product(DELIVERY_SORT_KEYS, FORMATS))

    def read_parquet_export(table: Model) -> DataFrame:
        df = lake.spark.read.schema(lake.get(table).schema).parquet(
            f"{latest_dir}/{table.name}.parquet"
        )
        return df.withColumns(
            {
                "part_file": col("_metadata.file_name"),
                "row_no": col("_metadata.row_index") + 1,
            }
        )

    return tagged_union(
        "mart", {table.name: read_parquet_export(table) for table in DELIVERY_SORT_KEYS}
    ).select(
        "mart",
        "ndc",
        "start_date",
        "end_date",
        PRICE,
        "nadac_per_pack",
        "retail_per_pack",
        "part_file",
        "row_no",
    )
