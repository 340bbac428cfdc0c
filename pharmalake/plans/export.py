"""Export marts as files for consumers outside the warehouse."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from pharmalake.operators.profile import characters, count_rows
from pharmalake.plans.model import Layer
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.copies import replacing
from pharmalake.storage.csv_files import read_csv, write_csv
from pharmalake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")

# Sort keys of the marts that are exported by default. Any other mart
# is sorted by its first column.
SORT_KEYS = {
    "ndc_descriptions": ("ndc",),
    "ndc_sources": ("ndc",),
    "product_atc_classes": ("rxcui", "atc_4_code"),
    "product_excipients": ("ndc9", "substance_unii"),
    "product_sheet": ("product_rxcui",),
    "brand_related_ndcs": ("product_rxcui", "ndc"),
}
EXPORTED_MARTS = tuple(SORT_KEYS)


def write_sorted(
    df: DataFrame, sort_keys: Sequence[str], file_format: str, path: str
) -> None:
    """Write files sorted in ascending order, nulls last. Sorting within partitions avoids a shuffle."""
    sorted_df = df.sortWithinPartitions(*map(asc_nulls_last, sort_keys))
    if file_format == "csv":
        write_csv(sorted_df, path)
    else:
        sorted_df.write.parquet(path)


def _write_export(
    df: DataFrame, sort_keys: Sequence[str], file_format: str, path: str
) -> DataFrame:
    """Write or overwrite a single export, then read it back."""
    spark = df.sparkSession
    with replacing(spark, path) as new_path:
        write_sorted(df, sort_keys, file_format, new_path)
    return (
        read_csv(spark, path, df.schema)
        if file_format == "csv"
        else spark.read.schema(df.schema).parquet(path)
    )


def export(
    warehouse: Warehouse,
    export_root: str,
    run_date: date,
    marts: Sequence[str] = EXPORTED_MARTS,
) -> DataFrame:
    """Export dated and latest snapshots of each mart as CSV and Parquet, and return their row and character counts.

    Snapshots from other dates are retained, and marts missing from the warehouse are skipped. Each export is a
    directory of sorted part files, so its size is not limited by a single task. An existing export is replaced
    only after the new one is fully written.
    """
    tables = {}
    for name in marts:
        if warehouse.exists(f"{Layer.MART}/{name}"):
            tables[name] = warehouse.read(f"{Layer.MART}/{name}")
        else:
            log.warning("skipping %s, which has not been built", name)
    targets = [
        (name, file_format, edition, f"{name}/{name}{suffix}.{file_format}")
        for edition, suffix in (("dated", f"_{run_date.isoformat()}"), ("latest", ""))
        for name in tables
        for file_format in ("csv", "parquet")
    ]

    def write_target(target: tuple[str, str, str, str]) -> DataFrame:
        name, file_format, _, path = target
        sort_keys = SORT_KEYS.get(name, tables[name].columns[:1])
        return _write_export(
            tables[name], sort_keys, file_format, f"{export_root}/{path}"
        )

    exported_dfs = dict(
        zip(
            targets,
            run_concurrently(warehouse.spark, write_target, targets),
            strict=True,
        )
    )
    return count_rows(
        warehouse.spark,
        exported_dfs,
        ["mart", "format", "edition", "path"],
        characters=characters,
    )
