"""Load a new release of a text source directly from its files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, zeroifnull

from pharmalake.operators.joins import tagged_union
from pharmalake.operators.profile import characters
from pharmalake.plans.lake import Lake
from pharmalake.sources.delimited import Layout
from pharmalake.sources.landed import landed_lines
from pharmalake.sources.sheets import Sheet
from pharmalake.sources.text_files import UTF_8, read_numbered_lines
from pharmalake.storage.warehouse import Warehouse


def load_files(
    warehouse: Warehouse,
    source: Layout | Sheet,
    paths: str | list[str],
    charset: str = UTF_8,
) -> Lake:
    """Fully refresh a dataset's raw and rejects tables from the given files, regardless of previous file names."""
    lines = read_numbered_lines(warehouse.spark, paths, source.dataset, charset)
    lake = Lake(warehouse.spark, warehouse_dir=warehouse.root).use(landed_lines, lines)
    return lake.store(source.table, source.rejects_table)


def load_release(
    warehouse: Warehouse, layout: Layout, paths: str | list[str], charset: str = UTF_8
) -> DataFrame:
    """Run `load_files` and return a one-row summary: size, reject count, and distinct records added and removed."""
    previous_by_tag = (
        {False: warehouse.read(layout.table.table)}
        if warehouse.exists(layout.table.table)
        else {}
    )
    lake = load_files(warehouse, layout, paths, charset)
    current_df = lake.get(layout.table)
    is_new = col("is_new")
    occurrences = col("copies")
    record_counts = (
        tagged_union("is_new", previous_by_tag | {True: current_df})
        .groupBy(*current_df.columns)
        .agg(count_if(is_new).alias("copies"), bool_and(is_new).alias("is_new"))
    )
    return record_counts.agg(
        lit(layout.dataset).alias("dataset"),
        zeroifnull(F.sum(occurrences)).alias("record_count"),
        zeroifnull(F.sum(occurrences * characters(current_df))).alias("characters"),
        lit(lake.get(layout.rejects_table).count())
        .cast("long")
        .alias("rejected_count"),
        count_if(is_new).alias("added"),
        count_if(occurrences == 0).alias("removed"),
    )
