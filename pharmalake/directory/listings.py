"""Load the three FDA NDC directories from tab-delimited Windows-1252 files."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pharmalake.operators.joins import union_all
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model
from pharmalake.plans.run_log import log_loads
from pharmalake.quality.checks import summarize_failures, find_failure_candidates
from pharmalake.sources.delimited import Layout, names
from pharmalake.sources.landed import ndc_package, ndc_product
from pharmalake.sources.text_files import WINDOWS_1252, read_numbered_lines
from pharmalake.storage.concurrent import run_concurrently
from pharmalake.storage.csv_files import write_csv

# In order of precedence, for packages that appear in multiple listings.
LISTINGS = ("finished", "excluded", "unfinished")

# Source name of each listing in the run log.
LISTING_SOURCES = {
    "finished": "fda_ndc",
    "excluded": "fda_excluded",
    "unfinished": "fda_unfinished",
}

# The excluded listing has known duplicate product IDs; the others should have none.
LISTINGS_WITH_UNIQUE_IDS = ("finished", "unfinished")

# Source file names as published.
FILE_NAMES = {
    ("finished", ndc_product): "product.txt",
    ("finished", ndc_package): "package.txt",
    ("excluded", ndc_product): "Products_excluded.txt",
    ("excluded", ndc_package): "Packages_excluded.txt",
    ("unfinished", ndc_product): "unfinished_product.txt",
    ("unfinished", ndc_package): "unfinished_package.txt",
}
FIELDS = {
    model: [name for name in model.column_types if name != "listing"]
    for model in (ndc_product, ndc_package)
}

# Fields omitted from the published files for unfinished drugs.
FINISHED_ONLY_FIELDS = names(
    "proprietaryname proprietarynamesuffix routename applicationnumber pharm_classes ndc_exclude_flag sample_package"
)


def in_listing(listing: str, rows: DataFrame) -> DataFrame:
    return rows.filter(col("listing") == listing)


def _find_duplicate_product_ids(listing: str, products: DataFrame) -> DataFrame:
    return summarize_failures(
        {listing: find_failure_candidates(products, unique=["productid"])}
    )


# Each listing is loaded independently into tables holding its subset of the two landed tables.
LISTING_TABLES = {
    (listing, model): Model(
        f"{model.name}_{listing}",
        Layer.RAW,
        model.description,
        (model,),
        partial(in_listing, listing),
    )
    for listing, model in FILE_NAMES
}
LISTING_REJECTS = {
    key: Model(
        f"{table.name}_rejects",
        Layer.RAW,
        "The file's lines that are no records, with number and problem.",
    )
    for key, table in LISTING_TABLES.items()
}
DUPLICATE_ID_TABLES = {
    listing: Model(
        f"repeated_productids_{listing}",
        Layer.RAW,
        "Product ids that the listing holds more than once.",
        (LISTING_TABLES[listing, ndc_product],),
        partial(_find_duplicate_product_ids, listing),
    )
    for listing in LISTINGS_WITH_UNIQUE_IDS
}


def read_listing_file(
    spark: SparkSession, source_dir: str, listing: str, model: Model
) -> dict[Model, DataFrame]:
    """Read a product or package file into records and rejects. Unfinished drugs may use a short or full layout."""
    table = LISTING_TABLES[listing, model]
    fields = FIELDS[model]
    lines = read_numbered_lines(
        spark, f"{source_dir}/{FILE_NAMES[listing, model]}", table.name, WINDOWS_1252
    )
    header = (
        lines.filter(col("line_no") == 1).first() if listing == "unfinished" else None
    )
    is_short_layout = header is not None and header.line_text.count("\t") + 1 < len(
        fields
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in FINISHED_ONLY_FIELDS
        if is_short_layout
    }
    layout = Layout(
        table.name, [name for name in fields if name not in missing_columns], "\t"
    )
    records = (
        layout.records(lines)
        .withColumns(missing_columns)
        .select(*fields, lit(listing).alias("listing"))
    )
    return {table: records, LISTING_REJECTS[listing, model]: layout.rejects(lines)}


def use_loaded_listings(lake: Lake) -> Lake:
    """Override the product and package tables with the union of their per-listing tables, if any are stored."""
    for model in FIELDS:
        tables = [LISTING_TABLES[listing, model] for listing in LISTINGS]
        if any(map(lake.is_stored, tables)):
            lake.use(
                model,
                union_all(
                    [lake.get(table) for table in tables if lake.is_available(table)]
                ),
            )
    return lake


def load_listings(
    lake: Lake, source_dir: str, listings: Sequence[str] = LISTINGS
) -> Lake:
    """Overwrite the listings' raw tables, report rejects and duplicate product IDs, and export UTF-8 CSV copies."""
    file_keys = [
        (listing, model) for listing, model in FILE_NAMES if listing in listings
    ]
    results = run_concurrently(
        lake.spark,
        lambda key: read_listing_file(lake.spark, source_dir, *key),
        file_keys,
    )
    lake.load({table: df for result in results for table, df in result.items()})
    log_loads(lake.warehouse, *(LISTING_SOURCES[listing] for listing in listings))

    def export_csv(table: Model) -> None:
        write_csv(lake.get(table), lake.warehouse.next_path(f"csv/{table.name}"))

    report_tasks = [
        partial(lake.store, report)
        for listing, report in DUPLICATE_ID_TABLES.items()
        if listing in listings
    ]
    run_concurrently(
        lake.spark,
        call,
        report_tasks + [partial(export_csv, LISTING_TABLES[key]) for key in file_keys],
    )
    return use_loaded_listings(lake)
