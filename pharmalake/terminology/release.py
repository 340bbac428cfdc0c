"""Load an RxNorm release: pipe-delimited RRF files with a trailing delimiter and no header or quoting."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from pharmalake.operators.joins import tagged_union, union_all
from pharmalake.operators.profile import characters, null_fields
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model, landed_table
from pharmalake.plans.run_log import log_loads
from pharmalake.sources.delimited import Layout, names
from pharmalake.sources.landed import rxnconso, rxnrel, rxnsat
from pharmalake.storage import folders
from pharmalake.storage.concurrent import run_concurrently

# Required (non-null) fields for the three files that the models read.
CORE_FILES = {
    rxnconso: "rxcui lat rxaui sab tty code str",
    rxnrel: "sab",
    rxnsat: "atn sab",
}

rxncui = landed_table(
    "rxncui",
    "One retired concept with a successor.",
    "cui1 ver_start ver_end cardinality cui2",
)
rxncuichanges = landed_table(
    "rxncuichanges",
    "One atom that changed concept.",
    "rxaui code sab tty str old_rxcui new_rxcui",
)
rxndoc = landed_table(
    "rxndoc", "The meaning of one abbreviation.", "dockey value type expl"
)
rxnsab = landed_table(
    "rxnsab",
    "One source vocabulary.",
    """vcui rcui vsab rsab son sf sver vstart vend imeta rmeta slc scc srl tfr cfr cxty ttyl atnl lat cenc
    curver sabin ssn scit""",
)
rxnsty = landed_table(
    "rxnsty", "One semantic type of a concept.", "rxcui tui stn sty atui cvf"
)
rxnatomarchive = landed_table(
    "rxnatomarchive",
    "One atom that left the terminology.",
    """rxaui aui str archive_timestamp created_timestamp updated_timestamp code is_brand lat last_released
    saui vsab rxcui sab tty merged_to_rxcui""",
)

# Required fields for the files that ship only with the full release. These files are loaded if present.
EXTRA_FILES = {
    rxncui: "",
    rxncuichanges: "old_rxcui new_rxcui",
    rxndoc: "dockey type",
    rxnsab: "rsab",
    rxnsty: "rxcui",
    rxnatomarchive: "rxaui str archive_timestamp created_timestamp updated_timestamp",
}

release_problems = Model(
    "rxnorm_problems",
    Layer.RAW,
    "Release lines that are damaged or lack a required field.",
)

# The column that identifies the record type in each core table.
RECORD_TYPE_COLUMNS = {rxnconso: "tty", rxnrel: "rela", rxnsat: "atn"}


def file_name(table: Model) -> str:
    return f"{table.name.upper()}.RRF"


def _build_layout(table: Model) -> Layout:
    return Layout(table.name, (*table.column_types, "blank"), "|", quoted=False)


def _get_required_fields(table: Model) -> tuple[str, ...]:
    return names((CORE_FILES | EXTRA_FILES)[table])


def _find_invalid_lines(table: Model, lines: DataFrame) -> DataFrame:
    """Return lines that are malformed (not loaded) or missing a required field (still loaded)."""
    strict_layout = replace(_build_layout(table), required=_get_required_fields(table))
    return strict_layout.refused(lines).select("file_name", "line_text", "problem")


def _load_table(lake: Lake, table: Model, lines: DataFrame) -> DataFrame:
    """Overwrite the table with the records parsed from `lines` and return the invalid lines.

    Input lines and complete records are counted during the write. The file is rescanned only if the counts differ.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    is_complete = expr(
        " AND ".join(
            ["true", *(f"`{name}` IS NOT NULL" for name in _get_required_fields(table))]
        )
    )
    records = (
        _build_layout(table)
        .parse(lines.observe(input_metrics, count("*").alias("lines")))
        .drop("blank")
    )
    lake.load(
        {
            table: records.observe(
                output_metrics, count_if(is_complete).alias("complete")
            )
        }
    )
    return _find_invalid_lines(
        table,
        (
            lines.limit(0)
            if input_metrics.get["lines"] == output_metrics.get["complete"]
            else lines
        ),
    )


def load_release(lake: Lake, release_dir: str) -> DataFrame:
    """Overwrite the raw RxNorm tables from a release's files and return a profile of the core tables."""
    available_files = folders.list_entry_names(lake.spark, release_dir)
    lines_by_table = {
        table: lake.spark.read.text(f"{release_dir}/{file_name(table)}").selectExpr(
            "_metadata.file_path AS file_name", "value AS line_text"
        )
        for table in (
            *CORE_FILES,
            *(extra for extra in EXTRA_FILES if file_name(extra) in available_files),
        )
    }
    invalid_line_dfs = run_concurrently(
        lake.spark,
        lambda table: _load_table(lake, table, lines_by_table[table]),
        lines_by_table,
    )
    lake.load({release_problems: union_all(invalid_line_dfs)})
    log_loads(lake.warehouse, "rxnorm")
    return build_release_report(lake)


def build_release_report(lake: Lake) -> DataFrame:
    """Count rows, null fields and characters per core table, vocabulary and record type."""

    def profile_rows(df: DataFrame, type_column: str) -> DataFrame:
        return df.select("sab", type_column, null_fields(df), characters(df)).toDF(
            "sab", "kind", "nulls", "length"
        )

    profiles = {
        table.name: profile_rows(lake.get(table), type_column)
        for table, type_column in RECORD_TYPE_COLUMNS.items()
    }
    return (
        tagged_union("table_name", profiles)
        .groupBy("table_name", "sab", "kind")
        .agg(
            count("*").alias("row_count"),
            F.sum("nulls").alias("null_fields"),
            F.sum("length").alias("characters"),
        )
    )
