"""Hospital cost reports (HCRIS): one row per report, plus two sparse tables of text and numeric cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim, zeroifnull

from pharmalake.functions.dates import parse_date
from pharmalake.functions.numbers import parse_number
from pharmalake.functions.text import decode
from pharmalake.operators.joins import join_lookup
from pharmalake.operators.pivot import pivot_cells
from pharmalake.plans.model import intermediate, raw
from pharmalake.sources.delimited import Layout, names, rejects_table
from pharmalake.sources.landed import landed_lines

REPORT_KEY = "rpt_rec_num"
CELL_KEY = names("wksht_cd line_num clmn_num")

REPORTS = Layout(
    "hcris_rpt",
    names(
        """rpt_rec_num prvdr_ctrl_type_cd prvdr_num npi rpt_stus_cd fy_bgn_dt fy_end_dt proc_dt initl_rpt_sw
        last_rpt_sw trnsmtl_num fi_num adr_vndr_cd fi_creat_dt util_cd npr_dt spec_ind fi_rcpt_dt"""
    ),
)
TEXT_CELLS = Layout("hcris_alpha", (REPORT_KEY, *CELL_KEY, "value"))
NUMERIC_CELLS = Layout("hcris_nmrc", (REPORT_KEY, *CELL_KEY, "value"))

# Worksheet, line and column of the cells in a hospital's profile.
PROFILE_TEXT_CELLS = {
    "hospital_name": ("S200001", "00300", "00100"),
    "street_address": ("S200001", "00100", "00100"),
    "city": ("S200001", "00200", "00100"),
    "state": ("S200001", "00200", "00200"),
    "zip": ("S200001", "00200", "00300"),
}
PROFILE_NUMERIC_CELLS = {
    "hosp_bed_count": ("S300001", "01400", "00200"),
    "ld_bed_count": ("S300001", "03200", "00200"),
    "resident_count": ("S300001", "01400", "00900"),
    "total_revenue": ("G300000", "00200", "00100"),
    "net_revenue": ("G300000", "00300", "00100"),
}

# Provider control type (ownership) codes from the cost report form.
OWNERSHIP_TYPES = {
    "1": "voluntary nonprofit-church",
    "2": "voluntary nonprofit-other",
    "3": "proprietary-individual",
    "4": "proprietary-corporation",
    "5": "proprietary-partnership",
    "6": "proprietary-other",
    "7": "governmental-federal",
    "8": "governmental-city-county",
    "9": "governmental-county",
    "10": "governmental-state",
    "11": "governmental-hospital district",
    "12": "governmental-city",
    "13": "governmental-other",
}


def _parse_trimmed_records(layout: Layout, lines: DataFrame) -> DataFrame:
    return layout.records(lines).select(
        *(rtrim(name).alias(name) for name in layout.fields)
    )


@raw(landed_lines)
def cost_reports(lines: DataFrame) -> DataFrame:
    """Deduplicate reports and parse their dates, recording the number of identical records in `copies`."""
    date_columns = {
        name: parse_date(name, "MM/dd/yyyy")
        for name in REPORTS.fields
        if name.endswith("_dt")
    }
    reports = _parse_trimmed_records(REPORTS, lines)
    return (
        reports.groupBy(*REPORTS.fields)
        .agg(count("*").alias("copies"))
        .withColumns(date_columns)
    )


@raw(landed_lines)
def cost_report_texts(lines: DataFrame) -> DataFrame:
    """Parse the text cells of all reports."""
    return _parse_trimmed_records(TEXT_CELLS, lines)


@raw(landed_lines)
def cost_report_numbers(lines: DataFrame) -> DataFrame:
    """Parse the numeric cells of all reports."""
    return _parse_trimmed_records(NUMERIC_CELLS, lines).withColumn(
        "value", parse_number("value")
    )


@raw(cost_reports)
def repeated_report_numbers(reports: DataFrame) -> DataFrame:
    """Return duplicate report numbers with their record counts."""
    record_counts = (
        reports.dropna(subset=REPORT_KEY)
        .groupBy(REPORT_KEY)
        .agg(F.sum("copies").alias("row_count"))
    )
    return record_counts.filter(col("row_count") > 1)


COST_REPORT_TABLES = (
    cost_reports,
    cost_report_texts,
    cost_report_numbers,
    repeated_report_numbers,
    rejects_table(
        "cost_report", REPORTS.rejects, TEXT_CELLS.rejects, NUMERIC_CELLS.rejects
    ),
)


@intermediate(cost_reports, cost_report_texts, cost_report_numbers)
def hospital_profiles(
    reports: DataFrame, texts: DataFrame, numbers: DataFrame
) -> DataFrame:
    """Build one hospital profile per cost report, with ownership, address, bed and resident counts, and revenue."""
    for cells, cell_mapping in (
        (texts, PROFILE_TEXT_CELLS),
        (numbers, PROFILE_NUMERIC_CELLS),
    ):
        reports = join_lookup(
            reports,
            pivot_cells(cells, REPORT_KEY, CELL_KEY, "value", cell_mapping),
            REPORT_KEY,
        )
    return reports.select(
        REPORT_KEY,
        col("prvdr_num").alias("cms_id"),
        "npi",
        col("prvdr_ctrl_type_cd").alias("ownership_code"),
        decode("prvdr_ctrl_type_cd", OWNERSHIP_TYPES, "unknown").alias(
            "ownership_type"
        ),
        *PROFILE_TEXT_CELLS,
        "hosp_bed_count",
        "ld_bed_count",
        (zeroifnull("hosp_bed_count") + zeroifnull("ld_bed_count")).alias(
            "total_bed_count"
        ),
        "resident_count",
        "total_revenue",
        "net_revenue",
    )
