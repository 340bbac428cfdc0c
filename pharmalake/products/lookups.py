"""Small lookup tables: pharmacy terms, counties and three excipient categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from pharmalake.operators.joins import union_all
from pharmalake.plans.model import staging
from pharmalake.sources.delimited import Layout, names
from pharmalake.sources.landed import landed_lines

PHARMACY_TERMS = Layout(
    "ncpdp",
    names(
        """ncit_subset_code ncpdp_subset_preferred_term ncit_code ncpdp_preferred_term ncpdp_synonym
        ncit_preferred_term nci_definition"""
    ),
    "\t",
)
COUNTIES = Layout(
    "fips",
    names(
        "fipscounty countyname_fips state cbsa_code cbsa_name ssa_code state_name countyname_rate"
    ),
)
GLUTEN_SOURCES = Layout("gluten_list", names("fda_unii_code fda_unii_display_name"))
DYES = Layout("dye_list", names("fda_unii_code fda_unii_display_name"))
PRESERVATIVES = Layout("preservative_list", names("cas_rn usp_product_name"))

LOOKUP_LISTS = (PHARMACY_TERMS, COUNTIES, GLUTEN_SOURCES, DYES, PRESERVATIVES)
LOOKUP_TABLES = tuple(layout.table for layout in LOOKUP_LISTS)


@staging(landed_lines)
def lookup_list_lines(lines: DataFrame) -> DataFrame:
    """Validate every lookup file line, returning an `accepted` flag and the parsed `fields` of accepted lines."""
    is_accepted = isnull("problem")
    return union_all(
        layout.check(layout.body(lines))
        .withColumns(
            {"accepted": is_accepted, "fields": when(is_accepted, layout.values())}
        )
        .select("file_name", "line_no", "dataset", "accepted", "fields")
        for layout in LOOKUP_LISTS
    )
