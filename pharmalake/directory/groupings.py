"""QUMI codes, which group interchangeable packages."""

from pyspark.sql import DataFrame

from pharmalake.functions.ndc import ndc11
from pharmalake.plans.model import staging
from pharmalake.sources.delimited import Layout, names, with_rejects

GROUPINGS = Layout(
    "qumi",
    names(
        """ndc rxcui qumi_code package_count supplier description dosage_form dosage_route strength measure anda
        generic_description dea"""
    ),
)
GROUPING_TABLES = with_rejects(GROUPINGS)


@staging(GROUPINGS.table)
def interchangeable_packages(groupings: DataFrame) -> DataFrame:
    """QUMI package groupings with normalized 11-digit NDCs."""
    return groupings.select(ndc11("ndc").alias("ndc11"), "*")
