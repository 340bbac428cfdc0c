"""Drug class memberships of concepts, from the RxClass API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from pharmalake.functions.text import null_to_empty
from pharmalake.plans.model import intermediate, raw
from pharmalake.sources.landed import api_responses
from pharmalake.sources.responses import parse_json_responses
from pharmalake.terminology.concepts import concepts, role
from pharmalake.terminology.package_codes import ndc_attributes

MEMBERSHIP_RESPONSE_SCHEMA = """
    rxclassDrugInfoList struct<rxclassDrugInfo: array<struct<
        minConcept: struct<rxcui: string, name: string, tty: string>,
        rxclassMinConceptItem: struct<classId: string, className: string, classType: string>,
        rela: string,
        relaSource: string
    >>>
"""

# Sources that classify at the product level: therapeutic class, vaccine code, schedule and formulary class.
PRODUCT_CLASS_SOURCES = ("ATCPROD", "CDC", "RXNORM", "VA")


@raw(api_responses)
def class_memberships(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate concept-to-class memberships from RxClass responses."""
    field_paths = {
        "name": "minConcept.name",
        "tty": "minConcept.tty",
        "rela": "rela",
        "class_id": "rxclassMinConceptItem.classId",
        "class_name": "rxclassMinConceptItem.className",
        "class_type": "rxclassMinConceptItem.classType",
        "rela_source": "relaSource",
    }
    return (
        parse_json_responses(responses, "rxclass", MEMBERSHIP_RESPONSE_SCHEMA)
        .select(inline("rxclassDrugInfoList.rxclassDrugInfo"))
        .select(
            "minConcept.rxcui",
            *(null_to_empty(path).alias(name) for name, path in field_paths.items())
        )
        .distinct()
    )


@intermediate(ndc_attributes, concepts, class_memberships)
def ndc_classes(
    codes: DataFrame, concepts: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Map NDCs to their therapeutic class, vaccine code, controlled substance schedule and formulary class."""
    concept_ndcs = (
        codes.join(concepts.select("rxaui"), "rxaui", "left_semi")
        .select("rxcui", "ndc")
        .distinct()
    )
    classes = (
        memberships.filter(col("rela_source").isin(*PRODUCT_CLASS_SOURCES))
        .select("rxcui", "name", "rela_source", "class_id", "class_name")
        .distinct()
    )
    return concept_ndcs.join(classes, "rxcui").select(
        "rela_source",
        "ndc",
        *role("product", "rxcui", "name"),
        "class_id",
        "class_name"
    )
