"""Models for the labelers, manufacturers and repackagers named on labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    size,
    when,
)

from pharmalake.functions.lists import explode_with_position
from pharmalake.labels.documents import labels
from pharmalake.labels.packages import LABEL_KEY
from pharmalake.operators.paths import resolve_terminal_nodes
from pharmalake.plans.model import intermediate, staging

ORGANIZATION_COUNTS = {
    "functioner_count": "Functioner",
    "labeler_count": "Labeler",
    "repacker_count": "Repacker",
}


@staging(labels)
def label_texts(labels: DataFrame) -> DataFrame:
    """Return each label's drug-interaction text and longest manufacturer statement."""
    return labels.select(*LABEL_KEY, "interaction_text", "organization_text")


def _explode_organizations(labels: DataFrame) -> DataFrame:
    return explode_with_position(labels, "organizations", "org_no", "org").select(
        *LABEL_KEY, "org_no", "org.*"
    )


@staging(labels)
def label_organizations(labels: DataFrame) -> DataFrame:
    """Return each label's labeler or repacker and its establishments (type 'Functioner')."""
    return _explode_organizations(labels).drop("acts")


@staging(labels)
def label_establishment_items(labels: DataFrame) -> DataFrame:
    """Return each establishment's activities and their products. Acts with the same code form one activity."""
    activities = _explode_organizations(labels).select(
        "*", explode(array_distinct(array_compact("acts.code"))).alias("activity_code")
    )
    matching_acts = F.filter("acts", lambda act: act["code"] == col("activity_code"))
    return activities.withColumn("acts", matching_acts).select(
        *LABEL_KEY,
        "org_no",
        "dun",
        "activity_code",
        col("acts")[0]["name"].alias("activity"),
        explode_outer(flatten("acts.items")).alias("item"),
    )


def _count_organizations(org_type: str) -> Column:
    return size(
        F.filter(
            "organizations", lambda organization: organization["org_type"] == org_type
        )
    )


@intermediate(labels)
def label_organization_metrics(labels: DataFrame) -> DataFrame:
    """Count organizations across all versions of a label set, repeating the totals for each of its market statuses."""
    counts_by_status = labels.groupBy("set_id", "market_status").agg(
        *(
            F.sum(_count_organizations(org_type)).alias(name)
            for name, org_type in ORGANIZATION_COUNTS.items()
        ),
        count("organization_text").alias("statements"),
    )
    # Versions are already aggregated, so each window partition has only one row per market status.
    set_window = Window.partitionBy("set_id")
    totals = (
        counts_by_status.withColumns(
            {
                name: F.sum(name).over(set_window)
                for name in (*ORGANIZATION_COUNTS, "statements")
            }
        )
        .withColumn("row_count", expr(" + ".join(ORGANIZATION_COUNTS)))
        .filter(col("row_count") > 0)
    )
    labeler_only = (col("labeler_count") == 1) & (col("functioner_count") == 0)
    return totals.select(
        "set_id",
        "market_status",
        *ORGANIZATION_COUNTS,
        when(col("statements") > 0, "Yes").otherwise("").alias("organization_text"),
        when(labeler_only, "yes").otherwise("").alias("labeler_only"),
        "row_count",
    )


@intermediate(labels)
def repackager_origins(labels: DataFrame) -> DataFrame:
    """Resolve each repackaged product to its original products by following its repackaging chains."""
    edges = labels.select(inline("repackagings").alias("source", "target")).dropna()
    return resolve_terminal_nodes(edges).toDF("product_ndc", "origin_ndc", "hops")
