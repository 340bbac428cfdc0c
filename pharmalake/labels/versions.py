"""Change detection between consecutive versions of a label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    floor,
    isnull,
    lag,
    lead,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from pharmalake.functions.ndc import ndc11
from pharmalake.functions.numbers import parse_integer
from pharmalake.labels.documents import labels
from pharmalake.plans.model import intermediate

VERSIONS_PER_BLOCK = 1024


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Add the preceding version's `facts` as the `previous` column.

    To limit skew, versions are ordered within blocks, and only each block's first and last rows enter the set-wide
    window partition. Blocks are version number ranges; unnumbered labels are grouped by the date in the archive name.
    """
    block = struct(
        floor(col("version_number") / VERSIONS_PER_BLOCK),
        when(isnull("version_number"), substring("zip_file", 1, 8)),
    )
    order_cols = ("version_number", "zip_file")
    block_window, boundary_window = (
        Window.partitionBy("set_id", key).orderBy(*order_cols)
        for key in ("block", "inside_block")
    )
    is_interior = col("previous").isNotNull() & col("following").isNotNull()
    return (
        versions.withColumn("block", block)
        .withColumns(
            {
                "previous": lag("facts").over(block_window),
                "following": lead("zip_file").over(block_window),
            }
        )
        .withColumn("inside_block", when(is_interior, col("block")))
        .withColumn(
            "previous", coalesce("previous", lag("facts").over(boundary_window))
        )
    )


@intermediate(labels)
def label_version_changes(labels: DataFrame) -> DataFrame:
    """Return the package NDCs and establishments added and removed in each version after the first of its set."""
    establishments = F.filter(
        "organizations", lambda organization: organization.org_type == "Functioner"
    ).dun
    snapshot = struct(
        "zip_file",
        array_compact(transform("ndcs", ndc11)).alias("ndcs"),
        F.filter(establishments, lambda dun: dun != "").alias("establishments"),
        sha2("interaction_text", 256).alias("interactions"),
    )
    versions = labels.filter(col("set_id") != "").select(
        "zip_file",
        "set_id",
        parse_integer("version_number", "bigint").alias("version_number"),
        snapshot.alias("facts"),
    )
    current = col("facts")
    previous = col("previous")

    def build_diff_columns(field: str) -> list[Column]:
        operands = {"added": (current, previous), "removed": (previous, current)}
        return [
            sort_array(array_except(a[field], b[field])).alias(f"{change_type}_{field}")
            for change_type, (a, b) in operands.items()
        ]

    return (
        _with_previous_version(versions)
        .filter(previous.isNotNull())
        .select(
            *versions.columns[:3],
            previous.zip_file.alias("previous_zip_file"),
            *build_diff_columns("ndcs"),
            *build_diff_columns("establishments"),
            (~current.interactions.eqNullSafe(previous.interactions)).alias(
                "interaction_changed"
            ),
        )
    )
