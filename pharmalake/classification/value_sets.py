"""Value sets that define the populations of clinical quality measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_replace,
    substring_index,
)

from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.operators.paths import shortest_paths
from pharmalake.operators.ranking import min_row_per_key
from pharmalake.plans.model import raw, staging
from pharmalake.sources.delimited import Layout
from pharmalake.sources.landed import api_responses
from pharmalake.sources.responses import parse_json_responses, extract_xml_elements

VALUE_SET_RESPONSE_SCHEMA = """
    id string,
    name string,
    status string,
    version string,
    meta struct<lastUpdated: string>,
    compose struct<include: array<struct<
        system: string,
        valueSet: array<string>,
        concept: array<struct<code: string, display: string>>
    >>>
"""

SYSTEM_NAMES = Layout("system_names", ("uri", "name"))
UNKNOWN_SYSTEM = "Unknown System"


@staging(api_responses)
def latest_measure_versions(responses: DataFrame) -> DataFrame:
    """Return the latest version of each quality measure.

    The letters in a tag form the measure ID and the digits form the version. Versions are compared
    lexicographically, so '9' sorts after '12'.
    """
    return (
        extract_xml_elements(responses, "measure_tags", "value")
        .filter(col("text") != "")
        .groupBy(regexp_replace("text", r"\P{L}+", "").alias("measure_id"))
        .agg(F.max(regexp_replace("text", "[^0-9]+", "")).alias("version"))
        .withColumn("latest_tag", concat_ws("v", "measure_id", "version"))
    )


@raw(api_responses)
def value_set_includes(responses: DataFrame) -> DataFrame:
    """Return one row per `compose.include` entry: codes from one system, or references to other value sets."""
    return (
        parse_json_responses(responses, "value_set", VALUE_SET_RESPONSE_SCHEMA)
        .selectExpr(
            "id AS oid",
            "name AS value_set_name",
            "status",
            "version",
            "meta.lastUpdated AS last_updated",
            "inline(compose.include) AS (uri, member_sets, concepts)",
        )
        .filter(col("oid").isNotNull())
    )


@staging(api_responses, value_set_includes)
def reached_value_sets(responses: DataFrame, includes: DataFrame) -> DataFrame:
    """Return the value sets reachable from the search results, with their minimum `depth` and parent value set."""
    roots = extract_xml_elements(
        responses, "value_set_search", "DescribedValueSet"
    ).selectExpr("attributes.ID AS source")
    child_to_parent = (
        includes.select("oid", explode("member_sets").alias("address"))
        .select(
            substring_index("address", "/", -1).alias("source"),
            col("oid").alias("target"),
        )
        .distinct()
    )
    # Follow child-to-parent edges to a virtual node above all roots, so each value set gets a single distance.
    edges = tagged_union(
        "arrived", {False: child_to_parent, True: roots.withColumn("target", lit(""))}
    )
    depths = shortest_paths(edges).selectExpr("source AS oid", "hops - 1 AS depth")
    parents = (
        child_to_parent.join(depths, col("target") == col("oid"))
        .groupBy(col("source").alias("oid"), (col("depth") + 1).alias("depth"))
        .agg(F.min("target").alias("parent_oid"))
    )
    return depths.join(parents, ["oid", "depth"], "left")


@raw(value_set_includes, reached_value_sets, SYSTEM_NAMES.table)
def value_set_codes(
    includes: DataFrame, reached: DataFrame, systems: DataFrame
) -> DataFrame:
    """Expand reachable value sets into codes, keeping the minimum-depth row per value set name, code and display."""
    system_names = systems.groupBy("uri").agg(F.min("name").alias("system"))
    dedup_key = ["value_set_name", "code", "display"]
    codes = (
        join_lookup(includes.join(reached, "oid"), system_names, "uri")
        .fillna({"system": UNKNOWN_SYSTEM})
        .select("*", inline("concepts"))
        .select(
            *dedup_key,
            "system",
            "status",
            "version",
            "last_updated",
            "oid",
            "parent_oid",
            "depth"
        )
    )
    return min_row_per_key(
        codes,
        dedup_key,
        ["depth", "oid", "system", "status", "version", "last_updated"],
    )
