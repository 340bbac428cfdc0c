"""Historical NDC-to-product mappings and replacements for retired concepts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lit, size, struct, when

from pharmalake.functions.text import extract_first_group
from pharmalake.operators.joins import join_lookup
from pharmalake.operators.paths import resolve_terminal_nodes
from pharmalake.operators.ranking import unique_value_or_null
from pharmalake.plans.model import intermediate, raw, staging
from pharmalake.sources.delimited import Layout, names
from pharmalake.sources.landed import api_responses, rxnconso
from pharmalake.sources.responses import parse_json_responses

HISTORY_RESPONSE_SCHEMA = """
    historicalNdcConcept struct<historicalNdcTime: array<struct<
        status: string,
        rxcui: string,
        ndcTime: array<struct<ndc: array<string>, startDate: string, endDate: string>>
    >>>
"""

RETIREMENTS = Layout(
    "rxncui",
    names("cui1 ver_start ver_end cardinality cui2 blank"),
    "|",
    quoted=False,
    header_line=0,
)


@raw(api_responses)
def ndc_history(responses: DataFrame) -> DataFrame:
    """Flatten API responses into the periods during which an NDC, or a list of NDCs, mapped to a product."""
    codes = col("ndc")
    return (
        parse_json_responses(responses, "ndc_history", HISTORY_RESPONSE_SCHEMA)
        .select(
            extract_first_group("url", "rxcui/([0-9]+)/").alias("asked"),
            "historicalNdcConcept.*",
        )
        .select("asked", inline("historicalNdcTime"))
        .select("asked", "status", "rxcui", inline("ndcTime"))
        .select(
            when(size(codes) == 1, codes[0]).alias("ndc"),
            when(size(codes) > 1, codes).alias("ndc_list"),
            col("startDate").alias("start_date"),
            col("endDate").alias("end_date"),
            "status",
            col("rxcui").alias("related_rxcui"),
            col("asked").alias("rxcui"),
        )
        .distinct()
    )


@intermediate(ndc_history)
def historical_ndcs(history: DataFrame) -> DataFrame:
    """Return one row per historical NDC with its `latest` period, which is null if ambiguous.

    The period is ambiguous if several periods tie for the latest end date, or if any has a null end date.
    """
    has_product = col("rxcui").isNotNull()
    period = when(
        has_product,
        struct("rxcui", "start_date", "end_date", "status", "related_rxcui"),
    )
    periods_by_end_date = (
        history.filter(col("ndc").isNotNull())
        .groupBy("ndc", "end_date")
        .agg(
            F.max(has_product).alias("has_product"),
            unique_value_or_null(period).alias("period"),
        )
    )
    latest = F.max(struct("has_product", isnull("end_date"), "end_date", "period"))
    return periods_by_end_date.groupBy("ndc").agg(
        when(latest["end_date"].isNotNull(), latest["period"]).alias("latest")
    )


@staging(historical_ndcs)
def latest_historical_ndcs(codes: DataFrame) -> DataFrame:
    """Return the latest product for each historical NDC, excluding ambiguous NDCs."""
    return codes.filter(col("latest").isNotNull()).select("ndc", "latest.*")


@intermediate(RETIREMENTS.table, rxnconso)
def retired_concept_resolution(retirements: DataFrame, atoms: DataFrame) -> DataFrame:
    """Resolve each retired RXCUI to its final replacements, following merges and splits transitively."""
    successor_edges = retirements.filter(col("cui1").isNotNull()).selectExpr(
        "cui1 AS source", "cui2 AS target"
    )
    release_rxcuis = (
        atoms.selectExpr("rxcui AS target").distinct().withColumn("released", lit(True))
    )
    return join_lookup(
        resolve_terminal_nodes(successor_edges), release_rxcuis, "target"
    ).selectExpr(
        "source AS retired_rxcui",
        "target AS current_rxcui",
        "hops",
        "released IS NOT NULL AS in_release",
    )
