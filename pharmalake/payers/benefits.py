"""Drug plan benefit models: pharmacy networks, cost sharing and price markups."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_divide,
)

from pharmalake.functions.numbers import parse_integer, parse_number
from pharmalake.functions.text import decode
from pharmalake.operators.joins import join_lookup
from pharmalake.payers.release import (
    BENEFICIARY_COSTS,
    CHANNELS,
    COST_AMOUNT_FIELDS,
    NETWORKS,
    PLAN_KEY,
    PLAN_PRICES,
)
from pharmalake.plans.model import intermediate, staging
from pharmalake.pricing.history import PRICE, last_prices
from pharmalake.sources.delimited import with_rejects

# Code-to-label mappings for the beneficiary cost file.
COVERAGE_LEVELS = {0: "pre-deductible", 1: "initial coverage", 3: "catastrophic"}
DAYS_SUPPLY = {1: "30", 2: "90", 3: "other", 4: "60"}
COST_TYPES = {0: "not offered", 1: "copay", 2: "coinsurance"}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

NETWORK_TABLES = with_rejects(NETWORKS)

# Cost rules and prices are still worth analysing when their plan key is incomplete.
cost_rules = replace(BENEFICIARY_COSTS, required=()).table
negotiated_prices = replace(PLAN_PRICES, required=("contract_id",)).table


@intermediate(NETWORKS.table)
def plan_networks(network: DataFrame) -> DataFrame:
    """Summarize the size and composition of each plan's pharmacy network.

    Records are pre-aggregated by plan and pharmacy, which distributes a large plan across all tasks.
    """
    flags = {
        "pharmacies": lit(True),
        "preferred_retail": col("preferred_status_retail") == "Y",
        "mail_order": col("pharmacy_mail") == "Y",
        "in_area": col("in_area_flag") == "1",
    }
    has_pharmacy_number = col("pharmacy_number").isNotNull()
    return (
        network.withColumn("fee", parse_number("generic_dispensing_fee_30"))
        .groupBy(*PLAN_KEY, "pharmacy_number")
        .agg(
            count("*").alias("records"),
            count("fee").alias("fees"),
            F.sum("fee").alias("fee_total"),
            *(F.max(condition).alias(name) for name, condition in flags.items()),
        )
        .groupBy(*PLAN_KEY)
        .agg(
            F.sum("records").alias("record_count"),
            *(count_if(has_pharmacy_number & col(name)).alias(name) for name in flags),
            try_divide(F.sum("fee_total").cast("double"), F.sum("fees")).alias(
                "mean_generic_fee_30"
            ),
        )
    )


@staging(cost_rules)
def plan_cost_sharing(rules: DataFrame) -> DataFrame:
    """Stage drug plan cost-sharing rules, mapping codes to labels and parsing amounts for each pharmacy channel."""

    def decode_field(field: str, labels: dict[int, str]) -> list[Column]:
        return [
            parse_integer(field).alias(f"{field}_id"),
            decode(parse_integer(field), labels).alias(field),
        ]

    def build_channel_columns(channel: str) -> list[Column]:
        fields = (f"{prefix}_{channel}" for prefix in COST_AMOUNT_FIELDS)
        amounts = [
            parse_number(field, "decimal(14,2)").alias(field) for field in fields
        ]
        return decode_field(f"cost_type_{channel}", COST_TYPES) + amounts

    return rules.select(
        *PLAN_KEY,
        *decode_field("coverage_level", COVERAGE_LEVELS),
        parse_integer("tier").alias("tier"),
        *decode_field("days_supply", DAYS_SUPPLY),
        *(column for channel in CHANNELS for column in build_channel_columns(channel)),
        "tier_specialty_yn",
        "ded_applies_yn",
    )


@intermediate(negotiated_prices, last_prices)
def plan_markup_quantiles(costs: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the ratio of negotiated unit cost to acquisition price, per insurer."""
    quantiles = percentile_approx("markup", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_lookup(costs, prices.filter(col(PRICE) > 0), "ndc", "inner")
        .select(
            "contract_id",
            (parse_number("unit_cost") / col(PRICE).cast("double")).alias("markup"),
        )
        .groupBy("contract_id")
        .agg(count("markup").alias("price_count"), quantiles.alias("quantiles"))
        .filter(col("price_count") > 0)
        .select(
            "contract_id",
            "price_count",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
