"""A denormalized benefit table that joins the plan, formulary, price and cost-sharing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from pharmalake.functions.numbers import parse_integer, parse_number
from pharmalake.operators.joins import join_lookup
from pharmalake.payers.benefits import plan_cost_sharing
from pharmalake.payers.release import (
    CHANNELS,
    FORMULARIES,
    PLAN_KEY,
    PLAN_PRICES,
    PLANS,
)
from pharmalake.plans.model import intermediate
from pharmalake.terminology.concepts import PRODUCT_TYPES, concepts, filter_by_term_type

RESTRICTION_COLUMNS = ("quantity_limit_yn", "prior_authorization_yn", "step_therapy_yn")
COST_SHARING_COLUMNS = (
    "coverage_level",
    *(f"cost_{field}_{channel}" for channel in CHANNELS for field in ("type", "amt")),
)

# Many plans can share one formulary. The skew is in the join's output, which adaptive query execution can't
# detect, so each formulary is salted into this many buckets before the join.
FORMULARY_SALT_BUCKETS = 32


@intermediate(
    PLANS.table, FORMULARIES.table, PLAN_PRICES.table, plan_cost_sharing, concepts
)
def plan_drug_coverage(
    plans: DataFrame,
    formularies: DataFrame,
    prices: DataFrame,
    sharing: DataFrame,
    concepts: DataFrame,
) -> DataFrame:
    """Return each plan's covered drugs with their tier, restrictions, negotiated cost and member cost sharing.

    Each input is deduplicated before the joins, which avoids a shuffle to deduplicate the much larger result.
    """
    product_names = (
        filter_by_term_type(concepts, *PRODUCT_TYPES)
        .groupBy("rxcui")
        .agg(F.min("name").alias("product_name"))
    )
    tier = parse_integer("tier_level_value").alias("tier")
    formulary_drugs = formularies.select(
        "formulary_id", "rxcui", "ndc", tier, *RESTRICTION_COLUMNS
    )
    salt = pmod(F.hash("rxcui", "ndc"), lit(FORMULARY_SALT_BUCKETS))
    salted_drugs = join_lookup(
        formulary_drugs.distinct(), product_names, "rxcui"
    ).withColumn("slice", salt)
    all_salts = explode(sequence(lit(0), lit(FORMULARY_SALT_BUCKETS - 1)))
    salted_plans = (
        plans.select(*PLAN_KEY, "formulary_id")
        .distinct()
        .withColumn("slice", all_salts)
    )
    costs = prices.withColumn("unit_cost", parse_number("unit_cost")).distinct()
    rules = sharing.select(
        *PLAN_KEY, "tier", "days_supply", *COST_SHARING_COLUMNS
    ).distinct()
    drug_columns = (
        "formulary_id",
        "rxcui",
        "ndc",
        "product_name",
        "tier",
        *RESTRICTION_COLUMNS,
    )
    return (
        salted_plans.join(salted_drugs, ["formulary_id", "slice"])
        .join(costs, [*PLAN_KEY, "ndc"], "left")
        .join(rules, [*PLAN_KEY, "tier", "days_supply"], "left")
        .select(
            *PLAN_KEY, *drug_columns, "days_supply", "unit_cost", *COST_SHARING_COLUMNS
        )
    )
