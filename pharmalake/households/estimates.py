"""Population estimates from the weighted sample of prescription fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    sqrt,
    var_pop,
    zeroifnull,
)

from pharmalake.functions.numbers import parse_number
from pharmalake.households.fills import MAIN_FIELDS, PERSON_ID_COLUMN, meps_medicines
from pharmalake.operators.joins import join_lookup, union_all
from pharmalake.plans.model import intermediate
from pharmalake.terminology.ingredients import ingredient_components
from pharmalake.terminology.package_codes import ndc_to_product
from pharmalake.terminology.products import clinical_product_components

STRATUM = "varstr"
UNIT = "varpsu"
INGREDIENT = "ingredient_rxcui"


@intermediate(
    meps_medicines, ndc_to_product, clinical_product_components, ingredient_components
)
def ingredient_fills(
    fills: DataFrame, packages: DataFrame, parts: DataFrame, singles: DataFrame
) -> DataFrame:
    """One row per distinct weighted fill and single ingredient. Unmatched fills appear once with a null ingredient."""
    ndc_ingredients = (
        parts.join(singles, "ingredient_rxcui")
        .join(packages, "clinical_product_rxcui")
        .select(
            col("ndc").alias("rxndc"),
            col("ingredient_component_rxcui").alias(INGREDIENT),
        )
        .distinct()
    )
    weight = parse_number("perwt18f")
    amount_paid = greatest(parse_number("rxxp18x"), lit(0.0))
    valid_fills = (
        fills.select(PERSON_ID_COLUMN, *MAIN_FIELDS)
        .dropna(subset=[PERSON_ID_COLUMN, STRATUM, UNIT])
        .filter(weight > 0)
        .distinct()
    )
    return valid_fills.join(ndc_ingredients, "rxndc", "left").select(
        INGREDIENT,
        PERSON_ID_COLUMN,
        STRATUM,
        UNIT,
        weight.alias("weight"),
        (weight * amount_paid).alias("spending"),
    )


def _stratum_variances(fills: DataFrame) -> DataFrame:
    """Compute each stratum's contribution to ingredient spending variance from primary sampling unit (PSU) totals.

    PSUs without the ingredient have a total of 0. They are included via the PSU count, not materialized as rows.
    """
    psu_counts = (
        fills.groupBy(STRATUM).agg(count_distinct(UNIT).alias("n")).filter("n > 1")
    )
    stratum_stats = (
        fills.groupBy(INGREDIENT, STRATUM, UNIT)
        .agg(F.sum("spending").alias("total"))
        .groupBy(INGREDIENT, STRATUM)
        .agg(
            count("*").alias("k"),
            avg("total").alias("mean"),
            var_pop("total").alias("spread"),
        )
    )
    squared_deviations = "k * spread + k * (n - k) / n * mean * mean"
    return join_lookup(stratum_stats, psu_counts, STRATUM, "inner").selectExpr(
        INGREDIENT, f"n / (n - 1) * ({squared_deviations}) AS variance"
    )


@intermediate(ingredient_fills)
def ingredient_estimates(fills: DataFrame) -> DataFrame:
    """Population estimates of fills, users and spending (with its design-based standard error) per ingredient."""
    person_totals = fills.groupBy(INGREDIENT, PERSON_ID_COLUMN).agg(
        count("*").alias("sample_fills"),
        F.sum("weight").alias("estimated_fills"),
        F.max("weight").alias("estimated_users"),
        F.sum("spending").alias("estimated_spending"),
    )
    sums = (F.sum(name).alias(name) for name in person_totals.columns[2:])
    standard_error = sqrt(zeroifnull(F.sum("variance"))).alias("spending_se")
    return (
        union_all([person_totals, _stratum_variances(fills)])
        .groupBy(INGREDIENT)
        .agg(*sums, standard_error)
    )
