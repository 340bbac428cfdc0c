"""RxTerms, the vocabulary of short drug names for writing prescriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull

from pharmalake.functions.lists import null_to_empty_array, collect_sorted_set
from pharmalake.functions.text import null_to_empty
from pharmalake.operators.joins import join_lookup
from pharmalake.plans.model import staging
from pharmalake.sources.delimited import Layout, names, with_rejects

TERMS = Layout(
    "rxterms",
    names(
        """rxcui generic_rxcui tty full_name rxn_dose_form full_generic_name brand_name display_name route
        new_dose_form strength suppress_for display_name_synonym is_retired sxdg_rxcui sxdg_tty sxdg_name psn"""
    ),
    "|",
    quoted=False,
)
TERM_INGREDIENTS = Layout(
    "rxterms_ingredients", names("rxcui ingredient ing_rxcui"), "|", quoted=False
)

RAW_TABLES = with_rejects(TERMS, TERM_INGREDIENTS)


@staging(TERMS.table, TERM_INGREDIENTS.table)
def prescribing_terms(terms: DataFrame, term_ingredients: DataFrame) -> DataFrame:
    """Return drug names and strengths with their ingredients, excluding suppressed and retired terms."""
    active_terms = (
        terms.filter(isnull("suppress_for") & isnull("is_retired"))
        .select(
            "rxcui",
            col("display_name").alias("name"),
            col("display_name_synonym").alias("synonyms"),
            concat_ws(
                " ", null_to_empty("strength"), null_to_empty("new_dose_form")
            ).alias("strength"),
        )
        .distinct()
    )
    ingredients = term_ingredients.groupBy("rxcui").agg(
        collect_sorted_set("ingredient").alias("ingredients")
    )
    return join_lookup(active_terms, ingredients, "rxcui").withColumn(
        "ingredients", null_to_empty_array("ingredients")
    )
