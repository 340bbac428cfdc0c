"""The five levels of the Anatomical Therapeutic Chemical (ATC) classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, substring

from pharmalake.classification.memberships import class_memberships
from pharmalake.operators.joins import join_lookup
from pharmalake.plans.model import intermediate, mart
from pharmalake.sources.landed import rxnconso, rxnsat
from pharmalake.terminology.concepts import (
    PRODUCT_TYPES,
    concepts,
    filter_by_term_type,
    role,
)

# Code length for each ATC level. Every class code is prefixed with its parent's code.
CODE_LENGTHS = {1: 1, 2: 3, 3: 4, 4: 5, 5: 7}


def _level_column_names(max_level: int) -> list[str]:
    return [
        f"atc_{level}_{field}"
        for level in range(1, max_level + 1)
        for field in ("code", "name")
    ]


@intermediate(rxnconso, rxnsat)
def atc_hierarchy(atoms: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each level-5 class with its ingredient and ancestors, stopping at the first missing ancestor."""
    levels_by_code = (
        attributes.filter(
            (col("atn") == "ATC_LEVEL") & col("atv").isin(*map(str, CODE_LENGTHS))
        )
        .groupBy("code")
        .agg(collect_set("atv").alias("levels"))
    )
    class_atoms = atoms.filter((col("sab") == "ATC") & ~col("tty").startswith("RXN"))
    classes = join_lookup(class_atoms, levels_by_code, "code", "inner")

    def select_level(level: int, *extra_columns: Column) -> DataFrame:
        df = classes.filter(array_contains("levels", str(level))).withColumnRenamed(
            "str", "name"
        )
        return df.select(
            *role(f"atc_{level}", "code", "name"), *extra_columns
        ).distinct()

    def with_ancestors(df: DataFrame, level: int) -> DataFrame:
        if level == 1:
            return df
        parents = with_ancestors(select_level(level - 1), level - 1).withColumn(
            "parent", col(f"atc_{level - 1}_code")
        )
        children = df.withColumn(
            "parent", substring(f"atc_{level}_code", 1, CODE_LENGTHS[level - 1])
        )
        return join_lookup(children, parents, "parent").drop("parent")

    ingredients = select_level(5, *role("ingredient", "rxcui", "tty"))
    return with_ancestors(ingredients, 5).select(
        *_level_column_names(5), "ingredient_rxcui", "ingredient_tty"
    )


@mart(class_memberships, concepts, atc_hierarchy)
def product_atc_classes(
    memberships: DataFrame, concepts: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Map each product to its ATC classes at levels 1 to 4."""
    atc_memberships = memberships.filter(col("rela_source") == "ATCPROD").select(
        "rxcui", "class_id"
    )
    products = filter_by_term_type(concepts, *PRODUCT_TYPES).select(
        "rxcui", col("name").alias("rxnorm_description")
    )
    classes = (
        hierarchy.select(*_level_column_names(4))
        .distinct()
        .withColumn("class_id", col("atc_4_code"))
    )
    return (
        join_lookup(
            atc_memberships.join(products, "rxcui", "left"), classes, "class_id"
        )
        .drop("class_id")
        .distinct()
    )
