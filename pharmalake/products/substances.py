"""The UNII substance registry and the inactive ingredients (excipients) that patients may need to avoid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pharmalake.functions.lists import collect_sorted_set, join_list_items
from pharmalake.functions.ndc import ndc9
from pharmalake.operators.joins import join_lookup
from pharmalake.plans.model import intermediate, mart, staging
from pharmalake.products.lookups import DYES, GLUTEN_SOURCES, PRESERVATIVES
from pharmalake.sources.delimited import Layout, names, with_rejects
from pharmalake.terminology.concepts import STATUS_FLAG_COLUMNS
from pharmalake.terminology.label_substances import (
    LABEL_PRODUCT_COLUMNS,
    label_product_excipients,
)
from pharmalake.terminology.package_codes import all_source_ndc_products

REGISTRY = Layout(
    "unii",
    names(
        """unii display_name rn ec ncit rxcui pubchem epa_comptox smsid catalogue_of_life itis ncbi plants powo
        grin mpns inn_id usan_id mf inchikey smiles ingredient_type substance_type uuid dailymed"""
    ),
    "\t",
    required=("unii",),
)
REGISTRY_TABLES = with_rejects(REGISTRY)

# Placeholder UNII for a substance that a label identifies only by name.
NO_CODE = "NOCODE"
SUBSTANCE_KEY = ["substance_unii", "substance_rxcui"]


def _flag_listed_substances(
    substances: DataFrame, join_key: str, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add a flag that is true where the join key appears in the lookup's first column, and null otherwise."""
    flagged_keys = (
        lookup.select(col(lookup.columns[0]).alias(join_key))
        .distinct()
        .withColumn(flag_column, lit(True))
    )
    return join_lookup(substances, flagged_keys, join_key)


@staging(REGISTRY.table, GLUTEN_SOURCES.table, DYES.table)
def registered_substances(
    registry: DataFrame, gluten_sources: DataFrame, dyes: DataFrame
) -> DataFrame:
    """Return the registry's substances with their main identifiers and gluten and dye flags."""
    substances = registry.select(
        "unii", "display_name", "rxcui", "pubchem", "rn", "ncit", "ncbi", "dailymed"
    )
    return _flag_listed_substances(
        _flag_listed_substances(substances, "unii", gluten_sources, "is_gluten"),
        "unii",
        dyes,
        "is_dye",
    )


def _build_registry_lookup(registry: DataFrame, preservatives: DataFrame) -> DataFrame:
    """Map each `identifier` to its distinct registry entries. `found_by` is the identifier type: UNII or RxCUI."""
    column_mapping = {
        "unii": "fda_unii_code",
        "display_name": "fda_unii_display_name",
        "pubchem": "pubchem_id",
    }
    entries = (
        _flag_listed_substances(registry, "rn", preservatives, "is_preservative")
        .withColumnsRenamed(column_mapping)
        .groupBy(*column_mapping.values())
        .agg(F.max("is_preservative").cast("int").alias("preservative"))
    )
    identifiers = registry.unpivot(
        col("unii").alias("fda_unii_code"), ["unii", "rxcui"], "found_by", "identifier"
    )
    return identifiers.distinct().join(entries, "fda_unii_code", "left")


@mart(label_product_excipients, REGISTRY.table, PRESERVATIVES.table)
def product_excipients(
    excipients: DataFrame, registry: DataFrame, preservatives: DataFrame
) -> DataFrame:
    """Join each label product's inactive ingredients to the registry and flag preservatives.

    Substances without a UNII are looked up by RxCUI.
    """
    group_keys = ("ndc9", "ndc", "product_rxcui", *SUBSTANCE_KEY, *STATUS_FLAG_COLUMNS)
    name_columns = ("product_name", "substance_name")
    is_uncoded = col("substance_unii") == NO_CODE
    return (
        excipients.groupBy(*group_keys)
        .agg(
            *(
                join_list_items(collect_sorted_set(name)).alias(name)
                for name in name_columns
            )
        )
        .withColumn("found_by", when(is_uncoded, "rxcui").otherwise("unii"))
        .withColumn(
            "identifier",
            when(is_uncoded, col("substance_rxcui")).otherwise(col("substance_unii")),
        )
        .join(
            _build_registry_lookup(registry, preservatives),
            ["found_by", "identifier"],
            "left",
        )
        .select(
            *group_keys,
            "fda_unii_code",
            "fda_unii_display_name",
            "pubchem_id",
            *name_columns,
            "preservative",
        )
    )


@intermediate(label_product_excipients, registered_substances, all_source_ndc_products)
def ndc_gluten_dye_flags(
    excipients: DataFrame, substances: DataFrame, packages: DataFrame
) -> DataFrame:
    """Flag and count the gluten sources and dyes among the inactive ingredients of each NDC's product."""
    flagged_substances = (
        substances.filter(col("is_gluten") | col("is_dye"))
        .selectExpr("unii AS substance_unii", "is_gluten", "is_dye")
        .distinct()
    )
    agg_exprs = (
        agg_expr
        for category in ("gluten", "dye")
        for agg_expr in (
            F.max(f"is_{category}").alias(f"has_{category}"),
            F.sum(col(f"is_{category}").cast("int")).alias(f"{category}_count"),
        )
    )
    products = (
        join_lookup(excipients, flagged_substances, "substance_unii")
        .groupBy(*LABEL_PRODUCT_COLUMNS)
        .agg(*agg_exprs)
    )
    ndcs = packages.select("ndc11").distinct().withColumn("ndc9", ndc9("ndc11"))
    return products.join(ndcs, "ndc9", "left").select("ndc11", *products.columns)
