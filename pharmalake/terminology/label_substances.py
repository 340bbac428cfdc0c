"""Substances declared on product labels, derived from RxNorm's atom-level relations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pharmalake.functions.ndc import product_ndc9
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.landed import rxnconso, rxnrel
from pharmalake.terminology.concepts import (
    STATUS_FLAG_COLUMNS,
    filter_by_term_type,
    status_flags,
)

LABEL_VOCABULARY = "MTHSPL"
ROLES = ("active_ingredient", "active_moiety", "inactive_ingredient")

LABEL_PRODUCT_COLUMNS = ("ndc9", "ndc", "product_rxcui", "product_name")
SUBSTANCE_COLUMNS = ("substance_unii", "substance_rxcui", "substance_name")


def _filter_label_atoms(atoms: DataFrame, tty: str) -> DataFrame:
    return filter_by_term_type(atoms, tty).filter(col("sab") == LABEL_VOCABULARY)


@staging(rxnconso)
def label_products(atoms: DataFrame) -> DataFrame:
    """Select the drug product (DP) atoms from the label vocabulary."""
    products = _filter_label_atoms(atoms, "DP").select(
        "rxaui", product_ndc9("code"), "code", "rxcui", "str", *status_flags()
    )
    return products.toDF("product_rxaui", *LABEL_PRODUCT_COLUMNS, *STATUS_FLAG_COLUMNS)


@staging(rxnconso)
def label_substances(atoms: DataFrame) -> DataFrame:
    """Select the substance (SU) atoms from the label vocabulary."""
    return (
        _filter_label_atoms(atoms, "SU")
        .select("rxaui", "code", "rxcui", "str")
        .toDF("substance_rxaui", *SUBSTANCE_COLUMNS)
    )


@intermediate(label_products, label_substances, rxnrel)
def label_product_substances(
    products: DataFrame,
    substances: DataFrame,
    relations: DataFrame,
    roles: tuple[str, ...] = ROLES,
) -> DataFrame:
    """Join label products to their active ingredients, active moieties and inactive ingredients."""
    return (
        relations.filter(col("rela").isin(*(f"has_{role}" for role in roles)))
        .selectExpr(
            "replace(rela, 'has_') AS role",
            "rxaui1 AS substance_rxaui",
            "rxaui2 AS product_rxaui",
        )
        .join(substances, "substance_rxaui")
        .join(products, "product_rxaui")
        .select(
            "role", *LABEL_PRODUCT_COLUMNS, *SUBSTANCE_COLUMNS, *STATUS_FLAG_COLUMNS
        )
        .distinct()
    )


@intermediate(label_products, label_substances, rxnrel)
def label_product_excipients(
    products: DataFrame, substances: DataFrame, relations: DataFrame
) -> DataFrame:
    """Join label products to their inactive ingredients."""
    return label_product_substances(
        products, substances, relations, roles=("inactive_ingredient",)
    ).drop("role")
