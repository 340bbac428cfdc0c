"""Drug products and packs, resolved into components, dose forms, ingredients and strengths.

High-degree concepts, such as a common dose form or ingredient, are enriched once on the small side of a
join, so that product rows are joined on each hot key only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from pharmalake.functions.lists import collect_sorted_set, join_list_items
from pharmalake.operators.joins import join_lookup, union_all
from pharmalake.operators.ranking import nulls_last_sort_key
from pharmalake.plans.model import intermediate, staging
from pharmalake.sources.landed import rxnconso, rxnsat
from pharmalake.terminology.concepts import (
    BRAND_PRODUCT_TYPES,
    CLINICAL_PRODUCT_COLUMNS,
    CLINICAL_PRODUCT_TYPES,
    STATUS_FLAG_COLUMNS,
    INGREDIENT_FORM_TYPES,
    INGREDIENT_TYPES,
    RXNORM_VOCABULARY,
    select_clinical_products,
    concept_relations,
    concepts,
    filter_rxnorm_vocabulary,
    links,
    filter_by_term_type,
    role,
)
from pharmalake.terminology.ingredients import (
    STRENGTH_ATTRIBUTES,
    components,
    ingredient_components,
    with_strength_attributes,
)

PRODUCT_COLUMNS = (*CLINICAL_PRODUCT_COLUMNS, *STATUS_FLAG_COLUMNS)
COMPONENT_COLUMNS = ("component_rxcui", "component_name")
INGREDIENT_COLUMNS = ("ingredient_rxcui", "ingredient_name")
INGREDIENT_COMPONENT_COLUMNS = (
    "ingredient_component_rxcui",
    "ingredient_component_name",
)
STRENGTH_COLUMNS = ("strength_rxcui", "strength_name")
PRECISE_INGREDIENT_COLUMNS = ("precise_ingredient_rxcui", "precise_ingredient_name")
INGREDIENT_LIST_COLUMNS = (
    *COMPONENT_COLUMNS,
    "dose_form_name",
    *INGREDIENT_COLUMNS,
    "ingredient_tty",
    "ingredient_dose_form_name",
)


@intermediate(concepts, concept_relations)
def brand_product_components(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """Expand brand products and packs into components, each with its clinical equivalent and brand."""
    products = filter_by_term_type(concepts, *BRAND_PRODUCT_TYPES)
    drugs = filter_by_term_type(concepts, "SBD", "SCD")
    generics = links(relations, "tradename_of").toDF("component_rxcui", "generic_rxcui")
    brands = links(relations, "has_ingredient").toDF("component_rxcui", "brand_rxcui")
    clinical_rxcui = when(
        col("component_tty") == "SCD", col("component_rxcui")
    ).otherwise(col("generic_rxcui"))
    return (
        components(products, relations, "contains", drugs, "component")
        .join(generics, "component_rxcui", "left")
        .join(brands, "component_rxcui", "left")
        .select(
            *role("brand_product", "rxcui"),
            *COMPONENT_COLUMNS,
            "component_tty",
            clinical_rxcui.alias("clinical_component_rxcui"),
            "brand_rxcui",
            *STATUS_FLAG_COLUMNS,
        )
        .distinct()
    )


def _resolve_component_ingredients(
    atoms: DataFrame, concepts: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return each component's minimum multi-ingredient ID, else the minimum single-ingredient ID of its strengths."""
    single_ingredient_edges = links(
        relations, "has_ingredient", among=filter_by_term_type(concepts, "IN")
    ).toDF("target", "single")
    multi_ingredient_flags = atoms.selectExpr(
        "rxcui AS target", f"sab = '{RXNORM_VOCABULARY}' AND tty = 'MIN' AS is_multiple"
    )
    targets = (
        union_all([multi_ingredient_flags, single_ingredient_edges])
        .groupBy("target")
        .agg(F.max("is_multiple"), F.min("single"))
    )
    known_targets = targets.toDF("target", "is_multiple", "single").dropna(
        subset="is_multiple"
    )
    multi_ingredient_rxcui = F.min(
        when((col("rela") == "has_ingredients") & col("is_multiple"), col("target"))
    )
    single_ingredient_rxcui = F.min(when(col("rela") == "consists_of", col("single")))
    return (
        join_lookup(
            relations.filter(col("rela").isin("has_ingredients", "consists_of")),
            known_targets,
            "target",
            "inner",
        )
        .groupBy(col("source").alias("component_rxcui"))
        .agg(
            coalesce(multi_ingredient_rxcui, single_ingredient_rxcui).alias(
                "ingredient_rxcui"
            )
        )
    )


@intermediate(concepts, rxnconso, concept_relations)
def clinical_product_components(
    concepts: DataFrame, atoms: DataFrame, relations: DataFrame
) -> DataFrame:
    """Expand clinical products and packs into components with preferred ingredient, dose form and ingredient form.

    Components without an ingredient form are dropped.
    """
    products = filter_by_term_type(concepts, *CLINICAL_PRODUCT_TYPES)
    drugs = filter_by_term_type(concepts, "SCD")
    rxnorm_relations = filter_rxnorm_vocabulary(relations)
    dose_forms = links(rxnorm_relations, "has_dose_form").toDF(
        "component_rxcui", "dose_form_rxcui"
    )
    ingredient_forms = links(
        rxnorm_relations,
        "isa",
        among=filter_by_term_type(concepts, *INGREDIENT_FORM_TYPES),
    ).toDF("component_rxcui", "ingredient_dose_form_rxcui")
    product_components = components(
        products, relations, "contains", drugs, "component"
    ).join(ingredient_forms, "component_rxcui")
    return (
        join_lookup(
            product_components,
            _resolve_component_ingredients(atoms, concepts, relations),
            "component_rxcui",
        )
        .join(dose_forms, "component_rxcui", "left")
        .select(
            *role("clinical_product", "rxcui"),
            *COMPONENT_COLUMNS,
            "component_tty",
            *STATUS_FLAG_COLUMNS,
            when(col("component_tty") == "SCD", col("ingredient_rxcui")).alias(
                "ingredient_rxcui"
            ),
            "dose_form_rxcui",
            "ingredient_dose_form_rxcui",
        )
        .distinct()
    )


def _select_dose_forms(concepts: DataFrame) -> DataFrame:
    return filter_by_term_type(concepts, "DF").select(
        *role("dose_form", "rxcui", "name")
    )


@staging(concepts, clinical_product_components)
def described_components(concepts: DataFrame, parts: DataFrame) -> DataFrame:
    """Enrich clinical product components with dose form, ingredient and ingredient form names."""
    ingredients = filter_by_term_type(concepts, *INGREDIENT_TYPES).select(
        *role("ingredient", "rxcui", "name", "tty")
    )
    ingredient_forms = filter_by_term_type(concepts, *INGREDIENT_FORM_TYPES).select(
        *role("ingredient_dose_form", "rxcui", "name")
    )
    return (
        parts.join(_select_dose_forms(concepts), "dose_form_rxcui", "left")
        .join(ingredients, "ingredient_rxcui", "left")
        .join(ingredient_forms, "ingredient_dose_form_rxcui", "left")
        .select("clinical_product_rxcui", *INGREDIENT_LIST_COLUMNS)
    )


@staging(concepts, concept_relations)
def dose_form_groups(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """Join each dose form to its groups; the group columns are null if it has none."""
    memberships = links(filter_rxnorm_vocabulary(relations), "isa").toDF(
        "dose_form_rxcui", "dose_form_group_rxcui"
    )
    groups = filter_by_term_type(concepts, "DFG").select(
        *role("dose_form_group", "rxcui", "name")
    )
    forms_with_group_ids = _select_dose_forms(concepts).join(
        memberships, "dose_form_rxcui", "left"
    )
    return forms_with_group_ids.join(groups, "dose_form_group_rxcui", "left").select(
        *forms_with_group_ids.columns, "dose_form_group_name"
    )


@intermediate(concepts, dose_form_groups, clinical_product_components)
def clinical_product_dose_forms(
    concepts: DataFrame, forms: DataFrame, parts: DataFrame
) -> DataFrame:
    """Join each clinical product to its components' dose forms and dose form groups."""
    product_components = parts.selectExpr(
        "clinical_product_rxcui", *COMPONENT_COLUMNS, "dose_form_rxcui AS stated_form"
    )
    components_with_forms = product_components.join(
        forms, col("stated_form") == col("dose_form_rxcui"), "left"
    )
    return (
        select_clinical_products(concepts)
        .join(components_with_forms, "clinical_product_rxcui", "left")
        .select(*PRODUCT_COLUMNS, *COMPONENT_COLUMNS, *forms.columns)
        .distinct()
    )


@intermediate(concepts, described_components)
def clinical_product_ingredients(concepts: DataFrame, parts: DataFrame) -> DataFrame:
    """Aggregate components, dose forms and ingredients into parallel delimited lists, one row per clinical product."""
    items = parts.groupBy("clinical_product_rxcui").agg(
        collect_sorted_set(nulls_last_sort_key(*INGREDIENT_LIST_COLUMNS)).alias("items")
    )
    list_columns = (
        join_list_items(col("items")[name]).alias(name)
        for name in INGREDIENT_LIST_COLUMNS
    )
    products = select_clinical_products(concepts).distinct()
    return join_lookup(
        products,
        items.select("clinical_product_rxcui", *list_columns),
        "clinical_product_rxcui",
    )


@staging(concepts, clinical_product_components, ingredient_components)
def clinical_product_single_ingredients(
    concepts: DataFrame, parts: DataFrame, singles: DataFrame
) -> DataFrame:
    """Expand each clinical product into its components' single ingredients; the result may contain duplicates."""
    components_with_forms = parts.drop(*STATUS_FLAG_COLUMNS).join(
        _select_dose_forms(concepts), "dose_form_rxcui", "left"
    )
    enriched_components = join_lookup(
        components_with_forms,
        singles.select(*INGREDIENT_COLUMNS, *INGREDIENT_COMPONENT_COLUMNS),
        "ingredient_rxcui",
    )
    return (
        select_clinical_products(concepts)
        .join(enriched_components, "clinical_product_rxcui", "left")
        .select(
            *PRODUCT_COLUMNS,
            *COMPONENT_COLUMNS,
            "dose_form_name",
            *INGREDIENT_COLUMNS,
            *INGREDIENT_COMPONENT_COLUMNS,
        )
    )


@intermediate(concepts, concept_relations)
def component_strengths(concepts: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the strength of each single ingredient in a component, with its precise ingredient if any."""
    strength_to_ingredient = links(
        relations, "has_ingredient", among=filter_by_term_type(concepts, "IN")
    )
    strength_to_component = links(relations, "constitutes")
    precise_ingredients = filter_by_term_type(concepts, "PIN").select(
        *role("precise_ingredient", "rxcui", "name")
    )
    precise_ingredient_lookup = (
        links(relations, "precise_ingredient_of")
        .toDF("precise_ingredient_rxcui", "strength_rxcui")
        .join(precise_ingredients, "precise_ingredient_rxcui")
    )
    return (
        filter_by_term_type(concepts, "SCDC")
        .select(*role("strength", "rxcui", "name"))
        .join(
            strength_to_ingredient.toDF("strength_rxcui", "ingredient_component_rxcui"),
            "strength_rxcui",
        )
        .join(precise_ingredient_lookup, "strength_rxcui", "left")
        .join(
            strength_to_component.toDF("strength_rxcui", "component_rxcui"),
            "strength_rxcui",
        )
    )


def with_strengths(single_ingredients: DataFrame, strengths: DataFrame) -> DataFrame:
    """Left join `component_strengths` on component and single ingredient."""
    return single_ingredients.join(
        strengths, ["component_rxcui", "ingredient_component_rxcui"], "left"
    )


@intermediate(clinical_product_single_ingredients, component_strengths, rxnsat)
def clinical_product_strengths(
    singles: DataFrame, strengths: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Join each clinical product's single ingredients to their strengths and precise ingredients."""
    enriched_strengths = with_strength_attributes(
        strengths, attributes, "strength_rxcui"
    )
    return (
        with_strengths(singles, enriched_strengths)
        .select(
            *singles.columns,
            *STRENGTH_COLUMNS,
            *STRENGTH_ATTRIBUTES,
            *PRECISE_INGREDIENT_COLUMNS,
        )
        .distinct()
    )
