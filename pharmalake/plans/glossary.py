"""Column descriptions for the marts. A column name has the same definition in every mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pharmalake.plans.model import Model
from pharmalake.sources.constants import constant_rows

COLUMN_DESCRIPTIONS = {
    # Packages
    "ndc": "National Drug Code, as its source writes it.",
    "ndc9": "Labeler and product segments of the code, in nine digits.",
    "ndc10": "The code without its dashes.",
    "ndc11": "The code in eleven digits; null if its shape is ambiguous.",
    "outer_ndc": "Code of the package whose description mentions the other code.",
    "outer_ndc11": "The outer code in eleven digits.",
    "ndc_line": "Position of the mention in the description, from 1.",
    "packagedescription": "The directory's text about the package and what it holds.",
    "outermost_unit": "The container that is sold.",
    "innermost_unit": "The unit in which the contents are measured.",
    "total_product": "Number of innermost units in the whole package.",
    "gtin14": "Fourteen-digit barcode number, with check digit.",
    "gtin12": "Twelve-digit (UPC-A) barcode number, with check digit.",
    "gs1_company_prefix": "The labeler's barcode prefix.",
    "product_startmarketingdate": "First day on which the product was marketed, as yyyyMMdd.",
    "package_startmarketingdate": "First day on which the package was marketed, as yyyyMMdd.",
    "fda_description": "Name, strength, form and brand according to the package directories.",
    "rxnorm_description": "Name of the product in the terminology.",
    "rxnorm_historical_ndcs": "1 if the terminology's history has the code, else 0.",
    "rxnorm_ndcs": "1 if the current terminology has the code, else 0.",
    "fda_ndc_ndcs": "1 if the directory of finished drugs has the code, else 0.",
    "fda_excluded_ndcs": "1 if the directory of excluded drugs has the code, else 0.",
    "fda_unfinished_ndcs": "1 if the directory of unfinished drugs has the code, else 0.",
    # Labels
    "set_id": "Identifier that all versions of a label share.",
    "image_file": "File name of the package picture.",
    "image_url": "Address of the package picture.",
    "label_url": "Address of the label.",
    # Concepts
    "rxcui": "Concept id of the product.",
    "active": "Whether the terminology still uses the entry.",
    "prescribable": "Whether the entry belongs to the currently prescribable content.",
    **{
        f"{role}_{field}": f"{field_label} of the {concept}."
        for role, concept in {
            "product": "drug product",
            "clinical_product": "product without its brand",
            "ndc_product": "product to which the package belongs",
            "via_ingredient": "ingredient that links the product to the disease",
            "substance": "inactive ingredient",
        }.items()
        for field, field_label in {
            "rxcui": "Concept id",
            "name": "Name",
            "tty": "Term type",
        }.items()
    },
    "prescribable_name": "Name of the product for use on prescriptions.",
    "brand_vs_generic": "'brand' or 'generic'.",
    "brand_name": "The brand in the product's name.",
    "ingredient_name": "Ingredient of each component, separated by ' | '.",
    "dose_form_name": "Dose form of each component, separated by ' | '.",
    "ingredient_dose_form_name": "Ingredient and dose form of each component, separated by ' | '.",
    "strength_name": "Strength of the product.",
    "synonym": "Another name of the product.",
    "source": "Who uses the name: RXNORM, NADAC or FDA.",
    # Substances
    "substance_unii": "Substance code as the label gives it, or NOCODE.",
    "fda_unii_code": "Substance code in the registry.",
    "fda_unii_display_name": "Name of the substance in the registry.",
    "pubchem_id": "PubChem id of the substance.",
    "preservative": "1 if the substance is a listed preservative, else null.",
    # Classes
    **{
        f"atc_{level}_{field}": f"{field.capitalize()} of the therapeutic class on level {level}."
        for level in range(1, 5)
        for field in ("code", "name")
    },
    "rela": "How the ingredient relates to the class, such as may_treat.",
    "rela_source": "Vocabulary that states the relation.",
    "class_id": "MeSH heading of the class.",
    "class_name": "Name of the class.",
    "class_type": "Kind of class.",
    "disease_id": "Code of the disease.",
    "disease_source": "Code system of the disease code.",
    "disease_name": "Name of the disease in that system.",
    # Prices
    "start_date": "First day on which the acquisition price held.",
    "end_date": "Last day on which the acquisition price held.",
    "nadac_description": "Name of the drug in the newest price release that lists it.",
    "nadac_per_unit": "What pharmacies pay per unit, in dollars.",
    "nadac_per_pack": "What pharmacies pay for the whole package, in dollars.",
    "retail_description": "Name of the drug in the retail price list.",
    "retail_per_unit": "Retail price per unit, as published.",
    "retail_per_billing_unit": "Retail price per billing unit, as published.",
    "retail_per_pack": "Pack size times the retail price per unit, in dollars.",
    "retail_per_billing_pack": "Pack size times the retail price per billing unit, in dollars.",
    "pack_size": "Number of units of measure in the whole package.",
    "unit_of_measure": "The unit in which the contents are measured.",
    "saleable_unit": "The container that is sold.",
    "fda_package_description": "The directory's text about the package and what it holds.",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach the descriptions as column comments, which Spark stores in Parquet files and shows in DESCRIBE."""
    return df.select(
        *(
            col(name).alias(
                name, metadata={"comment": COLUMN_DESCRIPTIONS.get(name, "")}
            )
            for name in df.columns
        )
    )


def build_data_dictionary(
    spark: SparkSession, marts: Mapping[Model, DataFrame]
) -> DataFrame:
    """Build a data dictionary with one row per mart column."""
    entries = [
        (
            model.name,
            model.description,
            position,
            name,
            data_type,
            COLUMN_DESCRIPTIONS.get(name),
        )
        for model, df in marts.items()
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    schema = "mart string, mart_description string, position int, column string, type string, description string"
    return constant_rows(spark, entries, schema)
