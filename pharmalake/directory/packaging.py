"""Package descriptions such as '10 VIAL in 1 CARTON (0002-1234-01) / 5 mL in 1 VIAL'.

A description is parsed into an array of its packaging levels. Totals and outer and inner units are then
array functions, which need no shuffle beyond the one that removes repeated descriptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from pharmalake.functions.lists import evaluate_once, explode_with_position
from pharmalake.functions.ndc import ndc11
from pharmalake.functions.numbers import parse_number, array_product
from pharmalake.functions.text import extract_first_group
from pharmalake.plans.model import intermediate, mart, staging
from pharmalake.sources.landed import ndc_package

PACKAGE_KEY = ("ndc11", "packagedescription")


def _split_packaging_levels(description: Column) -> Column:
    """Split a description into packaging levels. A '/' after the first '*' belongs to a kit item and is kept."""
    before_kit = substring_index(description, "*", 1)
    kit_text = substr(description, length(before_kit) + 1)
    delimited = concat(replace(before_kit, lit("/"), lit("|")), kit_text)
    return transform(split(delimited, r"\|", -1), lambda level: trim(level))


def _parse_quantities(level: Column) -> Column:
    """Parse '<inner> in <outer> (<code>)' into a struct of the text and each quantity's amount and unit."""
    inner = split(trim(regexp_extract(level, r"(?s)\A(.*) in ", 1)), " ", 2)
    outer = split(trim(regexp_extract(level, r" in ([^(]*)", 1)), " ", 2)
    return struct(level.alias("text"), inner.alias("inner"), outer.alias("outer"))


def _build_component(quantities: Column) -> Column:
    fields = [quantities["text"].alias("component_text")]
    for side in ("inner", "outer"):
        amount = quantities[side][0]
        unit = get(quantities[side], 1)
        fields += [
            when(unit.isNotNull(), parse_number(amount)).alias(f"{side}_value"),
            unit.alias(f"{side}_unit"),
        ]
    return struct(*fields)


@staging(ndc_package)
def package_descriptions(packages: DataFrame) -> DataFrame:
    """Distinct package descriptions per NDC across all listings."""
    with_description = packages.filter(col("packagedescription") != "")
    return with_description.select(
        evaluate_once(ndc11("ndcpackagecode")).alias("ndc11"), "packagedescription"
    ).distinct()


@staging(package_descriptions)
def parsed_packaging(descriptions: DataFrame) -> DataFrame:
    """Each description with its parsed `components`, outermost first, and the total package quantity."""
    components = transform(
        transform(
            _split_packaging_levels(col("packagedescription")), _parse_quantities
        ),
        _build_component,
    )
    sizes = transform(
        "components", lambda level: level["inner_value"] * level["outer_value"]
    )
    total = when(
        col("ndc11").isNotNull(), array_product(F.filter(sizes, lambda size: size > 0))
    )
    return descriptions.withColumn("components", evaluate_once(components)).withColumn(
        "total_product", total
    )


@intermediate(parsed_packaging)
def packaging_components(packaging: DataFrame) -> DataFrame:
    """One row per packaging level, with its amounts, units and container NDC."""
    container_ndc = trim(extract_first_group("component_text", r"(?s)\A[^(]*+\((.*)\)"))
    levels = explode_with_position(packaging, "components", "component_line", "level")
    return (
        levels.select(*PACKAGE_KEY, "component_line", "level.*", "total_product")
        .withColumn("outer_ndc", container_ndc)
        .select(
            *PACKAGE_KEY,
            "component_line",
            "component_text",
            "inner_value",
            "inner_unit",
            "outer_value",
            "outer_unit",
            "outer_ndc",
            ndc11("outer_ndc").alias("outer_ndc11"),
            "total_product",
        )
    )


@intermediate(package_descriptions)
def packaging_kit_parts(descriptions: DataFrame) -> DataFrame:
    """Kit levels exploded into '*'-delimited parts and each part's '/'-delimited packaging levels."""
    kits = descriptions.filter(col("packagedescription").contains("*"))
    levels = explode_with_position(
        kits,
        _split_packaging_levels(col("packagedescription")),
        "component_line",
        "level",
    )
    kit_levels = levels.filter(col("level").contains("*"))
    parts = explode_with_position(
        kit_levels, split("level", r"\*", -1), "part_line", "part"
    )
    subparts = when(col("part").contains("/"), split("part", "/", -1))
    return explode_with_position(
        parts, subparts, "subpart_line", "subpart", keep_empty=True
    ).select(
        *PACKAGE_KEY,
        "component_line",
        "part_line",
        trim("part").alias("part_text"),
        "subpart_line",
        trim("subpart").alias("subpart_text"),
    )


@mart(parsed_packaging)
def pack_size(packaging: DataFrame) -> DataFrame:
    """The total quantity, saleable unit and unit of measure of each package."""
    innermost_unit = element_at("components", -1)["inner_unit"]
    return packaging.filter(col("ndc11").isNotNull()).select(
        *PACKAGE_KEY,
        col("components")[0]["outer_unit"].alias("outermost_unit"),
        "total_product",
        when(innermost_unit.contains("KIT "), "KIT")
        .otherwise(innermost_unit)
        .alias("innermost_unit"),
    )
