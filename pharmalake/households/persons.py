"""Load the MEPS person file, whose schema has well over a thousand fields and changes each year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pharmalake.functions.lists import null_to_empty_array, collect_sorted_set
from pharmalake.functions.numbers import parse_number
from pharmalake.households.fills import LINE_KEY
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model, staging
from pharmalake.sources.constants import constant_rows
from pharmalake.sources.fixed_width import Field, parse_fixed_width

# States in each of the four census regions, keyed by region code and name.
REGIONS = {
    (
        "1",
        "Northeast",
    ): """Connecticut, Maine, Massachusetts, New Hampshire, New Jersey, New York,
        Pennsylvania, Rhode Island, Vermont""",
    (
        "2",
        "Midwest",
    ): """Illinois, Indiana, Iowa, Kansas, Michigan, Minnesota, Missouri, Nebraska,
        North Dakota, Ohio, South Dakota, Wisconsin""",
    (
        "3",
        "South",
    ): """Alabama, Arkansas, Delaware, District of Columbia, Florida, Georgia, Kentucky,
        Louisiana, Maryland, Mississippi, North Carolina, Oklahoma, South Carolina, Tennessee, Texas,
        Virginia, West Virginia""",
    (
        "4",
        "West",
    ): """Alaska, Arizona, California, Colorado, Hawaii, Idaho, Montana, Nevada, New Mexico,
        Oregon, Utah, Washington, Wyoming""",
}

meps_persons = Model(
    "meps_persons",
    Layer.RAW,
    "One person, with every field of the year's layout as text.",
)
region_states = Model("region_states", Layer.RAW, "One state with its census region.")


def _build_region_lookup(spark: SparkSession) -> DataFrame:
    rows = [
        (*region, state.strip())
        for region, states in REGIONS.items()
        for state in states.split(",")
    ]
    return constant_rows(spark, rows, "region string, region_name string, state string")


def load_persons(lake: Lake, lines: DataFrame, fields: Sequence[Field]) -> Lake:
    """Overwrite the raw person table and the region lookup.

    `lines` holds the file's numbered lines. Use `parse_sas_input_fields` to get `fields` from its SAS program.
    """
    persons = parse_fixed_width(lines, fields, keep=LINE_KEY)
    return lake.load(
        {meps_persons: persons, region_states: _build_region_lookup(lake.spark)}
    )


@staging(meps_persons, region_states)
def population_by_region(
    persons: DataFrame, states: DataFrame, year: str = "18"
) -> DataFrame:
    """The sample size, weighted population estimate and states of each census region."""
    regions = states.groupBy("region", "region_name").agg(
        collect_sorted_set("state").alias("states")
    )
    return (
        persons.groupBy(col(f"region{year}").alias("region"))
        .agg(
            count("*").alias("persons"),
            F.sum(parse_number(f"perwt{year}f", "decimal(18,6)")).alias("population"),
        )
        .join(regions, "region", "left")
        .select(
            "region",
            "region_name",
            "persons",
            "population",
            null_to_empty_array("states").alias("states"),
        )
    )
