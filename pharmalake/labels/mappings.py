"""Index files that map label versions to drug concepts and pharmacologic classes."""

from pyspark.sql import DataFrame

from pharmalake.functions.lists import null_to_empty_array, collect_sorted_set
from pharmalake.operators.joins import join_lookup, union_all
from pharmalake.plans.model import staging
from pharmalake.sources.delimited import Layout, names, with_rejects

VERSIONS = Layout(
    "label_metadata",
    names("setid zip_file_name upload_date spl_version title"),
    "|",
    quoted=False,
)
CONCEPTS = Layout(
    "label_rxnorm", names("setid spl_version rxcui rxstr rxtty"), "|", quoted=False
)
CLASSES = Layout(
    "label_pharm_class",
    names("spl_setid spl_version pharma_setid pharma_version"),
    "|",
    quoted=False,
)

INDEX_TABLES = with_rejects(VERSIONS, CONCEPTS, CLASSES)


@staging(VERSIONS.table, CONCEPTS.table, CLASSES.table)
def label_mappings(
    versions: DataFrame, concepts: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return each label version with arrays of its drug concepts and pharmacologic classes."""
    join_keys = ["setid", "spl_version"]
    array_cols = {"rxcuis": "rxcui", "pharma_setids": "pharma_setid"}
    mappings = (
        union_all([concepts, classes.withColumnRenamed("spl_setid", "setid")])
        .groupBy(*join_keys)
        .agg(
            *(
                collect_sorted_set(source_col).alias(name)
                for name, source_col in array_cols.items()
            )
        )
    )
    return join_lookup(versions.distinct(), mappings, join_keys).select(
        *versions.columns,
        *(null_to_empty_array(name).alias(name) for name in array_cols)
    )
