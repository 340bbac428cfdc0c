"""One row per NDC, merged from current RxNorm, historical RxNorm and the three FDA directories.

Each mart unions its sources and aggregates once by NDC, rather than joining every source to a list of
all NDCs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from pharmalake.directory.listings import LISTINGS
from pharmalake.directory.packages import described_packages
from pharmalake.functions.lists import evaluate_once
from pharmalake.functions.ndc import ndc11
from pharmalake.functions.text import decode
from pharmalake.operators.joins import union_all
from pharmalake.operators.similarity import find_best_jaccard_matches
from pharmalake.plans.model import intermediate, mart
from pharmalake.sources.landed import ndc_package
from pharmalake.terminology.concepts import (
    STATUS_FLAG_COLUMNS,
    PRODUCT_TYPES,
    concepts,
    filter_by_term_type,
)
from pharmalake.terminology.history import historical_ndcs, latest_historical_ndcs
from pharmalake.terminology.package_codes import ndc_to_product

LISTING_FLAGS = {
    "finished": "fda_ndc_ndcs",
    "excluded": "fda_excluded_ndcs",
    "unfinished": "fda_unfinished_ndcs",
}
SOURCE_FLAGS = ("rxnorm_historical_ndcs", "rxnorm_ndcs", *LISTING_FLAGS.values())

MIN_SIMILARITY = 0.6


@mart(ndc_to_product, latest_historical_ndcs, concepts, described_packages)
def ndc_descriptions(
    current: DataFrame, former: DataFrame, concepts: DataFrame, packages: DataFrame
) -> DataFrame:
    """One row per NDC with its RxNorm and FDA descriptions.

    Current RxNorm records take precedence over historical ones, and listings follow the order of `LISTINGS`.
    Ties are broken by ascending RxCUI and description, then in favor of active and prescribable rows.
    """

    def build_terminology_candidates(df: DataFrame, precedence: int) -> DataFrame:
        negated_flags = (
            (~col(flag)).alias(f"not_{flag}") for flag in STATUS_FLAG_COLUMNS
        )
        return df.select(
            "ndc",
            struct(lit(precedence), "rxcui", "name", *negated_flags).alias(
                "terminology"
            ),
        )

    current = current.withColumnsRenamed(
        {"product_rxcui": "rxcui", "product_name": "name"}
    )
    former = former.join(
        filter_by_term_type(concepts, *PRODUCT_TYPES).select("rxcui", "name"),
        "rxcui",
        "left",
    )
    former = former.withColumns({flag: lit(False) for flag in STATUS_FLAG_COLUMNS})
    rank = decode("listing", {listing: rank for rank, listing in enumerate(LISTINGS)})
    fda_candidates = packages.filter(rank.isNotNull()).select(
        "ndc", struct(rank, "fda_description").alias("directory")
    )
    return (
        union_all(
            [
                build_terminology_candidates(current, 1),
                build_terminology_candidates(former, 2),
                fda_candidates,
            ]
        )
        .filter(col("ndc").isNotNull())
        .groupBy("ndc")
        .agg(
            F.min("terminology").alias("terminology"),
            F.min("directory").alias("directory"),
        )
        .selectExpr(
            "ndc",
            "terminology.rxcui",
            "terminology.name AS rxnorm_description",
            "directory.fda_description",
            *(f"NOT terminology.not_{flag} AS {flag}" for flag in STATUS_FLAG_COLUMNS),
        )
    )


@mart(ndc_to_product, historical_ndcs, ndc_package)
def ndc_sources(
    current: DataFrame, history: DataFrame, packages: DataFrame
) -> DataFrame:
    """One row per NDC that has a description, with a presence flag for each of the five sources."""
    source_records = union_all(
        [
            history.selectExpr(
                "ndc",
                "'rxnorm_historical_ndcs' AS source",
                "latest IS NOT NULL AS describes",
            ),
            current.selectExpr("ndc", "'rxnorm_ndcs' AS source", "true AS describes"),
            packages.select(
                evaluate_once(ndc11("ndcpackagecode")).alias("ndc"),
                decode("listing", LISTING_FLAGS).alias("source"),
                col("listing").isin(*LISTINGS).alias("describes"),
            ),
        ]
    )
    presence_flags = (
        F.max(col("source").eqNullSafe(name)).cast("int").alias(name)
        for name in SOURCE_FLAGS
    )
    return (
        source_records.filter(col("ndc").isNotNull())
        .groupBy("ndc")
        .agg(*presence_flags, F.max("describes").alias("described"))
        .filter("described")
        .drop("described")
    )


@intermediate(ndc_descriptions, concepts)
def unmapped_product_match(
    descriptions: DataFrame, concepts: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """The best product name match for each FDA description without an RxCUI, by token Jaccard similarity."""
    unmapped = descriptions.filter(isnull("rxcui")).select("fda_description")
    products = filter_by_term_type(concepts, *PRODUCT_TYPES).selectExpr(
        "name AS candidate", "rxcui"
    )
    return (
        find_best_jaccard_matches(
            unmapped, products.select("candidate"), min_similarity
        )
        .join(products, "candidate")
        .groupBy("query", "candidate", "similarity")
        .agg(F.min("rxcui").alias("product_rxcui"))
        .selectExpr(
            "query AS fda_description",
            "product_rxcui",
            "candidate AS product_name",
            "similarity",
        )
    )
