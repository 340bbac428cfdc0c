"""Incremental updates to the stored price history, writing only what each release changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pharmalake.operators.joins import join_lookup, tagged_union
from pharmalake.pricing.acquisition import released_prices
from pharmalake.pricing.history import (
    OBSERVATION_KEY,
    to_observations,
    merge_sightings,
    price_history,
)
from pharmalake.storage.merged import MergedTable
from pharmalake.storage.scratch import temporary_tables
from pharmalake.storage.warehouse import Warehouse


def _keep_latest_revisions(periods: DataFrame) -> DataFrame:
    """Keep each NDC's latest revision, which holds all its periods and so covers inserts, updates and deletes."""
    latest_revisions = periods.groupBy("ndc").agg(F.max("revision").alias("revision"))
    return join_lookup(
        periods, latest_revisions, ["ndc", "revision"], "left_semi"
    ).select(*periods.columns)


PRICE_OBSERVATIONS = MergedTable("current/price_sightings", merge_sightings)
PRICE_PERIODS = MergedTable("current/price_periods", _keep_latest_revisions)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the stored price history, marking periods written under an earlier release as not current."""
    latest_release = (
        warehouse.read(PRICE_PERIODS.table).agg(F.max("newest_release")).scalar()
    )
    is_current = col("is_from_current_release") & (
        col("newest_release") == latest_release
    )
    return (
        PRICE_PERIODS.read(warehouse)
        .withColumn("is_from_current_release", is_current)
        .drop("revision", "newest_release")
    )


def _get_new_or_updated_observations(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the incoming observations that are new or have a later `last_listed` date than the existing ones."""
    last_listed = col("last_listed")
    is_incoming = col("arrived")
    return (
        tagged_union("arrived", {True: incoming, False: existing})
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(last_listed).alias("last_listed"),
            F.max(when(~is_incoming, last_listed)).alias("known_until"),
        )
        .filter(~last_listed.eqNullSafe(col("known_until")))
        .drop("known_until")
    )


def _filter_by_ndcs(observations: DataFrame, ndc_source: DataFrame) -> DataFrame:
    return join_lookup(
        observations, ndc_source.select("ndc").distinct(), "ndc", "left_semi"
    )


def apply_release(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Merge price rows into the stored history, creating it if needed, and return the stored result.

    New and updated observations are added to `PRICE_OBSERVATIONS`, which retains withdrawn periods in case they are
    reinstated. The periods of the affected NDCs are then recomputed and added to `PRICE_PERIODS`. Both writes use the
    same revision, so the next update detects a failure between them and recomputes the periods of all NDCs.
    Reapplying a release is a no-op.
    """
    revision = warehouse.last_run_id(PRICE_OBSERVATIONS.table)
    in_sync = revision is not None and revision == warehouse.last_run_id(
        PRICE_PERIODS.table
    )
    with temporary_tables(warehouse.spark) as materialize:
        updates = materialize(merge_sightings(to_observations(released_prices(prices))))
        if in_sync:
            updates = materialize(
                _get_new_or_updated_observations(
                    updates,
                    _filter_by_ndcs(
                        warehouse.read(PRICE_OBSERVATIONS.table, updates.schema),
                        updates,
                    ),
                )
            )
            if updates.isEmpty():
                return read_history(warehouse)

        revision = int(revision or 0) + 1
        PRICE_OBSERVATIONS.add(warehouse, updates, str(revision))
        observations = warehouse.read(PRICE_OBSERVATIONS.table, updates.schema)
        release = observations.agg(F.max("last_listed"))
        periods = price_history(
            merge_sightings(
                _filter_by_ndcs(observations, updates) if in_sync else observations
            ),
            release,
        )
        metadata_columns = {
            "revision": lit(revision),
            "newest_release": release.scalar(),
        }
        PRICE_PERIODS.add(
            warehouse, periods.withColumns(metadata_columns), str(revision)
        )
    return read_history(warehouse)
