"""Weekly mart build."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from pharmalake.classification.atc import product_atc_classes
from pharmalake.classification.diseases import product_diseases
from pharmalake.classification.memberships import class_memberships
from pharmalake.directory.descriptions import ndc_descriptions, ndc_sources
from pharmalake.directory.listings import (
    LISTING_SOURCES,
    LISTING_TABLES,
    use_loaded_listings,
)
from pharmalake.directory.packages import gtins, ndc_associations
from pharmalake.directory.packaging import pack_size
from pharmalake.labels.packages import ndc_label_images
from pharmalake.operators.joins import union_all
from pharmalake.operators.profile import count_rows
from pharmalake.plans.freshness import source_freshness
from pharmalake.plans.glossary import build_data_dictionary
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Layer, Model, resolve_lineage
from pharmalake.plans.run_log import log_loads, read_load_log, resumable_run
from pharmalake.pricing.packs import pack_pricing, pack_pricing_history
from pharmalake.products.lookups import DYES, GLUTEN_SOURCES, PRESERVATIVES
from pharmalake.products.marts import (
    brand_related_ndcs,
    product_sheet,
    product_synonyms,
)
from pharmalake.products.substances import product_excipients
from pharmalake.sources.landed import rxnconso, rxnrel, rxnsat, source_runs
from pharmalake.terminology.history import ndc_history

log = logging.getLogger(__name__)

MART_FAMILIES = {
    "ndc": (
        ndc_descriptions,
        ndc_sources,
        gtins,
        ndc_associations,
        ndc_label_images,
        pack_size,
    ),
    "classification": (product_atc_classes, product_diseases),
    "products": (
        product_sheet,
        product_synonyms,
        product_excipients,
        brand_related_ndcs,
    ),
    "pricing": (pack_pricing, pack_pricing_history),
}
WEEKLY_FAMILIES = ("ndc", "classification", "products")
MARTS = {model.name: model for family in MART_FAMILIES.values() for model in family}


def _get_listing_tables(listing_name: str) -> tuple[Model, ...]:
    return tuple(
        table
        for (listing, _), table in LISTING_TABLES.items()
        if listing == listing_name
    )


# Raw tables of each source that must be fresh before a build, keyed by the source name in the run log.
# The last table in each tuple provides the source's reported row count.
MONITORED_SOURCES = {
    **{
        source: _get_listing_tables(listing)
        for listing, source in LISTING_SOURCES.items()
    },
    "rxnorm": (rxnconso, rxnrel, rxnsat),
    "rxclass": (class_memberships,),
    "rxnorm_historical": (ndc_history,),
}
EXCIPIENT_LISTS = (GLUTEN_SOURCES.table, DYES.table, PRESERVATIVES.table)
DESCRIPTIONS_TABLE = "marts/descriptions"


def _read_run_history(lake: Lake) -> DataFrame:
    """Union the warehouse load log with the landed run log (e.g. from an orchestrator), if one exists."""
    landed_logs = [lake.get(source_runs)] if lake.is_available(source_runs) else []
    return union_all(
        df.select("source", "execution_date")
        for df in (read_load_log(lake.warehouse), *landed_logs)
    )


def check_source_freshness(lake: Lake, now: datetime) -> DataFrame:
    return source_freshness(_read_run_history(lake), list(MONITORED_SOURCES), now)


def find_stale_sources(runs_df: DataFrame, now: datetime) -> list[str]:
    """Return the monitored sources that are stale according to the given run history."""
    return [
        row.source
        for row in source_freshness(runs_df, list(MONITORED_SOURCES), now)
        .filter("stale")
        .collect()
    ]


def load_sources(
    lake: Lake,
    sources: Sequence[str],
    now: datetime | None = None,
    run_id: str | None = None,
) -> Lake:
    """Overwrite the raw tables of the given monitored sources with their landed releases, and log the loads."""
    complete_sources = [
        source
        for source in sources
        if all(map(lake.can_compute, MONITORED_SOURCES[source]))
    ]
    for source in set(sources).difference(complete_sources):
        log.warning("no complete release of %s has landed", source)
    tables = (table for source in sources for table in MONITORED_SOURCES[source])
    lake.store(*filter(lake.can_compute, tables), run_id=run_id)
    log_loads(lake.warehouse, *complete_sources, now=now, run_id=run_id)
    return lake


def refresh_sources(
    lake: Lake, marts: Sequence[Model], now: datetime, run_id: str | None
) -> None:
    """Load the excipient lists, stale sources, and any raw tables upstream of the marts that have newer landed data.

    Sources recently loaded into this warehouse are skipped, even if the data directory has a newer release.
    """
    stale = find_stale_sources(_read_run_history(lake), now)
    candidates = find_stale_sources(read_load_log(lake.warehouse), now)
    to_load = [
        source
        for source in candidates
        if source in stale or any(map(lake.is_outdated, MONITORED_SOURCES[source]))
    ]
    load_sources(lake, to_load, now, run_id)

    monitored = {table for tables in MONITORED_SOURCES.values() for table in tables}
    unmonitored = (
        model
        for model in resolve_lineage(*marts)
        if model.layer is Layer.RAW and model not in monitored
    )
    lake.store(
        *filter(
            lake.can_compute, (*EXCIPIENT_LISTS, *filter(lake.is_outdated, unmonitored))
        ),
        run_id=run_id
    )
    use_loaded_listings(lake)


def _should_materialize(lake: Lake, model: Model) -> bool:
    """Return whether a build should materialize the model. Raw tables are only written if never loaded before."""
    if model.layer is Layer.RAW:
        return model.compute is not None and not lake.is_stored(model)
    return model.layer is not Layer.STAGING


def _write_data_dictionary(lake: Lake, built_marts: Sequence[Model]) -> None:
    """Write the data dictionary for all stored marts, including those from earlier builds."""
    marts = {
        model: (
            lake.get(model)
            if model in built_marts
            else lake.warehouse.read(model.table)
        )
        for model in MARTS.values()
        if lake.is_stored(model)
    }
    lake.warehouse.replace(DESCRIPTIONS_TABLE, build_data_dictionary(lake.spark, marts))


def materialize_marts(lake: Lake, marts: Sequence[Model], run_id: str) -> None:
    """Materialize the marts and their upstream tables, then write the data dictionary."""
    lake.store(
        *(
            model
            for model in resolve_lineage(*marts)
            if _should_materialize(lake, model)
        ),
        run_id=run_id
    )
    _write_data_dictionary(lake, marts)


def build(
    lake: Lake,
    families: Sequence[str] = WEEKLY_FAMILIES,
    now: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh stale sources, materialize the mart families and their dependencies, and return row counts per mart.

    An interrupted build resumes on the next call and reuses its completed tables. Pass a new `run_id` to start over.
    """
    family_by_mart = {
        model: family for family in families for model in MART_FAMILIES[family]
    }
    with resumable_run(lake.warehouse, "build", run_id) as run_id:
        refresh_sources(lake, list(family_by_mart), now or datetime.now(UTC), run_id)
        materialize_marts(lake, list(family_by_mart), run_id)
    mart_dfs = {
        (model.name, family): lake.get(model)
        for model, family in family_by_mart.items()
    }
    return count_rows(lake.spark, mart_dfs, ["mart", "family"])
