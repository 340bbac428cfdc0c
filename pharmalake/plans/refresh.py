"""Weekly refresh of the marts downstream of the monitored sources, driven by the warehouse load log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from pharmalake.classification.atc import product_atc_classes
from pharmalake.directory.descriptions import (
    SOURCE_FLAGS,
    ndc_descriptions,
    ndc_sources,
)
from pharmalake.directory.listings import use_loaded_listings
from pharmalake.operators.joins import tagged_union, union_all
from pharmalake.plans.build import (
    MONITORED_SOURCES,
    load_sources,
    find_stale_sources,
    materialize_marts,
)
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import Model
from pharmalake.plans.run_log import read_load_log, resumable_run
from pharmalake.sources.constants import constant_rows

REFRESHED_MARTS = (ndc_descriptions, ndc_sources, product_atc_classes)


def refresh(lake: Lake, now: datetime) -> DataFrame:
    """Reload the sources that are stale as of `now`, rebuild the marts, and return a report on every source.

    Fresh sources are skipped even if newer data has landed. An interrupted refresh resumes on the next call.
    """
    with resumable_run(lake.warehouse, "refresh") as run_id:
        load_sources(
            lake, find_stale_sources(read_load_log(lake.warehouse), now), now, run_id
        )
        materialize_marts(use_loaded_listings(lake), REFRESHED_MARTS, run_id)
    return _build_refresh_report(lake, run_id).select(
        lit(now.date()).alias("refresh_date"), "*"
    )


def _get_row_counts(lake: Lake, *models: Model) -> dict[Model, int]:
    """Return each model's row count. Only models missing from the warehouse require a scan."""
    count_dfs = lake.warehouse.row_counts(
        *(model.table for model in models if lake.is_stored(model))
    )
    counts = {
        row["table"]: row["count"] or 0
        for row in tagged_union("table", count_dfs).collect()
    }
    return {
        model: counts[model.table] if model.table in counts else lake.get(model).count()
        for model in models
    }


def _build_refresh_report(lake: Lake, run_id: str) -> DataFrame:
    """Report each source's previous load time, whether this run reloaded it, and its raw and mart row counts."""
    is_current_run = col("run_id").eqNullSafe(run_id)
    row_counts = _get_row_counts(
        lake,
        product_atc_classes,
        *(tables[-1] for tables in MONITORED_SOURCES.values())
    )
    source_rows = [
        (source, row_counts[tables[-1]], 0)
        for source, tables in MONITORED_SOURCES.items()
    ]
    rxclass_row = ("rxclass", 0, row_counts[product_atc_classes])
    flag_counts = (
        count_if(col(flag) == 1).alias(flag.removesuffix("_ndcs"))
        for flag in SOURCE_FLAGS
    )
    metric_dfs = [
        constant_rows(
            lake.spark,
            [*source_rows, rxclass_row],
            "source string, stored bigint, supplied bigint",
        ),
        read_load_log(lake.warehouse),
        lake.get(ndc_sources).agg(*flag_counts).unpivot([], None, "source", "supplied"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("source")
        .agg(
            F.max(when(~is_current_run, col("execution_date"))).alias("last_run"),
            bool_or(is_current_run).alias("reloaded"),
            F.sum("stored").alias("stored_rows"),
            F.sum("supplied").alias("mart_rows"),
        )
    )
