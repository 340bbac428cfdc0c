"""Build, export and publish jobs that run on a directory of landed tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pharmalake.plans.build import MARTS, WEEKLY_FAMILIES, build, check_source_freshness
from pharmalake.plans.export import EXPORTED_MARTS, export
from pharmalake.plans.job_lakes import open_lake
from pharmalake.plans.lake import Lake
from pharmalake.plans.model import find_shared_ancestors
from pharmalake.plans.package_profiles import PACKAGE_PROFILES_SQL, PROFILED_TABLES
from pharmalake.plans.views import run_sql
from pharmalake.storage.scratch import new_scratch_path

# Default scheduled time for these jobs, fixed so that reruns are comparable.
RUN_TIME = datetime(2024, 12, 31, 5, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()


def stale_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Report which sources must be reloaded before the marts are built."""
    return check_source_freshness(Lake(spark, data_dir, warehouse_dir), now)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    families: Sequence[str] = WEEKLY_FAMILIES,
    now: datetime = RUN_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Materialize the given mart families and return row counts per mart. Resumes an interrupted build."""
    return build(Lake(spark, data_dir, warehouse_dir), families, now, run_id)


def export_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_root: str | None = None,
    run_date: date = RUN_DATE,
    marts: Sequence[str] = EXPORTED_MARTS,
) -> DataFrame:
    """Build and export the given marts, and return row and character counts for each export."""
    models = [MARTS[name] for name in marts if name in MARTS]
    lake = open_lake(spark, data_dir, warehouse_dir).store(
        *find_shared_ancestors(*models), *models
    )
    return export(
        lake.warehouse,
        export_root or new_scratch_path(spark, "export"),
        run_date,
        marts,
    )


def package_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Query the SQL views for each NDC's ATC classes, GTIN, pack size, price, recall count and shortage status."""
    lake = open_lake(spark, data_dir, warehouse_dir).store(*PROFILED_TABLES)
    return run_sql(lake.warehouse, PACKAGE_PROFILES_SQL)
