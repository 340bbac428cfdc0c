"""Source freshness checks based on the run log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_micros

from pharmalake.operators.joins import union_all
from pharmalake.sources.constants import constant_rows

MAX_AGE_DAYS = 5
MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def source_freshness(
    runs_df: DataFrame,
    sources: Sequence[str],
    now: datetime,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return each source's last run, its age in whole days as of `now`, and a `stale` flag (too old or never run)."""
    sources_df = constant_rows(
        runs_df.sparkSession, [(source,) for source in sources], "source string"
    )
    age_days = floor(
        (unix_micros(lit(now)) - unix_micros("last_run")) / MICROSECONDS_PER_DAY
    ).cast("int")
    return (
        union_all([sources_df, runs_df.filter(col("source").isin(*sources))])
        .groupBy("source")
        .agg(F.max("execution_date").alias("last_run"))
        .withColumn("age_days", age_days)
        .withColumn("stale", coalesce(col("age_days") > max_age_days, lit(True)))
    )
