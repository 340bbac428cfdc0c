"""Streaming job that counts distinct recalls per report week and hazard class."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from pharmalake.functions.dates import parse_date, weekday_on_or_before
from pharmalake.sources.landed import recall_reports
from pharmalake.storage.warehouse import Warehouse
from pharmalake.streaming.inbox import Inbox

WEEKLY_RECALLS = "current/weekly_recalls"


def count_weekly_recalls(reports: DataFrame) -> DataFrame:
    """Count distinct recalls and terminated recalls per week and class, with weeks starting on Wednesday.

    Each report is exploded into one row for the recall and another if it is terminated, then rows are deduplicated.
    There is no watermark because late reports must always be counted. The deduplication state holds at most two
    small keys per recall, week and class, and the recall number distributes them across partitions.
    """
    ended_flags = when(col("status") == "Terminated", lit([False, True])).otherwise(
        lit([False])
    )
    week = weekday_on_or_before(parse_date("report_date", "yyyyMMdd"), "Wednesday")
    return (
        reports.filter(col("recall_number") != "N/A")
        .select(
            week.alias("week_start"),
            "classification",
            "recall_number",
            explode(ended_flags).alias("ended"),
        )
        .filter(col("week_start").isNotNull())
        .dropDuplicates()
        .groupBy("week_start", "classification")
        .agg(
            count_if(~col("ended")).alias("recalls"),
            count_if("ended").alias("terminated"),
        )
    )


def follow_recall_reports(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Stream counts into `WEEKLY_RECALLS`. It has only one row per week and class, so each batch overwrites it."""
    counts = count_weekly_recalls(inbox.read(warehouse.spark, recall_reports.schema))
    return inbox.start(
        counts,
        warehouse,
        WEEKLY_RECALLS,
        partial(warehouse.replace, WEEKLY_RECALLS),
        mode="complete",
    )
