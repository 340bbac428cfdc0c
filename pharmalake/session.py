"""Spark session settings that the jobs rely on."""

from pyspark.sql import SparkSession

# A single product or excipient can account for a large share of a table. Allow adaptive query execution (AQE)
# to split skewed join partitions even if that adds a shuffle downstream.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The models share many stages, and the default codegen cache of 100 classes is too small for one large mart.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming counts accept arbitrarily late data, so their state is unbounded and must stay off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "pharmalake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `settings` or spark-submit."""
    merged = SKEW_SETTINGS | SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply settings to an existing session without overriding explicitly set values."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with the given overrides, so query-specific settings don't affect other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def enable_skew_handling(spark: SparkSession) -> None:
    apply_defaults(spark, SKEW_SETTINGS)
