"""SparkSession setup and the library's recommended configuration."""

from pyspark.sql import SparkSession

COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"

DEFAULT_SETTINGS = {
    # Use AQE to split skewed join partitions and broadcast small tables based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables take about ten times their Parquet size in memory, so scale size estimates to match.
    COMPRESSION_FACTOR_KEY: "10",
    # Sketch aggregations hold a few hundred groups at a time; above this threshold, Spark falls back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs about twenty JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("marquee").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_compression_factor(spark: SparkSession) -> None:
    """Set the file compression factor unless the session already defines one.

    This prevents externally created sessions from broadcasting tables that are small only on disk.
    """
    if spark.conf.get(COMPRESSION_FACTOR_KEY, None) is None:
        spark.conf.set(COMPRESSION_FACTOR_KEY, DEFAULT_SETTINGS[COMPRESSION_FACTOR_KEY])
