"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat many stages, so the default cache size of 100 causes frequent recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return builder.getOrCreate()
