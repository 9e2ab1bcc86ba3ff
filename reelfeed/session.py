"""Spark session configuration tuned for these jobs. They also run with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Long-running streams checkpoint in every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches repeat the same plans, which together exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even when the next operator could have reused their partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
