"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built for hundreds of groups; above this many per task, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Incremental and streaming batches repeat the same stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "deedbook") -> SparkSession:
    """Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()
