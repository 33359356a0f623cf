"""SparkSession setup with the library's default configuration. None of these settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch generates more classes than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Applied only if the cluster or the caller has not already set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Lets identical stages in different jobs reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Shuffled rows are narrow and compress well, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables have about one partition per year, so listing on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    name: str = "deedbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
