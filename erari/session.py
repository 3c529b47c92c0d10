"""Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs depend on and apply to any session they are given.
REQUIRED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate JSON key; otherwise the document would fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text and JSON cost much more to process than to shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # JVM case mappings are sufficient for Latin text and avoid the seconds spent loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A job runs hundreds of stages, many of them similar; compile their generated code once rather than per session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the required settings to an externally created session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session with the default settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("erari")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
