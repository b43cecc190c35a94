"""Spark session helpers and default job configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that adds a shuffle downstream.
JOIN_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

JOB_DEFAULTS = JOIN_DEFAULTS | {
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time ranges.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hashes, addresses and amounts have high cardinality. Light compression beats dictionaries on size and speed.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Concurrent writers let a task skip sorting its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(app_name: str = "coinwake") -> SparkSession:
    """Get or create the Spark session; master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def apply_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply settings that are not already configured and return their keys. They stay set for later queries."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already configured on the session."""
    applied_keys = apply_session_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark frees the shuffle files, broadcasts and heap of finished jobs."""
    spark._jvm.System.gc()
