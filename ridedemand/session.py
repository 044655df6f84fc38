"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use a shuffled hash join when one side's partitions are small to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Delete checkpoint files once they are unreferenced. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No job adds session-scoped artifacts. A shared class loader and a larger codegen cache
    # avoid recompiling generated code for each stream and each repeated plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. With spark-submit, set ``master`` on the command line."""
    spark_conf = {**_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("ridedemand").config(map=spark_conf)
    return (builder.master(master) if master else builder).getOrCreate()
