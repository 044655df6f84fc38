"""Truncate lineage between operator steps without accumulating shuffle files."""

from pyspark.sql import DataFrame

from ridedemand.runtime import stage_as_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` as Parquet in shared storage and let Spark clean up its shuffle files.

    The staged table survives executor loss, so the shuffle files are never read again. Without
    cleanup, they would occupy disk space until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_as_parquet(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
