"""A Spark session with the recommended configuration for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps statistics for this encoding, so filters on ``time`` can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each measurement has its own generated code, which streaming queries reuse in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("pointframe").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
