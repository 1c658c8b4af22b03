"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The analyses share many stages, so reuse their generated code instead of recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific classes, and looking them up slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster configured by `spark-submit`."""
    builder = SparkSession.builder.appName("parcelscope")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, memory_gb: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for a few gigabytes of data."""
    jvm_options = (
        f"-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms{memory_gb * 256}m"
    )
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions {jvm_options}",
        "spark.sql.shuffle.partitions": str(cores),
        # Allow a file of a few megabytes to be split across several cores.
        "spark.sql.files.openCostInBytes": "512k",
        # Listing a local directory on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_output_partitions(spark: SparkSession) -> int:
    """Return the partition count to use when each partition becomes a file or a state store.

    Spark never coalesces these. In local mode, more partitions than cores only add overhead.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )
