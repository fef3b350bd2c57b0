"""Spark session setup for running the library from the command line or in tests."""

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Landings compress so well that the default of 1 MiB would leave most cores idle on a small table.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Without Hadoop's native library, the default checkpoint file manager spawns a process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_submit_session() -> SparkSession:
    """Return a session that takes its master and resources from ``spark-submit``."""
    return (
        SparkSession.builder.appName("meadowgrid")
        .config(map=_COMMON_CONFIG)
        .getOrCreate()
    )


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Return a local-mode session with ``cores`` worker threads."""
    return (
        SparkSession.builder.appName("meadowgrid")
        .master(f"local[{cores}]")
        .config(map=_COMMON_CONFIG | _LOCAL_CONFIG)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
