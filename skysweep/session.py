"""SparkSession setup for the CLI, tests and notebooks.

Jobs work with any session: they neither depend on its time zone nor modify its configuration.
"""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches rerun the same plans, so keep all of their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local inputs are small, so Spark's default partition sizes would leave most cores idle.
_LOCAL_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "8g",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in a single process (false for ``local-cluster``)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    cores: int | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the master set by spark-submit."""
    builder = SparkSession.builder.appName("skysweep").config(map=_DEFAULT_CONFIG)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_CONFIG)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=config or {}).getOrCreate()
