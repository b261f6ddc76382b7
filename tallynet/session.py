"""Build a Spark session with the configuration that the jobs are tuned for. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallynet.workspace import (
    BROADCAST_THRESHOLD_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    is_local,
)

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Batch jobs favour throughput over short GC pauses. No effect under spark-submit, where the JVM is already running.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    # Lets Spark remove a checkpoint's files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression more than doubles the time needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse the same generated code; the default cache evicts it too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName("tallynet").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    defaults = {BROADCAST_THRESHOLD_SETTING: "64m"}
    if is_local(spark):
        # In local mode, use one partition per core, even when the input files are small.
        defaults[SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
