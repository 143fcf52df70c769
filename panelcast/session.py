"""SparkSession helpers and cluster-independent default configuration."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Remove checkpoints from shared storage once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A forecast exceeds the default codegen cache size, which would force recompilation for each chunk.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Tracks the batch size set by the library, to distinguish it from a user override.
_PANELCAST_BATCH_BYTES_KEY = "spark.panelcast.arrow.maxBytesPerBatch"


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with `SPARK_CONFIG`. These are optional optimizations; the library works in any session."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Cap the session's Arrow batches at roughly `max_bytes`, unless the user has configured a size."""
    current_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    if current_limit is None or (
        current_limit == spark.conf.get(_PANELCAST_BATCH_BYTES_KEY, None)
        and max_bytes < int(current_limit)
    ):
        spark.conf.set(_PANELCAST_BATCH_BYTES_KEY, max_bytes)
        spark.conf.set(ARROW_BATCH_BYTES_KEY, max_bytes)


def start_job_session(app_name: str) -> SparkSession:
    """Start the session for a CLI job. In local mode, default to one shuffle partition per core."""
    spark = session_builder(app_name).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
