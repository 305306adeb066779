"""Session settings for tuning execution. They never affect results."""

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.lotwise.maxRowsPerTask"
BROADCAST_BYTES_SETTING = "spark.lotwise.maxBroadcastBytes"
CONCURRENT_STEPS_SETTING = "spark.lotwise.maxConcurrentSteps"
FITTED_ROWS_SETTING = "spark.lotwise.maxFittedRowsPerCore"
RETAINED_VERSIONS_SETTING = "spark.lotwise.keptVersions"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of values per group that a single task may sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def max_concurrent_steps(spark: SparkSession) -> int:
    """Return the maximum number of independent job steps, such as folds, to run concurrently."""
    return int(spark.conf.get(CONCURRENT_STEPS_SETTING, "8"))


def max_fitted_rows(spark: SparkSession) -> int:
    """Return the maximum total rows that concurrent model fits may hold in cluster memory."""
    rows_per_core = int(spark.conf.get(FITTED_ROWS_SETTING, "3000000"))
    return rows_per_core * spark.sparkContext.defaultParallelism


def retained_versions(spark: SparkSession) -> int:
    """Return the number of table versions that a stream retains for active readers."""
    return max(int(spark.conf.get(RETAINED_VERSIONS_SETTING, "10")), 1)


def fits_one_task(df: DataFrame) -> bool:
    """Check whether ``df`` is within the per-task row limit, stopping at the first excess row."""
    return df.select().offset(max_task_rows(df.sparkSession)).isEmpty()
