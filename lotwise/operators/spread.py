"""Deterministic partitioning for Spark ML, whose results depend on how its input is partitioned."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotwise.runtime.scratch import checkpoint

# Iterative fits run hundreds of short stages, so partition count and size grow at the same rate,
# starting from two partitions of 10,000 rows, until partitions reach the per-task row limit.
_ROWS_PER_SQUARED_PARTITION = 5_000
_MAX_TASK_ROWS = 1_000_000


def training_partitions(n_rows: int) -> int:
    """Return the number of training partitions, which must not depend on the cluster size."""
    return max(
        math.isqrt(n_rows // _ROWS_PER_SQUARED_PARTITION), n_rows // _MAX_TASK_ROWS, 1
    )


def repartition_for_training(
    df: DataFrame, unique_key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition ``df`` evenly by ``unique_key``, sort within partitions and checkpoint it.

    Seeded sampling then selects the same rows regardless of storage layout or core count, and a
    retried task reads exactly the same rows as the failed attempt.
    """
    repartitioned = df.repartition(training_partitions(n_rows), *unique_key)
    return checkpoint(repartitioned.sortWithinPartitions(*unique_key))
