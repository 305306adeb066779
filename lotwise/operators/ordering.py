"""Row numbering, top-N, deduplication and sampling without sorting a large table in one task."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from lotwise.operators.lookup import Lookup
from lotwise.runtime.limits import max_task_rows
from lotwise.runtime.scratch import checkpoint_and_count, stage

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, n_rows: int
) -> DataFrame:
    """Add a global row number from 1 to ``n_rows``. ``order_by`` should have no ties.

    A large input is range-partitioned and numbered within each partition. Only the partition row
    counts are accumulated in a single task.
    """
    if n_rows <= max_task_rows(df.sparkSession):
        return df.withColumn(
            output_col, row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    return with_global_position(
        stage(sorted_df.withColumns(id_cols)), ["_range"], output_col
    ).drop("_range")


def with_global_position(
    df: DataFrame, partition_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Convert ``index_col``, consecutive within each partition, to a one-based global row number.

    Partitions are ordered by ``partition_cols``. There should be about as many partitions as there
    are tasks.
    """
    partition_stats = df.groupBy(*partition_cols).agg(
        count("*").alias("_rows"), F.max(index_col).alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy(*partition_cols)) - col("_last")
    joined = Lookup.of(
        partition_stats.select(*partition_cols, offset.alias("_shift"))
    ).attach(df, partition_cols, "inner")
    return joined.withColumn(index_col, col(index_col) + col("_shift")).drop("_shift")


def top(df: DataFrame, order_by: Order, size: int) -> DataFrame:
    """Return the top ``size`` rows with a leading ``rank_no`` column, computed after the limit."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(size).select(rank.alias("rank_no"), "*")


def top_n_by_orderings(
    df: DataFrame, label_col: str, orderings: dict[str, Order], size: int
) -> DataFrame:
    """Union the :func:`top` rows for each ordering, with the ordering's name in ``label_col``."""
    top_dfs = [
        top(df, order_by, size).select(lit(name).alias(label_col), "*")
        for name, order_by in orderings.items()
    ]
    return reduce(DataFrame.unionByName, top_dfs)


def first_per_key(
    df: DataFrame, key: str, order_by: Column | str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the smallest ``order_by``.

    Null keys form one group. ``count_as`` names an optional column for each key's row count.
    With map-side aggregation, each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name != key]
    count_cols = [count_as] if count_as else []
    deduplicated = df.groupBy(key).agg(
        min_by(struct(*value_cols), order_by).alias("_first"),
        *[count("*").alias(name) for name in count_cols],
    )
    return deduplicated.select(key, "_first.*", *count_cols).select(
        *df.columns, *count_cols
    )


def exact_sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Selects the rows with the lowest hash of ``keys``, so the sample does not depend on the storage
    layout. A large table is first filtered on the hash to slightly more than ``size`` candidates;
    otherwise every task would send ``size`` rows to the final selection.
    """
    candidates = df.withColumn("_draw", xxhash64(lit(seed), *keys))
    n_rows = df.count()
    if n_rows > max_task_rows(df.sparkSession):
        candidates = _prefilter_sample_candidates(candidates, n_rows, size)
    return candidates.orderBy("_draw", *keys).limit(size).drop("_draw")


def _prefilter_sample_candidates(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    fraction = (size + 8 * math.sqrt(size) + 32) / n_rows
    while fraction < 1:
        threshold = int((fraction - 0.5) * 2**64)
        candidates, n_candidates = checkpoint_and_count(
            df.where(col("_draw") < threshold)
        )
        if n_candidates >= size:
            return candidates
        fraction *= 2
    return df
