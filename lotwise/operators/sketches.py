"""Approximate quantiles from a single scan.

Each task builds sketches for its partition. A large table has hundreds of thousands of tasks, too
many for one reducer to merge a hot group's sketches, so they are first merged per partition bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from lotwise.functions.numbers import as_column

# A KLL sketch of size k has a rank error of about 3 / k at 99% confidence. Sizing it for 8 / k
# puts the error bound at about seven standard deviations.
_SIZE_TIMES_ERROR = 8
TASKS_PER_SLICE = 512


def partition_bucket() -> Column:
    """Return an extra grouping key shared by a bounded number of partitions."""
    return floor(spark_partition_id() / TASKS_PER_SLICE).alias("_slice")


def summarise_roughly(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute exact ``n``, ``mean`` and ``std`` and the named approximate quantiles per group.

    Groups without values are omitted. Each quantile is one of the group's values, at most
    ``rank_error * n`` ranks from the exact quantile, and may differ between runs.
    """
    sketch_size = round(_SIZE_TIMES_ERROR / rank_error)
    values = rows.select(*keys, as_column(value).cast("double").alias("_value"))
    partial_aggs = (
        values.where("_value IS NOT NULL")
        .groupBy(*keys, partition_bucket())
        .agg(
            expr("count(*) AS _n"),
            expr("avg(_value) AS _mean"),
            expr("avg(_value * _value) AS _square"),
            kll_sketch_agg_double("_value", sketch_size).alias("_sketch"),
        )
    )
    merged = partial_aggs.groupBy(*keys).agg(
        expr("sum(_n) AS n"),
        expr("sum(_n * _mean) / sum(_n) AS mean"),
        expr("sum(_n * _square) AS _squares"),
        kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
    )
    estimates = kll_sketch_get_quantile_double("_sketch", lit(list(quantiles.values())))
    return merged.where("n > 0").select(
        *keys,
        "n",
        "mean",
        expr("sqrt(try_divide(greatest(_squares - n * mean * mean, 0), n - 1)) AS std"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )
