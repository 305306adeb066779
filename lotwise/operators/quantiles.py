"""Exact quantiles for groups of any size.

The built-in ``percentile`` holds all distinct values of a group in one task's memory, which fails
for a group containing a third of a large table. This module uses histogram refinement instead:

1. Count values in narrow log-scale bands. Cumulative counts identify the value range, or
   *bracket*, that contains each target rank.
2. Recount only the values inside those brackets, using finer bins to narrow the brackets. Once a
   bracket is small enough to sort in one task, count each distinct value to get the exact result.

Every pass is a map-side aggregation that shuffles counts rather than rows, so skew does not matter.
Two passes handle groups of about ten million values, and three handle hundreds of billions.
An input that fits in a single task is sorted directly. The input is read more than once, so
materialise it first if it is nondeterministic or expensive to compute.

A quantile ``q`` lies at the zero-based position ``q * (n - 1)``, interpolated linearly.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lotwise.functions.numbers import as_column
from lotwise.operators.lookup import Lookup
from lotwise.runtime.limits import fits_one_task, max_task_rows
from lotwise.runtime.scratch import checkpoint

MOMENTS = ("n", "mean", "std", "min", "max")

# Bands are about 3% wide. Fewer than 46,000 of them cover the full range of doubles.
_BAND = "floor(signum(_value) * ln(1 + abs(_value)) * 32)"
_MAX_BINS = 65_536


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, ``max`` and named exact quantiles per group.

    Null and NaN values are ignored, and null keys form their own group. Without keys, the result
    always has exactly one row.
    """
    stats = order_statistics(rows, keys, value, list(quantiles.values()))
    quantile_cols = [
        expr(f"quantiles[{index}]").alias(name) for index, name in enumerate(quantiles)
    ]
    return stats.select(*keys, *MOMENTS, *quantile_cols)


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute the :func:`summarise` statistics with two arrays aligned to ``probabilities``.

    ``quantiles`` holds the quantiles. ``neighbours`` holds each one's interpolation inputs: the
    values ``below`` and ``above`` its position, and the ``fraction`` of the way between them.
    """
    values = _values(rows, keys, value, lit(1))
    if fits_one_task(values):
        ranked = values.groupBy(*keys).agg(
            expr("count(*) AS n"),
            expr("avg(_value) AS mean"),
            expr("stddev_samp(_value) AS std"),
            expr("min(_value) AS min"),
            expr("max(_value) AS max"),
            expr("sort_array(collect_list(_value)) AS _by_rank"),
        )
    else:
        ranked = _refine_quantile_brackets(values, keys, probabilities)
    return _interpolate_quantiles(ranked, keys, probabilities)


def weighted_median(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact ``median`` per group, using ``weight`` as each value's frequency."""
    values = _values(rows, keys, value, col(weight))
    if fits_one_task(values):
        return values.groupBy(*keys).agg(
            expr("percentile(_value, 0.5, _weight) AS median")
        )
    stats = _interpolate_quantiles(
        _refine_quantile_brackets(values, keys, [0.5]), keys, [0.5]
    )
    return stats.select(*keys, expr("quantiles[0] AS median"))


def cube_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group produced by :func:`expand_cube_rows`.

    Band counts are computed once at the finest grain and rolled up. Only the few values in bands
    containing a median are then recounted for each group they belong to.
    """
    values = _values(rows, keys, value, lit(1))
    if fits_one_task(values):
        expanded = expand_cube_rows(
            values.groupBy(*keys).agg(collect_list("_value").alias("_all")), keys
        )
        sorted_values = sort_array(flatten(collect_list("_all")))
        ranked = expanded.groupBy(*keys).agg(sorted_values.alias("_all"))
        middle_values = [
            expr(f"_all[(size(_all) - {offset}) DIV 2]") for offset in (1, 0)
        ]
        return ranked.select(
            *keys, interpolate(*middle_values, lit(0.5)).alias("median")
        )
    stats = _interpolate_quantiles(
        _refine_quantile_brackets(values, keys, [0.5], cube=True), keys, [0.5]
    )
    return stats.select(*keys, expr("quantiles[0] AS median"))


def expand_cube_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row for every distinct cube grouping of ``keys``, where null means "all"."""
    grouping_sets = product(*[(key, f"NULL AS {key}") for key in keys])
    structs_sql = ", ".join(
        f"struct({', '.join(grouping_set)})" for grouping_set in grouping_sets
    )
    value_cols = rows.drop(*keys).columns
    return rows.select(
        expr(f"inline(array_distinct(array({structs_sql})))"), *value_cols
    )


def rounded_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute :func:`summarise` statistics for positive values, with a whole-number ``median``.

    Needs one scan at any scale, because all values in a 0.5-wide band round to the same number. If
    the two middle values share a band, any value in it gives the same result; otherwise they are
    the maximum and minimum of their respective bands.
    """
    values = _values(rows, keys, value, lit(1))
    banded = values.withColumn("_band", expr("_value - _value % 0.5"))
    median_brackets = _build_initial_brackets(
        _aggregate_bands(banded, keys), keys, [0.5]
    )
    median = interpolate(F.min("_high"), F.max("_low"), lit(0.5))
    return median_brackets.groupBy(*keys, *MOMENTS).agg(F.round(median).alias("median"))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly from ``lower`` to ``upper``. The result is exact when they are equal."""
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def _values(
    rows: DataFrame, keys: Sequence[str], value: Column | str, weight: Column
) -> DataFrame:
    projected = rows.select(
        *keys, as_column(value).cast("double").alias("_value"), weight.alias("_weight")
    )
    return projected.where("_value IS NOT NULL AND NOT isnan(_value)")


def _positions(probabilities: Sequence[float]) -> str:
    literals = ", ".join(f"{float(probability)!r}D" for probability in probabilities)
    return f"transform(array({literals}), q -> q * (nullif(n, 0) - 1))"


def _interpolate_quantiles(
    ranked: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Interpolate quantiles from ``_by_rank``, an array or a map from zero-based rank to value."""
    neighbours = expr(
        f"""transform({_positions(probabilities)}, p -> named_struct(
            'below', _by_rank[floor(p)], 'above', _by_rank[ceil(p)], 'fraction', p - floor(p)))"""
    )
    quantiles = transform(
        "neighbours", lambda x: interpolate(x.below, x.above, x.fraction)
    )
    neighbours_df = ranked.select(*keys, *MOMENTS, neighbours.alias("neighbours"))
    return neighbours_df.withColumn("quantiles", quantiles)


def _refine_quantile_brackets(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    cube: bool = False,
) -> DataFrame:
    """Narrow brackets until each contains a single distinct value.

    A bracket covers ``_size`` values of one group, from ``_low`` to ``_high``. ``_before`` counts
    the group's smaller values, and ``_ranks`` lists the target ranks inside the bracket.
    """
    max_rows = max_task_rows(values.sparkSession)
    # Brackets with more target ranks get more bins. A null bin count means one bin per value.
    load_factor = f"_size * ceil(size(_ranks) / 2) / {max_rows}"
    n_bins = expr(
        f"if(_low < _high AND {load_factor} > 1, least(ceil(16 * {load_factor}), {_MAX_BINS}), NULL)"
    )

    banded = values.withColumn("_band", expr(_BAND))
    bands = _aggregate_bands(banded, keys)
    cube_members = None
    if cube:
        cube_members = checkpoint(
            expand_cube_rows(bands.withColumn("_own", struct(*keys)), keys)
        )
        bands = _merge_bands(cube_members, keys)
    brackets = _build_initial_brackets(bands, keys, probabilities)
    converged = False
    while not converged:
        indexed = brackets.withColumns(
            {"_id": monotonically_increasing_id(), "_bins": n_bins}
        )
        lookup = Lookup.of(indexed, n_wide=count("_bins"))
        resolved = lookup.table.where("_low = _high").drop("_id", "_bins")
        brackets = _split_brackets(
            banded, lookup.where("_low < _high"), keys, cube_members
        ).unionByName(resolved)
        converged = lookup.measured["n_wide"] == 0

    return (
        brackets.select(*keys, *MOMENTS, "_low", explode("_ranks").alias("_rank"))
        .groupBy(*keys, *MOMENTS)
        .agg(expr("map_from_entries(collect_list(struct(_rank, _low))) AS _by_rank"))
    )


def _bin_aggregates() -> list[Column]:
    agg_exprs = ("sum(_weight) AS _size", "min(_value) AS _low", "max(_value) AS _high")
    return [expr(agg_expr) for agg_expr in agg_exprs]


def _aggregate_bands(banded: DataFrame, keys: Sequence[str]) -> DataFrame:
    return banded.groupBy(*keys, "_band").agg(
        *_bin_aggregates(),
        expr("avg(_value) AS _mean"),
        expr("var_pop(_value) AS _variance"),
    )


def _merge_bands(bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    def weighted_mean(value: Column) -> Column:
        return F.sum(col("_size") * value) / F.sum("_size")

    mean = weighted_mean(col("_mean"))
    variance = weighted_mean(col("_variance") + col("_mean") ** 2) - mean**2
    return bands.groupBy(*keys, "_band").agg(
        F.sum("_size").alias("_size"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
        mean.alias("_mean"),
        F.abs(variance).alias("_variance"),
    )


def _build_initial_brackets(
    bands: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Build the initial brackets, merging each group's moments from its bands to save a scan."""
    group_window = Window.partitionBy(*keys)
    totals = bands.withColumns(
        {
            "n": F.sum("_size").over(group_window),
            "mean": expr("sum(_size * _mean)").over(group_window)
            / F.sum("_size").over(group_window),
            "min": F.min("_low").over(group_window),
            "max": F.max("_high").over(group_window),
            "_before": F.sum("_size").over(group_window.orderBy("_band"))
            - col("_size"),
        }
    )
    sum_squares = expr("sum(_size * (_variance + pow(_mean - mean, 2)))").over(
        group_window
    )
    target_ranks = f"flatten(transform({_positions(probabilities)}, p -> array(floor(p), ceil(p))))"
    stats = totals.withColumns(
        {
            "std": sqrt(try_divide(sum_squares, col("n") - 1)),
            "_ranks": expr(target_ranks),
        }
    )
    return _filter_bins_with_ranks(stats.drop("_mean", "_variance"))


def _split_brackets(
    banded: DataFrame,
    brackets: Lookup,
    keys: Sequence[str],
    cube_members: DataFrame | None,
) -> DataFrame:
    """Count the values inside ``brackets`` in finer bins, keeping the bins with target ranks.

    For a cube, ``cube_members`` maps each group and band to its rows' original keys (``_own``).
    """
    bracket_cols = "_band", "_id", "_low", "_high", "_bins"
    bounds = brackets.select(*keys, *bracket_cols)
    if cube_members is not None:
        key_mapping = cube_members.select(*keys, "_band", "_own")
        member_bounds = bounds.attach(
            key_mapping, [*keys, "_band"], "inner", match_nulls=True
        )
        bounds = Lookup.of(member_bounds.select("_own.*", *bracket_cols))
    in_band = bounds.attach(banded, [*keys, "_band"], "inner", match_nulls=True)
    in_bracket = in_band.where("_value >= _low AND _value <= _high")
    bin_col = expr("coalesce(floor((_value - _low) / (_high - _low) * _bins), _value)")
    bins = in_bracket.groupBy("_id", bin_col.alias("_bin")).agg(*_bin_aggregates())
    cumulative_count = F.sum("_size").over(Window.partitionBy("_id").orderBy("_bin"))
    bins = bins.withColumn("_offset", cumulative_count - col("_size"))

    parent_brackets = brackets.select(
        "_id", *keys, *MOMENTS, "_band", "_before", "_ranks"
    )
    child_brackets = parent_brackets.attach(bins, ["_id"], "inner").withColumn(
        "_before", expr("_before + _offset")
    )
    return _filter_bins_with_ranks(child_brackets.drop("_id", "_bin", "_offset"))


def _filter_bins_with_ranks(bins: DataFrame) -> DataFrame:
    ranks_in_bin = (
        "array_distinct(filter(_ranks, r -> r >= _before AND r < _before + _size))"
    )
    return bins.withColumn("_ranks", expr(ranks_in_bin)).where("size(_ranks) > 0")
