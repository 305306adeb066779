"""Pairwise Pearson correlations computed in a single scan."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

_MOMENTS_SCHEMA = """
    column_a string, mean_a double, squares_a double, min_a double, max_a double,
    column_b string, mean_b double, squares_b double, min_b double, max_b double,
    n double, products double
"""


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` for each column pair, with ``column_a`` before ``column_b`` by name.

    Each correlation uses the ``n_pairs`` rows where both columns are finite. The result is null if
    either is constant over those rows.

    Each task computes pairwise moments for its partition using matrix products, which is several
    times faster than hundreds of SQL aggregates. Only those moments are shuffled.
    """
    names = sorted(columns)
    numeric_df = df.selectExpr(*[f"double(`{name}`)" for name in names])
    moments = numeric_df.mapInArrow(_make_partition_moments_fn(names), _MOMENTS_SCHEMA)

    pair_window = Window.partitionBy("column_a", "column_b")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}")
        - try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    pearson = expr("""if(min(min_a) < max(max_a) AND min(min_b) < max(max_b),
              try_divide(sum(products + n * gap_a * gap_b),
                         sqrt(sum(squares_a + n * gap_a * gap_a))
                         * sqrt(sum(squares_b + n * gap_b * gap_b))),
              NULL) AS pearson""")
    pairs = moments.withColumns(mean_deltas).groupBy("column_a", "column_b")
    return pairs.agg(expr("bigint(sum(n)) AS n_pairs"), pearson)


def _make_partition_moments_fn(names: list[str]) -> Callable[[Iterator], Iterator]:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] describes column i over the rows where columns i and j are both finite.
        n, sums, sum_squares, cross_products = np.zeros((4, len(names), len(names)))
        mins = np.full_like(n, np.inf)
        maxs = np.full_like(n, -np.inf)
        shift = np.full(len(names), np.nan)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            # Shift each column by its first finite value for numerically stable sums of squares.
            for index in np.flatnonzero(np.isnan(shift) & is_finite.any(axis=1)):
                shift[index] = values[index, is_finite[index].argmax()]
            shifted = np.where(is_finite, values - shift[:, None], 0.0)
            indicators = is_finite.astype(float)
            n += indicators @ indicators.T
            sums += shifted @ indicators.T
            sum_squares += shifted**2 @ indicators.T
            cross_products += shifted @ shifted.T
            # Fully finite columns all select the same rows, so one min/max pass covers them.
            all_finite = is_finite.all(axis=1)
            selections = [(all_finite, is_finite)]
            selections += [
                ([index], is_finite & is_finite[index])
                for index in np.flatnonzero(~all_finite)
            ]
            for paired_cols, mask in selections:
                batch_min = values.min(
                    axis=1, where=mask, initial=np.inf, keepdims=True
                )
                batch_max = values.max(
                    axis=1, where=mask, initial=-np.inf, keepdims=True
                )
                mins[:, paired_cols] = np.minimum(mins[:, paired_cols], batch_min)
                maxs[:, paired_cols] = np.maximum(maxs[:, paired_cols], batch_max)

        shifted_means = sums / np.maximum(n, 1)
        a, b = np.triu_indices(len(names), k=1)
        result = {}
        for side, i, j in (("a", a, b), ("b", b, a)):
            result[f"column_{side}"] = [names[index] for index in i]
            result[f"mean_{side}"] = np.nan_to_num(shift)[i] + shifted_means[i, j]
            result[f"squares_{side}"] = (sum_squares - sums * shifted_means)[i, j]
            result[f"min_{side}"] = mins[i, j]
            result[f"max_{side}"] = maxs[i, j]
        result["n"] = n[a, b]
        result["products"] = (cross_products - sums * shifted_means.T)[a, b]
        yield pa.record_batch(result)

    return reduce_batches
