"""Prediction error analysis, overall and by segment.

The reports take *scored* rows: ``y_true`` is the actual price per m² and ``y_pred`` the prediction.
These come from a model's ``score`` or, for an estimate log, from :func:`filter_valid_estimates`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    expm1,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lotwise.functions.numbers import clamp, finite, is_finite, is_positive
from lotwise.functions.property import PRICE_BANDS, price_band_number
from lotwise.functions.statistics import error_metrics, sample_skewness
from lotwise.operators.histograms import bin_index, histogram, stack_series
from lotwise.operators.ordering import top, top_n_by_orderings, with_row_number
from lotwise.operators.quantiles import summarise
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import checkpoint, checkpoint_and_count

# Minimum rows for a segment to be reported, ranked, and ranked by bias. Smaller ones are too noisy.
MIN_SEGMENT_ROWS = 50
MIN_RANKED_ROWS = 100
MIN_BIAS_ROWS = 200

ACCURACY = ("rmse", "mae", "r2", "mape")

_TAILS = {"p01": 0.01, "p99": 0.99}


def filter_valid_estimates(estimates: DataFrame) -> DataFrame:
    """Keep rows with a finite prediction and a positive actual price; add ``y_true``, ``y_pred``."""
    return estimates.where(_is_valid_estimate()).withColumns(
        {"y_true": col("prix_m2_paye"), "y_pred": expm1("log_prix_m2_estime")}
    )


def with_residuals(scored: DataFrame) -> DataFrame:
    """Add ``residual`` (positive for an underestimate) and signed and absolute percentage errors."""
    residual = expr("y_true - y_pred")
    pct_error = try_divide(100 * residual, "y_true")
    return scored.withColumns(
        {"residual": residual, "pct_error": pct_error, "abs_pct": F.abs(pct_error)}
    )


def overall_errors(scored: DataFrame) -> DataFrame:
    """Return one row of error metrics, including the median absolute percentage error."""
    median = summarise(with_residuals(scored), [], "abs_pct", {"median": 0.5}).select(
        "median"
    )
    metrics = scored.agg(F.count("*").alias("n"), *error_metrics(*ACCURACY))
    return metrics.withColumn("median_abs_pct", median.scalar())


def summarise_estimate_errors(estimates: DataFrame) -> DataFrame:
    """Return overall error metrics for an estimate log and the number of invalid rows skipped."""
    n_skipped = estimates.select(F.count("*") - count_if(_is_valid_estimate())).scalar()
    return overall_errors(filter_valid_estimates(estimates)).select(
        "n", n_skipped.alias("n_skipped"), *ACCURACY, "median_abs_pct"
    )


def errors_by_segment(
    scored: DataFrame,
    dimensions: Sequence[str] = ("type_local", "code_departement"),
    min_rows: int = MIN_SEGMENT_ROWS,
) -> DataFrame:
    """Compute error metrics and bias by ``dimension`` and non-null ``segment`` in one scan."""
    return (
        scored.unpivot(["y_true", "y_pred"], list(dimensions), "dimension", "segment")
        .where("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("n"), *error_metrics(*ACCURACY, "biais"))
        .where(col("n") >= min_rows)
    )


def best_and_worst_departments(scored: DataFrame, size: int = 10) -> DataFrame:
    """Return the departments with the lowest and highest RMSE."""
    departments = _aggregate_by_department(
        scored, MIN_SEGMENT_ROWS, error_metrics(*ACCURACY)
    )
    orderings = {
        "best": ["rmse", "code_departement"],
        "worst": [desc("rmse"), desc("code_departement")],
    }
    return top_n_by_orderings(checkpoint(departments), "side", orderings, size)


def department_bias(scored: DataFrame) -> DataFrame:
    """Rank departments by MAPE (highest first) and by bias (most overestimated first)."""
    metric_exprs = error_metrics("rmse", "mape", "biais", digits=2)
    departments, count = checkpoint_and_count(
        _aggregate_by_department(scored, MIN_RANKED_ROWS, metric_exprs)
    )
    too_small = col("n") < MIN_BIAS_ROWS
    ranked = with_row_number(
        departments, [desc("mape"), "code_departement"], "mape_rank", count
    )
    ranked = with_row_number(
        ranked, [too_small, "biais", "code_departement"], "bias_rank", count
    )
    return ranked.withColumns(
        {
            "mape_rank": col("mape_rank").cast("int"),
            "bias_rank": when(~too_small, col("bias_rank").cast("int")),
        }
    )


def errors_by_price_band(scored: DataFrame) -> DataFrame:
    """Compute error metrics and bias by actual price band, including empty bands."""
    bands = create_literal_df(
        scored.sparkSession,
        enumerate(PRICE_BANDS, start=1),
        "band_no int, tranche_prix string",
    )
    band_metrics = scored.groupBy(price_band_number("y_true").alias("band_no")).agg(
        F.count("*").alias("n"), *error_metrics("rmse", "mape", "biais", digits=2)
    )
    return bands.join(broadcast(band_metrics), "band_no", "left").fillna(0, ["n"])


def worst_predictions(scored: DataFrame, size: int = 20) -> DataFrame:
    """Return the predictions with the largest relative error."""
    columns = ["id_mutation", "type_local", "code_departement", "surface_reelle_bati"]
    columns += ["y_true", "y_pred"]
    df = scored.withColumn("surface_reelle_bati", finite("surface_reelle_bati")).select(
        columns
    )
    relative_error = expr("try_divide(abs(y_true - y_pred), y_true)")
    sort_keys = [relative_error.desc(), *map(asc_nulls_last, columns)]
    return with_residuals(top(df, sort_keys, size)).drop("abs_pct")


def residual_histograms(scored: DataFrame) -> DataFrame:
    """Build histograms of residuals and percentage errors.

    Residuals are binned both unclamped and clamped to their 1st and 99th percentiles. Percentage
    errors are clamped to [-100, 100].
    """
    errors = with_residuals(scored).withColumn(
        "pct_error", clamp("pct_error", -100.0, 100.0)
    )
    error_series = {"residual": "residual", "pct_error": "pct_error"}
    stats = summarise(stack_series(errors, error_series), ["series"], "value", _TAILS)
    bin_ranges = stats.selectExpr(
        "series AS measured",
        """stack(3,
            'residual', 'residual', min, max, 80,
            'residual', 'residual_clamped', p01, p99, 100,
            'pct_error', 'pct_error', min, max, 100) AS (source, series, low, high, bins)""",
    ).where("source = measured")
    values = stack_series(errors, error_series | {"residual_clamped": "residual"})
    return histogram(values, "series", bin_ranges).select(
        "series", "bin", "bin_start", "n"
    )


def residual_spread(scored: DataFrame) -> DataFrame:
    """Compute axis limits for the residual plots and the skewness of the residuals."""
    errors = with_residuals(scored)
    values = errors.selectExpr(
        """stack(4, 'pred', y_pred, 'residual', residual, 'pooled', y_true, 'pooled', y_pred)
           AS (series, value)"""
    )
    stats = summarise(values, ["series"], "value", _TAILS)
    limit_specs = [
        ("pred", "p99"),
        ("residual", "p01"),
        ("residual", "p99"),
        ("pooled", "p99"),
    ]
    limits = [
        expr(f"max(if(series = '{series}', {quantile}, NULL)) AS {series}_{quantile}")
        for series, quantile in limit_specs
    ]
    return (
        errors.agg(
            F.count("*").alias("n"), sample_skewness("residual").alias("residual_skew")
        )
        .withColumn("limits", stats.agg(struct(*limits)).scalar())
        .select("n", "limits.*", "residual_skew")
    )


def scatter_grids(
    scored: DataFrame, bins: int = 50, spread: DataFrame | None = None
) -> DataFrame:
    """Build 2D histograms of predicted vs. actual values and residuals vs. predicted values.

    Binning avoids overplotting. Axis limits come from :func:`residual_spread`, out-of-range points
    fall in the edge bins, and empty cells are omitted. Pass a precomputed ``spread`` to avoid
    recomputing its quantiles.
    """
    limits = (residual_spread(scored) if spread is None else spread).fillna(0.0).first()

    def bin_axis(name: str, column: str, low: float, high: float) -> list[Column]:
        index = bin_index(column, lit(low), lit(high), lit(bins))
        start = low + index * (high - low) / bins
        return [index.alias(f"{name}_bin"), start.alias(f"{name}_start")]

    plots = {
        "estimate_by_truth": (
            *bin_axis("x", "y_true", 0.0, limits.pooled_p99),
            *bin_axis("y", "y_pred", 0.0, limits.pooled_p99),
        ),
        "residual_by_estimate": (
            *bin_axis("x", "y_pred", 0.0, limits.pred_p99),
            *bin_axis("y", "residual", limits.residual_p01, limits.residual_p99),
        ),
    }
    cells = [struct(lit(name).alias("plot"), *axes) for name, axes in plots.items()]
    points = with_residuals(scored).select(inline(array(*cells)))
    return points.groupBy(points.columns).agg(F.count("*").alias("n"))


def _is_valid_estimate() -> Column:
    return is_finite("log_prix_m2_estime") & is_positive("prix_m2_paye")


def _aggregate_by_department(
    scored: DataFrame, min_rows: int, metric_exprs: list[Column]
) -> DataFrame:
    departments = (
        scored.where("code_departement IS NOT NULL")
        .groupBy("code_departement")
        .agg(F.count("*").alias("n"), *metric_exprs)
    )
    return departments.where(col("n") >= min_rows)
