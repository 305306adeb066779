"""Model performance reports, each a single-row DataFrame with nested columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    raise_error,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from lotwise.functions.statistics import error_metrics
from lotwise.reports.errors import ACCURACY

LISTED_DEPARTMENTS = 10
MAX_FOLDS = 100_000


def errors_by_fold(predictions_df: DataFrame) -> DataFrame:
    """Compute error metrics for each backtest fold."""
    by_fold = predictions_df.where("fold IS NOT NULL").groupBy("fold")
    return by_fold.agg(count("*").alias("n_test"), *error_metrics(*ACCURACY))


def fold_summary_aggregates() -> list[Column]:
    """Build the unweighted mean and population standard deviation of key metrics across folds."""
    return [
        agg_fn(metric).alias(f"{metric}_{suffix}")
        for metric in ("rmse", "r2", "mape")
        for suffix, agg_fn in (("mean", avg), ("std", stddev_pop))
    ]


def fold_report(folds: DataFrame) -> DataFrame:
    """Summarise metrics across folds and collect the ``folds`` into a sorted array.

    The report is one row, so computing it fails if there are more than ``MAX_FOLDS`` folds.
    """
    sorted_folds = sort_array(collect_list(struct("fold", *folds.drop("fold").columns)))
    limit_error = raise_error(f"A fold report holds at most {MAX_FOLDS} folds")
    validated_folds = when(count("*") > MAX_FOLDS, limit_error).otherwise(sorted_folds)
    return folds.limit(MAX_FOLDS + 1).agg(
        *fold_summary_aggregates(), validated_folds.alias("folds")
    )


def explode_fold_report(report_df: DataFrame) -> DataFrame:
    """Flatten a fold report to one row per fold, repeating the summary values on each row."""
    return report_df.select(inline("folds"), *report_df.drop("folds").columns)


def holdout_report(errors: DataFrame) -> DataFrame:
    """Report holdout errors overall, by property type, and for the best and worst departments."""

    def collect_segment_metrics(segments_df: DataFrame, segment_alias: str) -> Column:
        metrics = struct(
            "rmse", col("segment").alias(segment_alias), "n", "mae", "r2", "mape"
        )
        return segments_df.agg(sort_array(collect_list(metrics))).scalar()

    departments_df = errors.where("section = 'departement'")
    best_df = departments_df.orderBy("rmse", "segment").limit(LISTED_DEPARTMENTS)
    worst_df = departments_df.orderBy(desc("rmse"), desc("segment")).limit(
        LISTED_DEPARTMENTS
    )
    return errors.where("section = 'overall'").select(
        struct(*ACCURACY, "baseline_rmse").alias("overall"),
        collect_segment_metrics(errors.where("section = 'type'"), "type_local").alias(
            "by_type"
        ),
        collect_segment_metrics(best_df, "code_departement").alias(
            "by_departement_best10"
        ),
        collect_segment_metrics(worst_df, "code_departement").alias(
            "by_departement_worst10"
        ),
        col("n").alias("n_holdout"),
    )
