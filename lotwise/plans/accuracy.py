"""Prediction accuracy queries over an estimator's log."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import tables
from lotwise.reports import errors, performance
from lotwise.warehouse import Warehouse


def error_metrics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimator's overall error in euros per m²."""
    return errors.summarise_estimate_errors(tables.estimate_log(spark, data_dir))


def error_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias per property type and per département."""
    return errors.errors_by_segment(_load_scored_estimates(spark, data_dir))


def best_worst_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten départements with the lowest error and the ten with the highest."""
    return errors.best_and_worst_departments(_load_scored_estimates(spark, data_dir))


def department_error_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank départements by error and by bias (systematic under- or overestimation)."""
    return errors.department_bias(_load_scored_estimates(spark, data_dir))


def errors_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias for seven bands of the actual price."""
    return errors.errors_by_price_band(_load_scored_estimates(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 estimates with the largest relative error."""
    return errors.worst_predictions(_load_scored_estimates(spark, data_dir))


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of residuals and percentage errors."""
    return errors.residual_histograms(_load_scored_estimates(spark, data_dir))


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute axis limits and skewness for the residual plots."""
    return errors.residual_spread(_load_scored_estimates(spark, data_dir))


def residual_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50 x 50 histograms of predicted vs. actual and residual vs. predicted values."""
    return errors.scatter_grids(_load_scored_estimates(spark, data_dir))


def fold_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish backtest fold metrics with their mean and std as JSON, then read them back."""
    report = performance.fold_report(
        performance.errors_by_fold(_load_scored_estimates(spark, data_dir))
    )
    document = Warehouse.scratch(spark).report("backtest")
    document.publish_row(report)
    return performance.explode_fold_report(document.read_row(report.schema))


def _load_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.filter_valid_estimates(tables.estimate_log(spark, data_dir))
