"""Queries that split the sales chronologically, and train, evaluate and apply the price model.

Queries are independent: any that needs a saved model trains it first. The ``model`` keyword
arguments override ``depth``, ``rate``, ``max_rounds`` or any other boosting setting in the quick
preset. Training is deterministic, so the same arguments produce the same model in every query.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import diagnosis, modelling
from lotwise.model.baselines import backtest_commune_encoding
from lotwise.model.estimates import (
    deduplicate_requests,
    rejected_requests,
    normalise_requests,
)
from lotwise.model.importance import input_importance
from lotwise.model.price_model import PriceModel, TrainingSet
from lotwise.model.timeline import (
    TRAINING_FRACTION,
    Timeline,
    describe_folds,
    with_split_labels,
)
from lotwise.model.tuning import build_param_grid
from lotwise.plans import tables
from lotwise.reports.errors import with_residuals
from lotwise.settings import QUICK_BOOSTING, BoostingSettings
from lotwise.sources.tables import ParquetTable
from lotwise.warehouse import Warehouse


def build_boosting_settings(**model: float) -> BoostingSettings:
    return replace(QUICK_BOOSTING, **model)


def create_trained_warehouse(
    spark: SparkSession, data_dir: str, **model: float
) -> Warehouse:
    """Create a scratch warehouse containing a model trained on the sales."""
    warehouse = Warehouse.scratch(spark)
    modelling.train(
        tables.sales(spark, data_dir), warehouse, build_boosting_settings(**model)
    )
    return warehouse


def temporal_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's chronological row number and its 90/10 and 85/15 split labels."""
    sales = tables.priced(spark, data_dir).select("id_mutation", "date_mutation")
    return with_split_labels(sales).drop("date_mutation")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and boundaries of the five expanding-window folds."""
    return describe_folds(tables.priced(spark, data_dir))


def cross_validate_commune_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold error metrics using the commune target encoding as a baseline predictor."""
    return backtest_commune_encoding(tables.priced(spark, data_dir))


def cross_validate_price_model(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Cross-validate the model on five time series folds, fitting all lookups within each fold."""
    sales = tables.sales(spark, data_dir)
    return modelling.cross_validate(
        sales, Warehouse.scratch(spark), build_boosting_settings(**model)
    )


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (3, 5),
    rates: Sequence[float] = (0.2, 0.4),
    **model: float,
) -> DataFrame:
    """Grid-search depth and learning rate on three time series folds and save the best settings."""
    param_grid = build_param_grid(
        build_boosting_settings(**model), depth=depths, rate=rates
    )
    return modelling.tune(
        tables.sales(spark, data_dir), Warehouse.scratch(spark), param_grid, 3
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Return the training and validation error per boosting round, and the best round."""
    return (
        TrainingSet.prepare(tables.priced(spark, data_dir))
        .boost(build_boosting_settings(**model))
        .curve()
    )


def train_final_model(spark: SparkSession, data_dir: str, **model: float) -> DataFrame:
    """Train and save the model, then predict on its early-stopping set (latest 10% of sales)."""
    model = PriceModel.load(create_trained_warehouse(spark, data_dir, **model).model)
    _, validation_df = Timeline(tables.priced(spark, data_dir)).split(TRAINING_FRACTION)
    predictions = model.predict(validation_df)
    return predictions.selectExpr("id_mutation", "prix_m2", "y_pred AS prix_m2_estime")


def evaluate_holdout(spark: SparkSession, data_dir: str, **model: float) -> DataFrame:
    """Evaluate the model on the latest 15% of sales, overall and by segment."""
    sales = tables.sales(spark, data_dir)
    return modelling.evaluate(
        sales, Warehouse.scratch(spark), build_boosting_settings(**model)
    )


def score_sales_residuals(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Score each sale with the saved model and return the predictions and residuals."""
    model = PriceModel.load(create_trained_warehouse(spark, data_dir, **model).model)
    return with_residuals(model.score(tables.priced(spark, data_dir))).select(
        "id_mutation", "y_true", "y_pred", "residual", "pct_error", "abs_pct"
    )


def feature_importance(spark: SparkSession, data_dir: str, **model: float) -> DataFrame:
    """Return the saved model's feature importances by split count, gain and cover."""
    return input_importance(create_trained_warehouse(spark, data_dir, **model).model)


def normalise_estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate requests, normalise their codes and apply estimator defaults."""
    return normalise_requests(deduplicate_requests(tables.requests(spark, data_dir)))


def rejected_estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid requests with their rejection reasons."""
    rejected_df = rejected_requests(normalise_estimate_requests(spark, data_dir))
    return rejected_df.select("request_id", "problem")


def estimate_properties(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Predict price per m² and total price for each valid request with the saved model."""
    warehouse = create_trained_warehouse(spark, data_dir, **model)
    return modelling.estimate(tables.requests(spark, data_dir), warehouse)


def diagnostic_report(spark: SparkSession, data_dir: str, **model: float) -> DataFrame:
    """Return all diagnostic findings for the clean sales if available, otherwise the raw lots."""
    tables_by_stage = {
        "clean": ParquetTable(spark, tables.path(data_dir, "home_sales")),
        "raw": ParquetTable(spark, tables.path(data_dir, "mutation_lots")),
    }
    warehouse = Warehouse.scratch(spark)

    def train_model() -> None:
        modelling.train(
            tables.sales(spark, data_dir), warehouse, build_boosting_settings(**model)
        )

    diagnosis.diagnose(
        warehouse,
        tables_by_stage,
        train_model if tables_by_stage["clean"].exists() else None,
    )
    return diagnosis.read_findings(warehouse)
