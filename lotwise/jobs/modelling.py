"""Jobs that build features and train, evaluate and apply the price model.

Only :func:`train` writes the served model. Backtests fit their own models and write only a report.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from lotwise.cleaning.values import filter_priced_sales
from lotwise.features.lookups import FeatureLookups
from lotwise.model import estimates, validation
from lotwise.model.price_model import PriceModel
from lotwise.model.timeline import DEFAULT_FOLDS, with_split_labels
from lotwise.model.tuning import rank_candidates
from lotwise.reports.performance import fold_report, holdout_report
from lotwise.runtime.scratch import stage
from lotwise.runtime.session import run_concurrently
from lotwise.settings import BoostingSettings, ZoneSettings
from lotwise.warehouse import Warehouse

log = logging.getLogger(__name__)

FOLD_REPORT = "cross_validation"
HOLDOUT_REPORT = "evaluation"
TUNING_REPORT = "tuning"
ESTIMATES = "estimates"
REJECTED_REQUESTS = "rejected_requests"


def build_features(
    sales: DataFrame, warehouse: Warehouse, zones: ZoneSettings = ZoneSettings()
) -> None:
    """Fit the lookups on all sales, save them, and write the feature table.

    Each sale's price leaks into its target encodings, so the table suits exploration, not testing.
    """
    lookups, features_df = FeatureLookups.fit_transform(
        filter_priced_sales(sales), zones
    )
    run_concurrently(
        warehouse.spark,
        lambda: lookups.save(warehouse.feature_lookups),
        lambda: warehouse.features.replace(features_df),
    )


def cross_validate(
    sales: DataFrame,
    warehouse: Warehouse,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = DEFAULT_FOLDS,
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Run time-series cross-validation, publish the report, and return the per-fold metrics."""
    fold_metrics = validation.cross_validate(
        filter_priced_sales(sales), settings, n_folds, zones
    )
    warehouse.report(FOLD_REPORT).publish_row(fold_report(fold_metrics))
    return fold_metrics


def train(
    sales: DataFrame,
    warehouse: Warehouse,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = 0,
    zones: ZoneSettings = ZoneSettings(),
) -> None:
    """Train and save the served model, cross-validating before the save unless ``n_folds`` is 0."""
    tasks = [lambda: PriceModel.fit(filter_priced_sales(sales), settings, zones)]
    if n_folds:
        tasks.append(lambda: cross_validate(sales, warehouse, settings, n_folds, zones))
    model, *_ = run_concurrently(warehouse.spark, *tasks)
    model.save(warehouse.model)
    log.info(
        "Saved a model of %d boosting rounds at %s",
        model.rounds_kept,
        warehouse.model.path,
    )


def evaluate(
    sales: DataFrame,
    warehouse: Warehouse,
    settings: BoostingSettings = BoostingSettings(),
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Evaluate on a holdout of the latest sales, publish the report, and return segment metrics."""
    metrics = validation.compute_holdout_metrics(
        filter_priced_sales(sales), settings, zones
    )
    warehouse.report(HOLDOUT_REPORT).publish_row(holdout_report(metrics))
    return metrics


def tune(
    sales: DataFrame,
    warehouse: Warehouse,
    candidates: Sequence[BoostingSettings],
    n_folds: int = DEFAULT_FOLDS,
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Rank candidates on time-series folds and publish the best for :func:`tuned_settings`."""
    ranking_df = rank_candidates(filter_priced_sales(sales), candidates, n_folds, zones)
    ranked_rows = [row.asDict() for row in ranking_df.collect()]
    if not ranked_rows:
        raise ValueError(f"Too few sales for {n_folds} folds")
    best_settings = candidates[ranked_rows[0]["candidate"] - 1]
    warehouse.report(TUNING_REPORT).publish(
        {"best": asdict(best_settings), "ranking": ranked_rows}
    )
    return ranking_df


def tuned_settings(warehouse: Warehouse) -> BoostingSettings:
    """Load the best hyperparameters from the latest :func:`tune` run."""
    return BoostingSettings(**warehouse.report(TUNING_REPORT).read()["best"])


def get_sales_with_estimates(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``final_split`` and ``prix_m2_estime`` to the sales used to train the served model."""
    scored_df = PriceModel.load(warehouse.model).predict(
        with_split_labels(filter_priced_sales(sales))
    )
    return scored_df.withColumnRenamed("y_pred", "prix_m2_estime")


def estimate(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the served model's estimates. Invalid requests go to a separate table."""
    model = PriceModel.load(warehouse.model)
    normalised_df = stage(
        estimates.normalise_requests(estimates.deduplicate_requests(requests))
    )
    estimates_table = warehouse.table(ESTIMATES)
    rejected_table = warehouse.table(REJECTED_REQUESTS)
    run_concurrently(
        warehouse.spark,
        lambda: estimates_table.replace(estimates.estimate(normalised_df, model)),
        lambda: rejected_table.replace(estimates.rejected_requests(normalised_df)),
    )
    if n_rejected := rejected_table.read().count():
        log.warning(
            "%d requests cannot be estimated; see %s", n_rejected, rejected_table.path
        )
    return estimates_table.read()
