"""Out-of-time validation of the price model.

Lookups, trees and the early stopping round are all fitted only on sales before the test period.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from threading import Semaphore
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, struct

from lotwise.functions.statistics import error_metrics, rmse
from lotwise.model.baselines import with_department_mean
from lotwise.model.price_model import TrainingSet
from lotwise.model.timeline import DEFAULT_FOLDS, Fold, Timeline
from lotwise.reports.errors import MIN_SEGMENT_ROWS
from lotwise.runtime.limits import max_fitted_rows
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import checkpoint
from lotwise.runtime.session import run_concurrently
from lotwise.settings import BoostingSettings, ZoneSettings

log = logging.getLogger(__name__)

_SCORES_SCHEMA = """candidate int, fold int, n_train bigint, n_test bigint, best_iter int,
    rmse double, r2 double, mape double, baseline_rmse double"""


def cross_validate(
    sales: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    n_folds: int = DEFAULT_FOLDS,
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Return row counts, best iteration, metrics and baseline RMSE per expanding-window fold."""
    return score_candidates(sales, [settings], n_folds, zones).drop("candidate")


def score_candidates(
    sales: DataFrame,
    candidates: Sequence[BoostingSettings],
    n_folds: int = DEFAULT_FOLDS,
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Cross-validate several hyperparameter settings, numbered from 1 in ``candidate``.

    All candidates share each fold's training and test features. Spark ML caches the input of every
    fit, so concurrency is capped to keep the combined training data within memory.
    """
    spark = sales.sparkSession
    folds = Timeline(sales).folds(n_folds)
    train_sizes = sorted(
        (fold.n_train for fold in folds for _ in candidates), reverse=True
    )
    max_rows = max_fitted_rows(spark)
    fit_semaphore = Semaphore(
        max(sum(total <= max_rows for total in accumulate(train_sizes)), 1)
    )

    def run_throttled(fit_fn: Callable, *args: Any) -> Any:
        with fit_semaphore:
            return fit_fn(*args)

    def score_fold(fold: Fold) -> list[tuple]:
        train_df, test_df = fold.split(sales)
        training_set, test_df = run_concurrently(
            spark,
            partial(run_throttled, TrainingSet.of_fold, sales, fold, zones),
            partial(with_department_mean, test_df, train_df),
        )
        models = run_concurrently(
            spark,
            *[
                partial(run_throttled, training_set.fit, settings)
                for settings in candidates
            ],
        )
        metric_cols = _metric_columns("rmse", "r2", "mape")
        metrics_df = (
            training_set.score(models, test_df)
            .groupBy("model_no")
            .agg(struct(*metric_cols))
        )
        metrics_by_model = dict(metrics_df.collect())
        rows = []
        for candidate_no, model in enumerate(models, start=1):
            # Duplicates of the sale at a split boundary all fall before it, so a test set can be empty.
            metrics = metrics_by_model.get(candidate_no - 1, [None] * len(metric_cols))
            log.info("Fold %d, candidate %d: %s", fold.number, candidate_no, metrics)
            counts = fold.n_train, fold.n_test, model.rounds_kept
            rows.append((candidate_no, fold.number, *counts, *metrics))
        return rows

    scores = run_concurrently(spark, *[partial(score_fold, fold) for fold in folds])
    return create_literal_df(spark, sum(scores, []), _SCORES_SCHEMA)


def compute_holdout_metrics(
    sales: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    zones: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Compute metrics on the latest 15% of sales: ``overall``, by ``type`` and by ``departement``.

    The served model was trained on those sales, so a separate model is fitted on the earlier ones.
    """
    fold = Timeline(sales).holdout()
    train_df, holdout_df = fold.split(sales)
    model, holdout_df = run_concurrently(
        sales.sparkSession,
        lambda: TrainingSet.of_fold(sales, fold, zones).fit(settings),
        partial(with_department_mean, holdout_df, train_df),
    )
    value_cols = ["y_true", "y_pred", "y_baseline"]
    section_exprs = [
        "'all' AS overall",
        "type_local AS type",
        "code_departement AS departement",
    ]
    metrics_df = (
        model.score(holdout_df)
        .selectExpr(*value_cols, *section_exprs)
        .unpivot(value_cols, None, "section", "segment")
        .where("segment IS NOT NULL")
        .groupBy("section", "segment")
        .agg(count("*").alias("n"), *_metric_columns("rmse", "mae", "r2", "mape"))
    )
    return checkpoint(
        metrics_df.where(f"section = 'overall' OR n >= {MIN_SEGMENT_ROWS}")
    )


def _metric_columns(*names: str) -> list[Column]:
    return [*error_metrics(*names), rmse("y_true", "y_baseline").alias("baseline_rmse")]
