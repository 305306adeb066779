import threading

import pytest

from lotwise.cleaning.values import filter_priced_sales
from lotwise.features.lookups import FeatureLookups
from lotwise.functions.statistics import error_metrics
from lotwise.model.price_model import TrainingSet
from lotwise.model.timeline import Timeline
from lotwise.model.tuning import build_param_grid
from lotwise.model.validation import cross_validate, score_candidates
from lotwise.settings import ZoneSettings
from tests.builders import TINY_BOOSTING_SETTINGS, market, sales, session_settings


def test_candidates_fit_sequentially_on_low_memory_and_reuse_test_features(
    spark, monkeypatch
):
    original_fit = TrainingSet.fit
    original_transform = FeatureLookups.transform
    fit_lock = threading.Lock()
    models = {}
    transform_calls = []

    def fit_with_lock(training_set, settings):
        assert fit_lock.acquire(blocking=False), "Two fits hold their rows at once"
        models[settings] = original_fit(training_set, settings)
        fit_lock.release()
        return models[settings]

    def spy_transform(lookups, df):
        transform_calls.append(df)
        return original_transform(lookups, df)

    monkeypatch.setattr(TrainingSet, "fit", fit_with_lock)
    monkeypatch.setattr(FeatureLookups, "transform", spy_transform)
    sales_df = filter_priced_sales(sales(spark, *market(200)))
    candidates = build_param_grid(TINY_BOOSTING_SETTINGS, depth=[1, 3])
    with session_settings(spark, {"spark.lotwise.maxFittedRowsPerCore": "0"}):
        scores = score_candidates(
            sales_df, candidates, 1, ZoneSettings(zones=4)
        ).collect()

    assert len(transform_calls) == 1
    _, test_df = Timeline(sales_df).folds(1)[0].split(sales_df)
    for settings, row in zip(candidates, scores, strict=True):
        expected = (
            models[settings]
            .score(test_df)
            .agg(*error_metrics("rmse", "r2", "mape"))
            .first()
        )
        assert (row.rmse, row.r2, row.mape) == pytest.approx(tuple(expected), rel=1e-12)


def test_fold_with_empty_test_set_has_null_metrics(spark):
    duplicates_df = filter_priced_sales(sales(spark, *[{"id_mutation": "2022-1"}] * 2))
    sales_df = duplicates_df.union(
        filter_priced_sales(sales(spark, *[{"id_mutation": "2022-2"}] * 4))
    )
    (fold,) = cross_validate(sales_df, TINY_BOOSTING_SETTINGS, 1).collect()
    assert (fold.fold, fold.n_train, fold.rmse, fold.baseline_rmse) == (
        1,
        3,
        None,
        None,
    )
