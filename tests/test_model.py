import math
import shutil
import statistics
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import lit, var_pop

from lotwise.cleaning.values import filter_priced_sales
from lotwise.functions.statistics import rmse
from lotwise.jobs import modelling
from lotwise.model.baselines import with_department_mean
from lotwise.model.boosting import (
    PREDICTION_COLUMN,
    boost,
    get_round_budgets,
    find_early_stopping_rounds,
    with_feature_vector,
)
from lotwise.model.estimates import Property, estimate_property, normalise_requests
from lotwise.model.importance import input_importance
from lotwise.model.price_model import PriceModel, TrainingSet
from lotwise.model.tuning import build_param_grid
from lotwise.schema import MODEL_INPUTS, TARGET, MissingColumnsError
from lotwise.settings import BoostingSettings, ZoneSettings
from lotwise.warehouse import Warehouse
from tests.builders import (
    NAN,
    TINY_BOOSTING_SETTINGS,
    column,
    day,
    market,
    requests,
    sales,
)
from tests.comparison import assert_same_rows

OVERFITTING_SETTINGS = BoostingSettings(
    max_rounds=60, depth=5, rate=0.9, min_leaf_rows=1, patience=2, bins=32
)


@pytest.fixture(scope="module")
def table(spark):
    return sales(spark, *market(600))


@pytest.fixture(scope="module")
def prepared(table):
    return TrainingSet.prepare(filter_priced_sales(table), ZoneSettings(zones=6))


@pytest.fixture(scope="module")
def served(spark, table, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    modelling.train(table, warehouse, TINY_BOOSTING_SETTINGS)
    return warehouse


@pytest.mark.parametrize(
    ("errors", "best", "last"),
    [([3, 2, 1], 3, 3), ([3, 2, 2, 2, 1], 2, 4), ([3, 4, 2, 5], 3, 4), ([1], 1, 1)],
)
def test_training_stops_after_two_rounds_without_improvement(errors, best, last):
    assert find_early_stopping_rounds(errors, patience=2) == (best, last)


def test_at_most_one_trial_fit_precedes_full_fit(prepared, monkeypatch, caplog):
    max_iters, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or original_fit(self, df),
    )
    prepared.boost(
        BoostingSettings(max_rounds=9, depth=1, rate=0.1, patience=1, bins=16)
    )
    assert max_iters == [2, 9]
    assert "The limit of 9 rounds ended training" in caplog.text
    assert get_round_budgets(BoostingSettings()) == [100, 1_500]


def test_training_stops_after_fifty_rounds_without_improvement(prepared):
    no_split_settings = BoostingSettings(
        max_rounds=52, depth=1, row_share=1.0, min_gain=100.0
    )
    # The training target is constant, so rounds after the first leave the predictions unchanged.
    constant_target_df = prepared.training.withColumn(TARGET, lit(8.0))
    run = boost(constant_target_df, prepared.validation, no_split_settings)
    assert (run.best_round, len(run.validation_rmse)) == (1, 51)


def test_min_gain_prunes_weak_splits(prepared):
    settings = BoostingSettings(max_rounds=1, depth=4, bins=16)
    n_nodes = [
        prepared.fit(replace(settings, min_gain=g)).trees.totalNumNodes
        for g in (0, 0.005, 9)
    ]
    assert n_nodes[0] > n_nodes[1] > n_nodes[2] == 1


@pytest.mark.parametrize(
    "mistake", [{"patience": 0}, {"depth": 31}, {"rate": 0}, {"row_share": 2}]
)
def test_invalid_settings_raise_on_construction(mistake):
    with pytest.raises(ValueError, match="must be"):
        BoostingSettings(**mistake)


def test_early_stopping_keeps_best_round(prepared, warehouse):
    run = prepared.boost(OVERFITTING_SETTINGS)
    curve = run.curve().collect()
    (best,) = [row for row in curve if row.is_best]
    assert (
        len(curve)
        == best.round_no + OVERFITTING_SETTINGS.patience
        < OVERFITTING_SETTINGS.max_rounds
    )
    assert best.validation_rmse == min(row.validation_rmse for row in curve)
    assert (best.n_train, best.n_validation) == (540, 60)

    PriceModel(prepared.lookups, run.best_trees(), OVERFITTING_SETTINGS).save(
        warehouse.model
    )
    loaded_model = PriceModel.load(warehouse.model)
    assert loaded_model.rounds_kept == best.round_no
    actual_rmse = [
        loaded_model.trees.transform(df).agg(rmse(TARGET, PREDICTION_COLUMN)).first()[0]
        for df in (prepared.training, prepared.validation)
    ]
    assert actual_rmse == pytest.approx([best.train_rmse, best.validation_rmse])


def test_trial_fit_does_not_change_validation_curve(prepared):
    settings = BoostingSettings(max_rounds=8, depth=1, rate=0.1, bins=16)
    rmse_with_trial_fit = prepared.boost(replace(settings, patience=1)).validation_rmse
    assert rmse_with_trial_fit == pytest.approx(
        prepared.boost(settings).validation_rmse
    )


def test_gains_sum_to_total_loss_reduction(prepared, warehouse):
    no_shrinkage_settings = BoostingSettings(
        max_rounds=3, depth=1, rate=1.0, row_share=1.0, bins=16
    )
    model = prepared.fit(no_shrinkage_settings)
    model.save(warehouse.model)

    importances = input_importance(warehouse.model).collect()

    scored_df = model.trees.transform(prepared.training)
    mse_before, mse_after = scored_df.agg(
        var_pop(TARGET), rmse(TARGET, PREDICTION_COLUMN) ** 2
    ).first()
    assert model.rounds_kept == sum(row.n_splits for row in importances) == 3
    assert sum(row.gain * row.n_splits for row in importances) == pytest.approx(
        540 * (mse_before - mse_after)
    )
    assert {row.cover for row in importances} == {0.0, 540.0}
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert sorted(row.feature for row in importances) == sorted(MODEL_INPUTS)


def test_gain_and_cover_account_for_learning_rate_and_subsampling(prepared, warehouse):
    model = prepared.fit(
        BoostingSettings(max_rounds=10, depth=1, rate=0.03, row_share=0.8)
    )
    model.save(warehouse.model)

    used_features = input_importance(warehouse.model).where("n_splits > 0").collect()

    scored_df = model.trees.transform(prepared.training)
    mse_before, mse_after = scored_df.agg(
        var_pop(TARGET), rmse(TARGET, PREDICTION_COLUMN) ** 2
    ).first()
    total_gain = sum(row.gain * row.n_splits for row in used_features)
    assert total_gain == pytest.approx(540 * (mse_before - mse_after), rel=0.06)
    assert [row.cover for row in used_features] == pytest.approx(
        [540] * len(used_features), rel=0.06
    )


def test_saved_model_matches_model_retrained_on_repartitioned_data(table, served):
    priced_df = filter_priced_sales(table)
    loaded_model = PriceModel.load(served.model)
    retrained_model = PriceModel.fit(priced_df.repartition(3), TINY_BOOSTING_SETTINGS)
    assert_same_rows(
        *[
            m.predict(priced_df).select("id_mutation", "y_pred")
            for m in (loaded_model, retrained_model)
        ]
    )


def test_model_trains_without_commune_or_coordinates(spark):
    sale_without_location = {
        "code_commune": None,
        "latitude": None,
        "surface_terrain": NAN,
    }
    priced_df = filter_priced_sales(sales(spark, *[sale_without_location] * 12))
    predictions = column(
        PriceModel.fit(priced_df, TINY_BOOSTING_SETTINGS).predict(priced_df), "y_pred"
    )
    assert predictions == pytest.approx([2_500] * 12)


def test_training_requires_two_sales_and_feature_columns(spark, table):
    with pytest.raises(ValueError, match="at least 2 sales"):
        PriceModel.fit(filter_priced_sales(sales(spark, {})))
    with pytest.raises(MissingColumnsError, match="type_local_encoded"):
        with_feature_vector(table)


def test_missing_model_or_lookup_raises_descriptive_error(spark, served, warehouse):
    with pytest.raises(FileNotFoundError, match="Nothing has been saved"):
        modelling.estimate(requests(spark, {}), warehouse)
    shutil.copytree(
        served.root, warehouse.root, ignore=shutil.ignore_patterns("commune_incomes")
    )
    with pytest.raises(FileNotFoundError, match="commune_incomes"):
        modelling.estimate(requests(spark, {}), warehouse)


def test_baseline_falls_back_to_global_mean(spark):
    prices = [("1", 80_000.0), ("1", 240_000.0), ("2", 640_000.0)]
    train_df = sales(
        spark, *[{"code_departement": d, "valeur_fonciere": v} for d, v in prices]
    )
    test_df = sales(spark, {"code_departement": "1"}, {"code_departement": "new"})
    assert column(
        with_department_mean(test_df, filter_priced_sales(train_df)), "y_baseline"
    ) == [2e3, 4e3]


def test_cross_validation_reports_folds_without_overwriting_served_model(table, served):
    folds = modelling.cross_validate(
        table, served, TINY_BOOSTING_SETTINGS, n_folds=2
    ).collect()

    assert [(row.n_train, row.n_test) for row in folds] == [(200, 200), (400, 200)]
    assert all(row.rmse < row.baseline_rmse for row in folds)
    report = served.report(modelling.FOLD_REPORT).read()
    assert report["folds"] == [row.asDict() for row in folds]
    assert report["r2_std"] == pytest.approx(np.std([row.r2 for row in folds]))
    assert served.model.version() == 1


def test_holdout_evaluation_has_no_target_leakage(spark, warehouse):
    def get_mean_prediction(price_m2):
        """Derive the mean prediction from the MAE, assuming price_m2 exceeds every prediction."""
        records = market(200)
        for record in records[170:]:
            record["valeur_fonciere"] = price_m2 * record["surface_reelle_bati"]
        metrics_df = modelling.evaluate(
            sales(spark, *records), warehouse, TINY_BOOSTING_SETTINGS
        )
        return price_m2 - metrics_df.first().mae

    assert get_mean_prediction(50_000) == pytest.approx(get_mean_prediction(90_000))
    report = warehouse.report(modelling.HOLDOUT_REPORT).read()
    assert (report["n_holdout"], report["by_type"], report["overall"]["r2"]) == (
        30,
        [],
        None,
    )
    assert not warehouse.model.exists()


def test_cross_validation_has_no_target_leakage(spark, warehouse):
    def get_mean_prediction(price_m2):
        """Derive the mean prediction from the MAPE, assuming price_m2 exceeds every prediction."""
        records = market(200)
        for record in records[100:]:
            record["valeur_fonciere"] = price_m2 * record["surface_reelle_bati"]
        sales_df = sales(spark, *records)
        zone_settings = ZoneSettings(zones=4)
        fold = modelling.cross_validate(
            sales_df, warehouse, TINY_BOOSTING_SETTINGS, 1, zone_settings
        ).first()
        return price_m2 * (1 - fold.mape / 100)

    assert get_mean_prediction(50_000) == pytest.approx(get_mean_prediction(90_000))


def test_estimate_includes_commune_income_and_department_encoding(spark, served):
    def get_prices_m2(column_name=None, code=None):
        records = [record for record in market(600) if record.get(column_name) == code]
        return np.array(
            [
                record["valeur_fonciere"] / record["surface_reelle_bati"]
                for record in records
            ]
        )

    requests_df = requests(spark, {"code_departement": "10", "code_commune": "10003"})
    *_, income, _, encoding = modelling.estimate(requests_df, served).first()

    assert income == round(
        8 * statistics.median(get_prices_m2("code_commune", "10003")) + 5_000
    )
    dept_targets = np.log1p(get_prices_m2("code_departement", "10"))
    global_mean = np.log1p(get_prices_m2()).mean()
    assert encoding == pytest.approx(
        (dept_targets.sum() + 20 * global_mean) / (len(dept_targets) + 20), abs=5e-4
    )


def test_tuning_saves_settings_with_lowest_error(table, warehouse):
    candidates = build_param_grid(
        replace(TINY_BOOSTING_SETTINGS, max_rounds=1), depth=[1, 4]
    )
    ranking_df = modelling.tune(table, warehouse, candidates, n_folds=2)
    assert_same_rows(
        ranking_df.select("rank_no", "depth", "is_best"), [(1, 4, True), (2, 1, False)]
    )
    assert modelling.tuned_settings(warehouse) == candidates[1]


def test_normalise_requests_cleans_values_and_is_idempotent(spark):
    missing_values = {"code_commune": " ", "surface_terrain": NAN, "latitude": None}
    normalised_df = normalise_requests(
        requests(spark, {"code_departement": " 7", **missing_values})
    )
    assert normalised_df.collect() == [
        (1, True, "Maison", 80.0, 4, "07", "07000", 0.0, 46.5, 3.0, day("2025-02-01"))
    ]
    assert_same_rows(normalise_requests(normalised_df), normalised_df)


def test_estimate_reports_invalid_requests_and_deduplicates_valid_ones(spark, served):
    known = {"code_departement": "10", "code_commune": "10000"}
    unknown = {"type_local": "Péniche", "code_departement": "99", "latitude": None}
    unknown["code_commune"] = None
    invalid = [
        {"surface_reelle_bati": NAN},
        {"code_departement": " "},
        {"type_local": None},
    ]
    requests_df = requests(
        spark, known, known, unknown, *invalid, {"request_id": 1, **known}
    )

    known_row, same_property_row, unknown_row = sorted(
        modelling.estimate(requests_df, served).collect()
    )

    assert known_row[1:] == same_property_row[1:]
    assert known_row.prix_total_estime == pytest.approx(
        80 * known_row.prix_m2_estime, abs=41
    )
    assert known_row.revenu_median_commune_estime >= 15_000
    assert unknown_row.revenu_median_commune_estime is None
    assert unknown_row.geo_cluster >= 0
    assert 0 < unknown_row.prix_m2_estime < math.inf
    rejection_reasons = column(
        served.table(modelling.REJECTED_REQUESTS).read(), "problem"
    )
    assert rejection_reasons == ["no positive surface", "no departement", "no type"]


def test_property_estimate_depends_on_location(served):
    model = PriceModel.load(served.model)
    cheap = Property(
        "Maison", 80, 4, "10", "10000", 400.0, latitude=44.0, longitude=0.0
    )
    expensive = replace(cheap, code_commune="10009", latitude=48.5)
    prices = [
        estimate_property(home, model).first().prix_m2_estime
        for home in (cheap, expensive)
    ]
    assert prices == pytest.approx([1_500, 4_200], rel=0.2)
    with pytest.raises(ValueError, match="no positive surface"):
        estimate_property(replace(cheap, surface_reelle_bati=0), model)
