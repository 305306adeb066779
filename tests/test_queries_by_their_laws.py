"""Test approximate, sampling and model queries against exact results and holdout accuracy."""

import json
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lotwise.plans import cleaning, features, modelling, profiling, streams
from tests.comparison import assert_same_rows


@pytest.fixture(params=["data", "dirty_data"])
def sample_or_dirty(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_data", "dirty_data"])
def large_or_dirty(request):
    """Include the large dataset so that row counts exceed sketch capacities and sample sizes."""
    return request.getfixturevalue(request.param)


def read(data_dir, table_name):
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    pdf["prix_m2"] = pdf.valeur_fonciere / pdf.surface_reelle_bati.replace(0, np.nan)
    return pdf


def load_priced_sales(data_dir):
    pdf = read(data_dir, "home_sales").query(
        "valeur_fonciere > 0 and surface_reelle_bati > 0"
    )
    return pdf.sort_values(["date_mutation", "id_mutation"]).set_index("id_mutation")


def collect_by_sale_id(df):
    return df.toPandas().set_index("id_mutation")


def assert_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values.dropna())
    ranks = np.array([quantile - rank_error, quantile + rank_error]) * len(
        sorted_values
    )
    low, high = np.clip(
        [math.floor(ranks[0]) - 1, math.ceil(ranks[1])], 0, len(sorted_values) - 1
    )
    assert sorted_values[low] <= estimate <= sorted_values[high]


def assert_similar_proportions(sample, population):
    proportions = [
        values.value_counts(normalize=True) for values in (sample, population)
    ]
    assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.01


def rmse(y_true, y_pred):
    return math.sqrt(((y_true - y_pred) ** 2).mean())


def baseline_rmse(train, test):
    means = train.groupby("code_departement").prix_m2.mean()
    return rmse(
        test.prix_m2, test.code_departement.map(means).fillna(train.prix_m2.mean())
    )


def test_approximate_percentiles(spark, large_or_dirty):
    lots = read(large_or_dirty, "mutation_lots")
    rows = profiling.approx_price_percentiles(spark, large_or_dirty).collect()
    assert len(rows) == 30
    for row in rows:
        assert row.n == lots[row.column_name].count()
        assert_within_rank_error(
            row.estimate, lots[row.column_name], row.per_mille / 1000, 0.0005
        )


def test_approximate_trim_bounds(spark, large_or_dirty):
    prices_by_department = (
        load_priced_sales(large_or_dirty).groupby("code_departement").prix_m2
    )
    rows = cleaning.approx_trim_bounds(spark, large_or_dirty).collect()
    assert len(rows) == prices_by_department.ngroups
    for row in rows:
        prices = prices_by_department.get_group(row.code_departement)
        assert row.heterogeneous == (prices.std() > 0.65 * prices.mean())
        tail_fraction = 0.025 if row.heterogeneous else 0.01
        assert_within_rank_error(row.low, prices, tail_fraction, 0.001)
        assert_within_rank_error(row.high, prices, 1 - tail_fraction, 0.001)
        assert (row.n, row.n_kept) == (
            len(prices),
            prices.between(row.low, row.high).sum(),
        )


def test_approximate_commune_incomes(spark, large_or_dirty):
    prices = dict(
        list(load_priced_sales(large_or_dirty).groupby("code_commune").prix_m2)
    )
    rows = features.approx_commune_income(spark, large_or_dirty).collect()
    assert len(rows) == len(prices)
    for commune, n_sales, median, income in rows:
        assert_within_rank_error(median, prices[commune], 0.5, 0.005)
        assert (n_sales, income) == (
            len(prices[commune]),
            np.clip(8 * median + 5e3, 15e3, 80e3),
        )


def test_approximate_distinct_counts(spark, large_or_dirty):
    lots = read(large_or_dirty, "mutation_lots")
    rows = profiling.approx_distinct_coverage(spark, large_or_dirty).collect()
    assert {row.annee_source for row in rows} == {None, *lots.annee_source}
    for year, n_lots, *estimates in rows:
        subset = lots[lots.annee_source == year] if year else lots
        key_values = subset[
            ["id_mutation", "code_commune", "adresse_nom_voie", "code_departement"]
        ]
        assert n_lots == len(subset)
        assert estimates == pytest.approx(list(key_values.nunique()), rel=0.05, abs=2)


def test_price_surface_sample_is_uniform(spark, large_or_dirty):
    eligible = (
        read(large_or_dirty, "mutation_lots")
        .dropna(subset="prix_m2")
        .set_index("line_id")
    )
    sample = (
        profiling.price_surface_sample(spark, large_or_dirty)
        .toPandas()
        .set_index("line_id")
    )
    assert sample.index.nunique() == len(sample) == min(30_000, len(eligible))
    source = eligible.loc[sample.index]
    assert sample.equals(source[sample.columns])
    assert_similar_proportions(source.code_departement, eligible.code_departement)
    assert_similar_proportions(source.annee_source, eligible.annee_source)


def test_gps_map_sample_is_uniform(spark, large_or_dirty):
    eligible = load_priced_sales(large_or_dirty).dropna(
        subset=["latitude", "longitude"]
    )
    sample = collect_by_sale_id(profiling.gps_map_sample(spark, large_or_dirty))
    assert sample.index.nunique() == len(sample) == min(50_000, len(eligible))
    source = eligible.loc[sample.index]
    assert np.allclose(sample.log_prix_m2, np.log1p(source.prix_m2))
    assert sample.mainland.equals(
        source.latitude.between(41, 51) & source.longitude.between(-5, 10)
    )
    assert_similar_proportions(source.code_departement, eligible.code_departement)


def test_normal_qq_points(spark, sample_or_dirty, either_plan):
    log_prices = np.log1p(load_priced_sales(sample_or_dirty).prix_m2)
    normal = NormalDist(log_prices.mean(), log_prices.std())
    expected = [
        (
            step,
            float(log_prices.quantile(q)),
            NormalDist().inv_cdf(q),
            normal.inv_cdf(q),
        )
        for step in range(1, 1000)
        for q in [step / 1000]
    ]
    assert_same_rows(profiling.target_qq_points(spark, sample_or_dirty), expected)


@pytest.mark.parametrize(
    ("scale", "k"), [("dirty_data", 50), ("small_data", 50), ("data", 500)]
)
def test_zone_clustering_converges(spark, request, scale, k):
    data_dir = request.getfixturevalue(scale)
    points = read(data_dir, "home_sales")[["latitude", "longitude"]].dropna()
    zones = features.fit_geo_zones(spark, data_dir).orderBy("geo_cluster").toPandas()

    sq_distances = (
        (points.to_numpy()[:, None] - zones[points.columns].to_numpy()) ** 2
    ).sum(axis=2)
    labels = sq_distances.argmin(axis=1)
    assert 0.9 * k <= len(zones) <= zones.geo_cluster.max() + 1 <= k
    assert list(zones.n_sales) == list(np.bincount(labels))
    assert np.allclose(zones.cost, np.bincount(labels, sq_distances.min(axis=1)))
    recentred_sq_errors = (points - points.groupby(labels).transform("mean")) ** 2
    assert recentred_sq_errors.to_numpy().sum() >= 0.98 * zones.cost.sum()


def test_feature_table_matches_pandas_given_fitted_zones(spark, sample_or_dirty):
    sales = load_priced_sales(sample_or_dirty)
    actual = collect_by_sale_id(features.build_feature_table(spark, sample_or_dirty))
    assert len(actual) == len(sales)
    actual = actual.loc[sales.index]
    target = np.log1p(sales.prix_m2)

    for column_name, groups, smoothing in [
        ("code_departement_te", sales.code_departement, 20),
        ("prix_m2_median_commune_te", sales.code_commune, 10),
        ("geo_cluster_te", actual.geo_cluster, 15),
    ]:
        total, n = (
            target.groupby(groups).transform(agg).fillna(0) for agg in ("sum", "count")
        )
        assert np.allclose(
            actual[column_name], (total + smoothing * target.mean()) / (n + smoothing)
        )
    income = (8 * sales.groupby("code_commune").prix_m2.transform("median") + 5e3).clip(
        15e3, 80e3
    )
    income = income.fillna(income.groupby(sales.code_departement).transform("median"))
    assert np.allclose(actual.revenu_median_commune, income.fillna(income.median()))
    assert np.allclose(actual.latitude, sales.latitude.fillna(sales.latitude.median()))
    assert (actual.geo_cluster == -1).equals(
        sales.latitude.isna() | sales.longitude.isna()
    )


def test_model_beats_department_mean_baseline_in_every_fold(spark, sample_or_dirty):
    sales = load_priced_sales(sample_or_dirty)
    folds = modelling.cross_validate_price_model(spark, sample_or_dirty).collect()
    fold_size = len(sales) // 6
    assert [fold.n_train for fold in folds] == [
        len(sales) - k * fold_size for k in (5, 4, 3, 2, 1)
    ]
    for fold in folds:
        train = sales[: fold.n_train]
        test = sales[fold.n_train : fold.n_train + fold.n_test]
        assert (
            fold.rmse < fold.baseline_rmse == pytest.approx(baseline_rmse(train, test))
        )


def test_model_beats_department_mean_baseline_on_holdout(spark, sample_or_dirty):
    sales = load_priced_sales(sample_or_dirty)
    train = sales[: len(sales) * 85 // 100]
    holdout = sales[len(sales) * 85 // 100 :]
    errors = (
        modelling.evaluate_holdout(spark, sample_or_dirty)
        .toPandas()
        .set_index("segment")
    )
    overall = errors[errors.section == "overall"].loc["all"]
    assert (
        overall.rmse
        < overall.baseline_rmse
        == pytest.approx(baseline_rmse(train, holdout))
    )
    counts = holdout.code_departement.value_counts()
    assert (
        errors.n[errors.section == "departement"].to_dict()
        == counts[counts >= 50].to_dict()
    )
    assert (errors.mae <= errors.rmse).all()


def test_training_scoring_and_early_stopping_curve_are_consistent(
    spark, sample_or_dirty
):
    sales = load_priced_sales(sample_or_dirty)
    train = sales[: len(sales) * 9 // 10]
    validation = sales[len(sales) * 9 // 10 :]
    predictions = collect_by_sale_id(
        modelling.train_final_model(spark, sample_or_dirty)
    )
    scores = collect_by_sale_id(modelling.score_sales_residuals(spark, sample_or_dirty))
    best = (
        modelling.early_stopping_curve(spark, sample_or_dirty).where("is_best").first()
    )

    assert sorted(predictions.index) == sorted(validation.index)
    assert rmse(predictions.prix_m2, predictions.prix_m2_estime) < baseline_rmse(
        train, validation
    )
    assert sorted(scores.index) == sorted(sales.index)
    assert np.allclose(scores.y_pred[predictions.index], predictions.prix_m2_estime)
    assert np.allclose(scores.pct_error, 100 * (1 - scores.y_pred / scores.y_true))
    log_prices = np.log1p(predictions)
    assert best.validation_rmse == pytest.approx(
        rmse(log_prices.prix_m2, log_prices.prix_m2_estime)
    )


def test_most_important_feature_is_location_based(spark, small_data):
    top_feature = modelling.feature_importance(spark, small_data).first()
    assert top_feature.feature in ("revenu_median_commune", "prix_m2_median_commune_te")


def test_batch_and_streaming_estimates_match(spark, sample_or_dirty):
    responses_df = streams.stream_estimate_properties(spark, sample_or_dirty)
    estimated_df = responses_df.where("status = 'estimated'").drop("status")
    batch_df = modelling.estimate_properties(spark, sample_or_dirty)
    assert_same_rows(estimated_df, batch_df.select(estimated_df.columns))


def test_tuning_ranks_all_candidates_by_rmse(spark, dirty_data):
    ranking = (
        modelling.tune_price_model(spark, dirty_data).orderBy("rank_no").toPandas()
    )
    assert sorted(zip(ranking.depth, ranking.rate)) == [
        (3, 0.2),
        (3, 0.4),
        (5, 0.2),
        (5, 0.4),
    ]
    assert ranking.rmse_mean.is_monotonic_increasing
    assert list(ranking.is_best) == [True, False, False, False]
    assert ranking.rmse_mean[0] < ranking.baseline_rmse_mean[0]


def test_diagnostic_report_matches_sales_statistics(spark, dirty_data):
    report = (
        modelling.diagnostic_report(spark, dirty_data).toPandas().set_index("section")
    )
    assert set(zip(report.stage, report.status)) == {("clean", "done")}
    sales = read(dirty_data, "home_sales")
    summary = json.loads(report.finding["summary"])
    assert summary["n_rows"] == len(sales)
    assert summary["prix_m2_median"] == pytest.approx(sales.prix_m2.median())
    assert json.loads(report.finding["overall_errors"])["n"] == len(
        load_priced_sales(dirty_data)
    )
