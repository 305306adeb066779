import math

import pytest

from lotwise.cleaning.values import filter_priced_sales
from lotwise.reports import dashboard, distributions, errors, performance, profile
from lotwise.reports import market as market_reports
from lotwise.reports.checklist import quality_checklist
from lotwise.runtime.literals import create_literal_df
from tests.builders import (
    INF,
    NAN,
    column,
    day,
    build_estimate_log,
    lots,
    market,
    sales,
)
from tests.comparison import assert_same_rows


def test_market_medians_round_half_up(spark):
    df = filter_priced_sales(
        sales(spark, {}, {"valeur_fonciere": 80 * 2_501.0}, {"type_local": "X"})
    )
    assert market_reports.prices_by_department_and_type(df).collect() == [
        ("11", "Maison", 2, 2_501.0, 2_501.0, 1.0),
        ("11", "X", 1, 2_500.0, 2_500.0, None),
    ]


def test_monthly_volume_includes_months_without_sales(spark):
    df = sales(
        spark, *[{"date_mutation": day(date)} for date in ("2020-12-31", "2021-03-01")]
    )
    assert column(market_reports.monthly_volume(df), "nb_transactions") == [1, 0, 0, 1]


@pytest.mark.parametrize(
    "view",
    [
        dashboard.totals,
        dashboard.top_departments,
        dashboard.quarterly_trend,
        dashboard.price_histogram,
    ],
)
def test_dashboard_filter_matches_prefiltered_input(spark, view):
    homes = market(80)
    matching_homes = [
        home
        for home in homes
        if home["type_local"] == "Maison" and home["date_mutation"].year in (2020, 2022)
    ]
    unused_columns = (
        "id_mutation",
        "code_commune",
        "nom_commune",
        "latitude",
        "longitude",
    )
    filters = dashboard.DashboardFilter(types={"Maison"}, years=[2020, 2022])
    actual_df = view(
        filter_priced_sales(sales(spark, *homes).drop(*unused_columns)), filters
    )
    assert_same_rows(
        actual_df, view(filter_priced_sales(sales(spark, *matching_homes)))
    )


def test_nan_counts_as_missing_but_infinity_and_empty_string_do_not(spark):
    df = lots(
        spark, *[{"latitude": value} for value in (NAN, None, INF)], {"type_local": ""}
    )
    missing_df = profile.missing_values(df.select("latitude", "type_local"))
    assert missing_df.collect() == [("latitude", 2, 50.0)]


def test_quartiles_use_clipped_prices(spark):
    df = lots(spark, *[{"valeur_fonciere": price} for price in (-100.0, 100.0)])
    expected = [("Maison", 2, 90.0, 22.5, 45.0, 67.5, 0.0, 90.0, 0)]
    assert_same_rows(distributions.price_boxes(df), expected)


def test_small_segments_are_excluded(spark):
    rows = [{"type_local": None}] * 50 + [{"code_departement": "small"}] * 49
    segments_df = errors.errors_by_segment(
        errors.filter_valid_estimates(build_estimate_log(spark, *rows))
    )
    assert_same_rows(
        segments_df, [("code_departement", "11", 50, 500.0, 500.0, None, 20.0, 20.0)]
    )


def test_invalid_log_rows_are_counted_as_skipped(spark):
    invalid_rows = [{"prix_m2_paye": value} for value in (0.0, NAN, None)]
    invalid_rows += [{"log_prix_m2_estime": value} for value in (-INF, None)]
    overall = errors.summarise_estimate_errors(
        build_estimate_log(spark, {}, *invalid_rows)
    ).first()
    assert (overall.n, overall.n_skipped, overall.median_abs_pct) == (
        1,
        5,
        pytest.approx(20),
    )


def test_holdout_report_lists_ten_best_and_ten_worst_departments(spark):
    segments = [("overall", "all", 5.0), ("type", "Maison", 6.0)]
    segments += [("departement", f"{code:02d}", float(code)) for code in range(1, 13)]
    df = create_literal_df(
        spark,
        [(*segment, 60, 1.0, 0.5, 9.0, 20.0) for segment in segments],
        """section string, segment string, rmse double, n bigint, mae double, r2 double,
        mape double, baseline_rmse double""",
    )
    report = performance.holdout_report(df).first()
    assert [entry.rmse for entry in report.by_departement_best10] == list(range(1, 11))
    assert [entry.rmse for entry in report.by_departement_worst10] == list(range(3, 13))
    assert (report.overall.rmse, report.by_type[0].type_local) == (5.0, "Maison")


def test_quality_checks_skip_missing_inputs_and_fail_on_null_metrics(spark):
    checks_df = quality_checklist(lots(spark, {}).drop("latitude", "code_commune"))
    assert checks_df.collect() == [
        ("volume", 1.0, False),
        ("price_outliers", 0.0, True),
        ("surface_missing", 0.0, True),
        ("target_skew", None, False),
    ]


def test_perfect_predictions_pass_r2_check(spark):
    rows = [
        {"prix_m2_paye": price, "log_prix_m2_estime": math.log1p(price)}
        for price in (9, 99)
    ]
    checks_df = quality_checklist(
        lots(spark, {}), errors.filter_valid_estimates(build_estimate_log(spark, *rows))
    )
    assert_same_rows(
        checks_df.where("check_name = 'model_r2'"), [("model_r2", 1.0, True)]
    )
