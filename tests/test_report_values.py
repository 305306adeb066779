"""Test reports against hand-computed values, covering ties, nulls and size thresholds."""

import math
import statistics
from statistics import NormalDist

import pytest

from lotwise.cleaning.values import filter_priced_sales
from lotwise.jobs import clean
from lotwise.model.baselines import backtest_commune_encoding
from lotwise.reports import (
    dashboard,
    distributions,
    errors,
    market,
    performance,
    profile,
    target,
)
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import TARGET
from tests.builders import INF, NAN, column, day, lots, sales
from tests.comparison import assert_same_rows

FLAT, HOUSE = "Appartement", "Maison"


def sold(price_m2, surface=80.0, **changes):
    return {
        "valeur_fonciere": price_m2 * surface,
        "surface_reelle_bati": surface,
        **changes,
    }


def build_predictions(spark, *groups):
    """Build a DataFrame with n identical rows per (department, n, y_true, y_pred) group."""
    rows = [
        (f"{dept}", HOUSE, dept, 80.0, y, pred)
        for dept, n, y, pred in groups
        for _ in range(n)
    ]
    schema = """id_mutation string, type_local string, code_departement string,
        surface_reelle_bati double, y_true double, y_pred double"""
    return create_literal_df(spark, rows, schema)


def collect_non_empty_bins(histogram_df):
    return {(row[0], row.bin): row.n for row in histogram_df.where("n > 0").collect()}


@pytest.fixture(scope="module")
def homes(spark):
    rows = [
        ("2022-12-31", HOUSE, "2A", 120.0, 1_000),
        ("2023-01-01", HOUSE, "2A", 30.0, 2_001),
        ("2023-01-31", HOUSE, "01", 30.0, 4_000),
        ("2023-01-15", FLAT, "01", 29.5, 3_000),
        ("2023-03-31", FLAT, "01", 50.0, 5_000),
        ("2023-12-01", FLAT, "01", 80.0, 10_000),
    ]
    overrides = [
        sold(
            price,
            surface,
            date_mutation=day(date),
            type_local=home_type,
            code_departement=dept,
        )
        for date, home_type, dept, surface, price in rows
    ]
    return filter_priced_sales(sales(spark, *overrides, sold(0), sold(1_000, NAN)))


def test_market_reports_are_sorted_and_round_half_up(homes):
    assert market.monthly_prices(homes).collect() == [
        (day("2022-12-01"), HOUSE, 1, 1_000),
        (day("2023-01-01"), FLAT, 1, 3_000),
        (day("2023-01-01"), HOUSE, 2, 3_001),
        (day("2023-03-01"), FLAT, 1, 5_000),
        (day("2023-12-01"), FLAT, 1, 10_000),
    ]
    assert market.prices_by_surface_band(homes).collect() == [
        ("50-80 m²", FLAT, 1, 5_000),
        ("80-120 m²", FLAT, 1, 10_000),
        ("<30 m²", FLAT, 1, 3_000),
        ("120+ m²", HOUSE, 1, 1_000),
        ("30-50 m²", HOUSE, 2, 3_001),
    ]
    assert market.seasonality(homes).collect() == [
        (1, 3, 3_000),
        (3, 1, 5_000),
        (12, 2, 5_500),
    ]


def test_commune_ranking_requires_50_sales_and_breaks_ties_by_code_nulls_last(spark):
    groups = [
        ("few", 49, 9_000),
        (None, 50, 2_000.4),
        ("b", 50, 2_000.3),
        ("a", 51, 1_999.5),
    ]
    df = sales(
        spark, *[sold(p, code_commune=code) for code, n, p in groups for _ in range(n)]
    )
    ranking = market.dearest_communes(filter_priced_sales(df)).collect()
    assert ranking == [(1, "a", 51, 2_000), (2, "b", 50, 2_000), (3, None, 50, 2_000)]


def test_quarterly_prices_and_trend(homes):
    expected = [("2022-Q4", 2022, 4, 1, 1e3), ("2023-Q1", 2023, 1, 4, 3_500.0)]
    assert_same_rows(
        market.quarterly_prices(homes), [*expected, ("2023-Q4", 2023, 4, 1, 1e4)]
    )
    assert_same_rows(
        dashboard.quarterly_trend(homes, dashboard.DashboardFilter(types=[HOUSE])),
        [(day("2022-10-01"), HOUSE, 1e3), (day("2023-01-01"), HOUSE, 3_000.5)],
    )


def test_department_profile_and_dispersion_alert_above_80_percent(spark):
    prices = {"at": (200, 1_000, 1_800), "above": (199, 1_000, 1_801), "alone": (700,)}
    rows = [
        sold(price, code_departement=code)
        for code, group in prices.items()
        for price in group
    ]
    df = filter_priced_sales(sales(spark, *rows))
    assert_same_rows(
        market.department_profile(df).where("code_departement != 'above'"),
        [
            ("at", 3, 1e3, 1e3, 800.0, 360.0, 1_640.0, 80.0),
            ("alone", 1, 700.0, 700.0, None, 700.0, 700.0, None),
        ],
    )
    ranking = market.most_mixed_departments(df).drop("n", "prix_median").collect()
    assert ranking == [
        (1, "above", 80.1, True),
        (2, "at", 80.0, False),
        (3, "alone", None, False),
    ]
    top_df = dashboard.top_departments(df, size=2).select(
        "ranking", "rank_no", "code_departement"
    )
    ranks = [(1, "above"), (2, "at")]
    assert_same_rows(
        top_df, [(metric, *rank) for metric in ("price", "volume") for rank in ranks]
    )


def test_dashboard_totals_cover_all_type_and_year_groupings(homes, either_plan):
    first = day("2022-12-31")
    new_year = day("2023-01-01")
    last = day("2023-12-01")
    assert_same_rows(
        dashboard.totals(homes),
        [
            (None, None, 6, first, last, 3_500.0, 40.0),
            (None, 2022, 1, first, first, 1_000.0, 120.0),
            (None, 2023, 5, new_year, last, 4_000.0, 30.0),
            (HOUSE, None, 3, first, day("2023-01-31"), 2_001.0, 30.0),
            (HOUSE, 2022, 1, first, first, 1_000.0, 120.0),
            (HOUSE, 2023, 2, new_year, day("2023-01-31"), 3_000.5, 30.0),
            (FLAT, None, 3, day("2023-01-15"), last, 5_000.0, 50.0),
            (FLAT, 2023, 3, day("2023-01-15"), last, 5_000.0, 50.0),
        ],
    )


def test_dashboard_filter_options(homes):
    types = [("type_local", FLAT, 3), ("type_local", HOUSE, 3)]
    assert_same_rows(
        dashboard.choices(homes), [*types, ("annee", "2022", 1), ("annee", "2023", 5)]
    )


def test_value_shares_exclude_nulls_and_count_unlisted_values_in_total(spark):
    rows = [("", "2021-01-01", 1.0), (HOUSE, "2021-02-30", 2.0)]
    rows += [(None, None, 2.0), (None, "x", NAN)]
    columns = "type_local", "date_mutation", "nombre_pieces_principales"
    assert_same_rows(
        profile.value_shares(
            lots(spark, *[dict(zip(columns, row)) for row in rows]), 1
        ),
        [
            ("type_local", "", None, 1, 50.0),
            ("type_local", HOUSE, None, 1, 50.0),
            ("annee", None, 2021.0, 1, 100.0),
            ("rooms", None, 1.0, 1, 100 / 3),
        ],
    )


def test_summary_statistics_for_numeric_and_string_columns(spark):
    rows = zip([-10.0, 0.0, 10.0, INF, None, NAN], ["a", "B", "a", "B", "", None])
    df = lots(
        spark,
        *[{"latitude": x, "longitude": None, "nom_commune": name} for x, name in rows],
    )
    percentiles = -9.8, -9.0, -8.0, -5.0, 0.0, 5.0, 8.0, 9.0, 9.8, 9.98
    assert_same_rows(
        profile.describe_numbers(df, ["latitude", "longitude"]),
        [
            ("latitude", 3, 0.0, 10.0, -10.0, *percentiles, 10.0),
            ("longitude", 0, *[None] * 14),
        ],
    )
    assert_same_rows(
        profile.describe_texts(df, ["nom_commune", "code_postal"]),
        [("nom_commune", 5, 3, "B", 2), ("code_postal", 0, 0, None, 0)],
    )


def test_price_ranges_are_inclusive_and_extremes_break_ties_by_line_id(spark):
    prices = 0, 200, 500, 15_000, 20_000, 25_000, 25_000, 200
    df = lots(spark, *map(sold, prices), sold(1, 0.0))
    expected = [
        (200, 25_000, 8, 1, 12.5),
        (500, 20_000, 8, 5, 62.5),
        (500, 15_000, 8, 6, 75.0),
    ]
    assert_same_rows(profile.price_range_exclusions(df), expected)
    assert_same_rows(
        profile.extreme_prices(df, 2).select("side", "rank_no", "line_id"),
        [("highest", 1, 6), ("highest", 2, 7), ("lowest", 1, 2), ("lowest", 2, 8)],
    )


def test_gps_coverage(spark):
    coordinates = [(51.0, -5.0), (51.01, 0.0), (45.0, NAN), (None, None)]
    df = lots(spark, *[{"latitude": lat, "longitude": lon} for lat, lon in coordinates])
    assert profile.gps_coverage(df).collect() == [(4, 75, 50, 2, 1, 50)]


def test_distinct_coverage_returns_total_row_for_empty_input(spark):
    assert profile.distinct_coverage(lots(spark)).collect() == [(None, 0, 0, 0, 0, 0)]
    coverage_df = profile.distinct_coverage(lots(spark, {}, {}))
    assert_same_rows(coverage_df, [(None, 2, 2, 1, 0, 1), (2022, 2, 2, 1, 0, 1)])


def test_rejected_lots_are_stored_with_failed_rule_and_raw_values(spark, warehouse):
    clean.store_rejected_lots(
        lots(spark, {}, {"date_mutation": "?"}, sold(2_000, 8.0)), warehouse
    )
    rejected_df = warehouse.table(clean.REJECTED_LOTS).read()
    expected = [(2, "cast", "?"), (3, "surface", "2022-05-10")]
    assert_same_rows(
        rejected_df.select("line_id", "verdict", "date_mutation"), expected
    )


def test_department_rankings_apply_minimum_row_counts(spark):
    counts = {
        "a": 49,
        "b": 50,
        "c": 99,
        "d": 100,
        "e": 199,
        "f": 200,
        "g": 200,
        None: 200,
    }
    estimates = 1_000, 990, 1_010, 1_300, 700, 900, 1_200, 1
    df = build_predictions(
        spark,
        *[
            (dept, n, 1e3, float(pred))
            for (dept, n), pred in zip(counts.items(), estimates)
        ],
    )
    assert_same_rows(
        errors.best_and_worst_departments(df, 2).select(
            "side", "rank_no", "code_departement"
        ),
        [("best", 1, "b"), ("best", 2, "c"), ("worst", 1, "e"), ("worst", 2, "d")],
    )
    assert_same_rows(
        errors.department_bias(df),
        [
            ("d", 100, 300.0, 30.0, -30.0, 1, None),
            ("e", 199, 300.0, 30.0, 30.0, 2, None),
            ("f", 200, 100.0, 10.0, 10.0, 4, 2),
            ("g", 200, 200.0, 20.0, -20.0, 3, 1),
        ],
    )


def test_worst_predictions_break_ties_by_id_and_keep_duplicates(spark):
    df = build_predictions(
        spark, ("b", 1, 100.0, 50.0), ("a", 2, 200.0, 300.0), ("c", 1, 1e4, 9e3)
    )
    worst_df = errors.worst_predictions(df, 3).select(
        "rank_no", "id_mutation", "pct_error"
    )
    assert worst_df.collect() == [(1, "a", -50), (2, "a", -50), (3, "b", 50)]


def test_residual_spread_histograms_and_scatter_grids(spark):
    # The residuals are -200, 0 and 500.
    df = build_predictions(
        spark, ("a", 1, 100.0, 300.0), ("b", 1, 200.0, 200.0), ("c", 1, 600.0, 100.0)
    )
    skew = 1.5 * (-(300**3) - 100**3 + 400**3) / 130_000**1.5
    assert_same_rows(
        errors.residual_spread(df), [(3, 298.0, -196.0, 490.0, 585.0, skew)]
    )
    bins = {
        "residual": (0, 22, 79),
        "residual_clamped": (0, 28, 99),
        "pct_error": (0, 54, 99),
    }
    expected = {
        (series, index): 1 for series, indices in bins.items() for index in indices
    }
    assert collect_non_empty_bins(errors.residual_histograms(df)) == expected
    cells = {"estimate_by_truth": [(1, 5), (3, 3), (9, 1)]}
    cells["residual_by_estimate"] = [(9, 0), (6, 2), (3, 9)]
    assert_same_rows(
        errors.scatter_grids(df, 10).select("plot", "x_bin", "y_bin", "n"),
        [(plot, *cell, 1) for plot, plot_cells in cells.items() for cell in plot_cells],
    )


def test_histograms_clip_outliers(spark):
    df = lots(
        spark, *[{"surface_reelle_bati": surface} for surface in (-5.0, 100.0, 400.0)]
    )
    histograms_df = distributions.value_histograms(df).where(
        "series IN ('price', 'surface')"
    )
    # Surface bins span 0 to the 99th percentile (394), and all prices are equal.
    surface_bins = {("surface", index): 1 for index in (0, 20, 79)}
    assert collect_non_empty_bins(histograms_df) == {("price", 0): 3, **surface_bins}
    by_type_df = distributions.surface_histogram_by_type(df)
    assert collect_non_empty_bins(by_type_df) == {
        (HOUSE, 0): 1,
        (HOUSE, 20): 1,
        (HOUSE, 59): 1,
    }
    assert column(by_type_df, "bin_start", by="bin") == list(range(0, 300, 5))


def test_target_density_and_fitted_normal_pdf(spark):
    df = filter_priced_sales(sales(spark, *[sold(math.expm1(x)) for x in (6, 7, 10)]))
    normal = NormalDist(23 / 3, statistics.stdev([6, 7, 10]))
    expected = [(0, 7.0, 2, 1 / 3, normal.pdf(7)), (1, 9.0, 1, 1 / 6, normal.pdf(9))]
    assert_same_rows(target.density_against_normal(df, 2), expected)


def test_numeric_columns_are_ranked_by_absolute_correlation(spark):
    rows = zip(
        [1.0, 2.0, 3.0, None], [1, 3, 2, 9], [9.0, None, 1.0, 9.0], [5, 5, 5, 1], "wxyz"
    )
    schema = f"{TARGET} double, up int, down double, flat int, name string"
    ranking_df = target.correlations_with_target(create_literal_df(spark, rows, schema))
    assert_same_rows(ranking_df, [("down", 2, -1.0, 1), ("up", 3, 0.5, 2)])


def test_commune_baseline_uses_only_earlier_sales(spark):
    rows = [("a", 7), ("b", 9), ("a", 8), ("new", 10)]
    df = filter_priced_sales(
        sales(spark, *[sold(math.expm1(x), code_commune=code) for code, x in rows])
    )
    residuals = [math.exp(8) - math.exp((7 + 10 * 8) / 11), math.exp(10) - math.exp(8)]
    fold_df = backtest_commune_encoding(df, 1).select("fold", "rmse", "mae")
    assert_same_rows(
        fold_df, [(1, math.hypot(*residuals) / 2**0.5, sum(residuals) / 2)]
    )


def test_fold_report_raises_above_max_folds(spark, monkeypatch):
    monkeypatch.setattr(performance, "MAX_FOLDS", 2)
    folds_df = spark.range(3).selectExpr(
        "id AS fold", "1D AS rmse", "1D AS r2", "1D AS mape"
    )
    assert len(performance.fold_report(folds_df.limit(2)).first().folds) == 2
    with pytest.raises(Exception, match="at most 2 folds"):
        performance.fold_report(folds_df).collect()
