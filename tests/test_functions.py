import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from lotwise.functions import dates, numbers, statistics
from lotwise.functions import property as homes
from lotwise.functions.nearest import nearest_centre
from lotwise.runtime.literals import create_literal_df
from tests.builders import INF, NAN, column, day, parse_utc_timestamp, session_settings


def assert_expression_results(spark, expression, data_type, cases):
    df = create_literal_df(
        spark, enumerate(value for value, _ in cases), f"i int, value {data_type}"
    )
    actual = column(df.withColumn("result", expression("value")), "result")
    assert actual == [expected for _, expected in cases]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29",
        "2021-06",
        "2021-6-1",
        "01/06/2021",
        "2021-06-01 ",
        "2021-06-01\n",
    ]
    invalid_inputs += ["2021-06-01T00:00", "0000-01-01", "", None]
    cases = [
        ("2024-02-29", day("2024-02-29")),
        *[(text, None) for text in invalid_inputs],
    ]
    assert_expression_results(spark, dates.parse_date, "string", cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = [
        ("12", 12.0),
        (" -1.5 ", -1.5),
        ("+.5", 0.5),
        ("3.", 3.0),
        ("2E3", 2000.0),
    ]
    invalid_inputs = [
        "1,5",
        "1d",
        "0x10",
        "Infinity",
        "1e999",
        "1 000",
        "\t1",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.parse_number,
        "string",
        valid_cases + [(x, None) for x in invalid_inputs],
    )


def test_non_finite_numbers_become_null(spark):
    cases = [(1.5, 1.5), (NAN, None), (INF, None), (-INF, None), (None, None)]
    assert_expression_results(spark, numbers.finite, "double", cases)


def test_clamp_preserves_null(spark):
    cases = [(-1.0, 0.0), (3.0, 3.0), (9.0, 5.0), (None, None)]
    assert_expression_results(
        spark, lambda value: numbers.clamp(value, 0.0, 5.0), "double", cases
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = [
        (parse_utc_timestamp("2025-01-01T23:59:59"), day("2025-01-01")),
        (parse_utc_timestamp("1969-12-31T23:00"), day("1969-12-31")),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_expression_results(spark, dates.utc_date, "timestamp", cases)


def test_surface_band_lower_bound_is_inclusive(spark):
    cases = [
        (29.9, "<30 m²"),
        (30.0, "30-50 m²"),
        (80.0, "80-120 m²"),
        (120.0, "120+ m²"),
    ]
    assert_expression_results(spark, homes.surface_band, "double", cases)


def test_price_band_upper_bound_is_inclusive(spark):
    cases = [
        (2_000.0, 1),
        (2_000.5, 2),
        (20_000.0, 6),
        (99_999.0, 7),
        (100_000.0, None),
    ]
    assert_expression_results(spark, homes.price_band_number, "double", cases)


def test_department_codes_are_trimmed_and_padded(spark):
    cases = [
        (" 7 ", "07"),
        ("07", "07"),
        ("971", "971"),
        ("2a", "2a"),
        ("A", "A"),
        ("  ", None),
    ]
    assert_expression_results(spark, homes.tidy_department, "string", cases)


@pytest.mark.parametrize(
    "values", [[1, 2, 4, 8, 30], [0.1] * 7, [1, 2, 9], [1, 2], [5], []]
)
def test_sample_moments_match_pandas(spark, values):
    df = create_literal_df(spark, zip([*values, None]), "x double")
    moments = (
        statistics.sample_std,
        statistics.sample_skewness,
        statistics.sample_kurtosis,
    )
    series = pd.Series(values, dtype=float)
    expected = [
        None if np.isnan(x) else x for x in (series.std(), series.skew(), series.kurt())
    ]
    assert list(df.agg(*[moment("x") for moment in moments]).first()) == pytest.approx(
        expected
    )


def test_pearson_uses_complete_pairs_and_is_null_for_constant_column(spark):
    rows = [(1, 2, 0.1), (2, 4, 0.1), (3, 6, 0.1), (None, 99, 7.0), (50, None, None)]
    df = create_literal_df(spark, rows, "x double, y double, flat double")
    result = df.agg(
        statistics.pearson("x", "y"), statistics.pearson("x", "flat")
    ).first()
    assert tuple(result) == (pytest.approx(1.0), None)


def test_error_metrics_match_hand_computed_values(spark):
    df = create_literal_df(
        spark, [(100, 90), (200, 230)], "y_true double, y_pred double"
    )
    result = df.agg(
        *statistics.error_metrics("rmse", "mae", "r2", "mape", "biais")
    ).first()
    assert list(result) == pytest.approx([500**0.5, 20, 1 - 500 / 2500, 12.5, -2.5])


@pytest.mark.parametrize("spread", [1e-6, 5.0, 1e6])
def test_nearest_centre_matches_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    # Integer centres and points at multiples of 0.5 produce many exact ties and duplicate centres.
    centres = np.vstack([rng.integers(-6, 6, (300, 2)), rng.normal(0, 0.01, (100, 2))])
    points = np.vstack(
        [rng.normal(0, spread, (9_000, 2)), rng.integers(-12, 12, (3_000, 2)) / 2]
    )
    ids = np.arange(len(centres)) * 10
    df = create_literal_df(
        spark, zip(range(len(points)), *points.T), "i int, x double, y double"
    )

    result_df = df.coalesce(1).select(
        "i", nearest_centre("x", "y", ids, centres).alias("nearest")
    )

    sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    expected = list(zip(ids[sq_distances.argmin(axis=1)], sq_distances.min(axis=1)))
    assert [tuple(row) for row in column(result_df, "nearest")] == expected


def test_nearest_centre_is_null_without_two_finite_coordinates(spark):
    df = create_literal_df(
        spark, [(None, 1.0), (1.0, NAN), (INF, 1.0)], "x double, y double"
    )
    nearest = nearest_centre("x", "y", np.array([4]), np.array([[0.0, 0.0]]))
    assert df.select(count(nearest.id), count(nearest.sq_distance)).first() == (0, 0)
