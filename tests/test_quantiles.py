import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from lotwise.operators import sketches
from lotwise.operators.quantiles import summarise, weighted_median
from lotwise.runtime.limits import TASK_ROWS_SETTING
from lotwise.runtime.literals import create_literal_df
from tests.builders import INF, NAN, get_physical_plan, session_settings
from tests.comparison import assert_same_rows

QUANTILES = {"q0": 0.0, "q1": 0.01, "q25": 0.25, "q50": 0.5, "q975": 0.975, "q100": 1.0}


def assert_quantiles_match_numpy(spark, groups):
    rows = [(key, float(value)) for key, group in groups.items() for value in group]
    df = create_literal_df(
        spark, [*rows, ("no", None), ("no", NAN)], "key string, value double"
    )
    expected = [
        (key, len(group), *map(float, np.quantile(group, list(QUANTILES.values()))))
        for key, group in groups.items()
    ]
    summary_df = summarise(df, ["key"], "value", QUANTILES)
    assert_same_rows(summary_df.select("key", "n", *QUANTILES), expected)


def test_quantiles_match_numpy_for_edge_case_distributions(spark, either_plan):
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(8, 1, 700),
        "narrow": 50 + rng.normal(0, 1e-6, 300),
        "tied": [7.0] * 200 + [6.9999, 7.0001],
        "both signs": rng.normal(0, 1e-3, 200),
        "wide": [-1e300, -1.0, -0.0, 0.0, 1e-300, 1.0, 1e300],
        "single": [3.0],
        None: [1.0, 2.0],
    }
    assert_quantiles_match_numpy(spark, groups)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e9, 1e9, width=32), min_size=1, max_size=60), min_size=8
    )
)
def test_quantiles_match_numpy_for_arbitrary_values(spark, groups):
    with session_settings(spark, {TASK_ROWS_SETTING: "6"}):
        assert_quantiles_match_numpy(
            spark, {str(key): group for key, group in enumerate(groups)}
        )


def test_summary_includes_moments_and_quantiles(spark, either_plan):
    values = np.random.default_rng(1).lognormal(8, 1, 500)
    summary_df = summarise(
        create_literal_df(spark, zip(values), "x double"), [], "x", {"median": 0.5}
    )
    expected = (
        values.mean(),
        values.std(ddof=1),
        values.min(),
        values.max(),
        np.median(values),
    )
    assert list(summary_df.first()) == pytest.approx([500, *expected], rel=1e-12)


def test_infinite_values_sort_first_and_last(spark, either_plan):
    df = create_literal_df(spark, zip([INF, INF, -INF, *range(10)]), "x double")
    summary = summarise(df, [], "x", {"median": 0.5, "top": 1.0}).first()
    assert (summary.min, summary.median, summary.top) == (-INF, 5.0, INF)


def test_all_null_input_returns_one_row(spark, either_plan):
    df = create_literal_df(spark, [(None,)] * 20, "x double")
    assert summarise(df, [], "x", {"median": 0.5}).collect() == [(0, *[None] * 5)]


def test_weighted_median_equals_median_of_repeated_values(spark, either_plan):
    rng = np.random.default_rng(2)
    values = rng.normal(100, 1, 60)
    weights = rng.integers(1, 500, 60)
    rows = [("many", *pair) for pair in zip(values, weights)] + [
        ("even", 1, 3),
        ("even", 4, 3),
    ]
    df = create_literal_df(spark, rows, "key string, value double, weight bigint")
    expected = [("many", float(np.median(np.repeat(values, weights)))), ("even", 2.5)]
    assert_same_rows(weighted_median(df, ["key"], "value", "weight"), expected)


def test_sketches_merged_in_slices_stay_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_SLICE", 3)
    df = spark.range(0, 1_000_000, numPartitions=10)
    summary = sketches.summarise_roughly(
        df, [], "id", {"low": 0.01, "median": 0.5}
    ).first()
    assert summary[:3] == pytest.approx(
        (1e6, 499_999.5, np.arange(1e6).std(ddof=1)), rel=1e-9
    )
    assert summary[3:] == pytest.approx((10_000, 500_000), abs=500)
    assert sketches.summarise_roughly(df.limit(0), [], "id", {"median": 0.5}).isEmpty()


def test_skewed_group_is_not_collected_in_one_task(spark):
    # One group holds a third of the rows, with the values 0, 3, 6 and so on.
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 50)
    df = spark.range(1_200_000).select(key.alias("key"), "id")

    summary_df = summarise(df, ["key"], "id", {"median": 0.5})

    assert "collect_list(_value" not in get_physical_plan(summary_df)
    assert summary_df.where("key = -1").select("n", "median").first() == (
        400_000,
        599_998.5,
    )
