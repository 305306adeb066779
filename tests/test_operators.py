import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from lotwise.operators import lookup
from lotwise.operators.correlation import correlation_matrix
from lotwise.operators.histograms import histogram, stack_series, value_ranges
from lotwise.operators.lookup import Lookup
from lotwise.operators.ordering import exact_sample, first_per_key, top, with_row_number
from lotwise.runtime.limits import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    fits_one_task,
)
from lotwise.runtime.literals import create_literal_df
from lotwise.sources.increments import append_new_rows
from tests.builders import INF, column, get_physical_plan, session_settings
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(("size", "fits"), [(0, True), (10, True), (11, False)])
def test_task_row_limit_is_inclusive(spark, size, fits):
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert fits_one_task(spark.range(size)) is fits


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_joins_hot_rare_unknown_and_null_keys(
    spark, either_plan, monkeypatch, how, match_nulls
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    keys = ["hot"] * 30 + [None] * 10 + ["rare", "unknown"]
    values = {"hot": 1, "rare": 2, "unused": 3, None: 4}
    lookup_table = Lookup.of(
        create_literal_df(spark, values.items(), "key string, value int")
    )

    joined_df = lookup_table.attach(
        create_literal_df(spark, zip(keys), "key string"), ["key"], how, match_nulls
    )

    expected = [(key, values.get(key) if key or match_nulls else None) for key in keys]
    assert_same_rows(joined_df, [row for row in expected if how == "left" or row[1]])


def test_distinct_join_keys_do_not_match_on_hash_collision(spark):
    # The hash skips nulls, so these two keys collide.
    df = create_literal_df(spark, [("x", None), (None, "x")], "a string, b string")
    lookup_table = Lookup.of(df.where("a = 'x'").withColumn("value", lit(1)))
    joined_df = lookup_table.attach(df, ["a", "b"], match_nulls=True)
    assert_same_rows(joined_df, [("x", None, 1), (None, "x", None)])


def test_join_keys_of_different_integer_types_match(spark):
    lookup_table = Lookup.of(spark.range(3).withColumn("value", col("id") * 10))
    assert lookup_table.attach(
        create_literal_df(spark, [(2,)], "id int"), ["id"]
    ).collect() == [(2, 20)]


def test_lookup_is_broadcast_only_within_byte_limit(spark):
    df = spark.range(100)
    small_lookup, large_lookup = (
        Lookup.of(df.withColumn("text", lit("x" * size))) for size in (1, 1_000)
    )
    conf = {
        BROADCAST_BYTES_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        assert "SortMergeJoin" not in get_physical_plan(small_lookup.attach(df, ["id"]))
        assert "SortMergeJoin" in get_physical_plan(large_lookup.attach(df, ["id"]))
        assert "SortMergeJoin" not in get_physical_plan(
            large_lookup.where("id < 3").attach(df, ["id"])
        )


def test_row_numbers_are_consecutive_with_skewed_leading_sort_key(spark, either_plan):
    pairs = [(0 if i % 3 == 0 else i, f"id-{i}") for i in range(900)]
    df = create_literal_df(
        spark, random.Random(0).sample(pairs, 900), "day int, id string"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, ["day", "id"], "place", 900)
    expected = [
        (*pair, row_number) for row_number, pair in enumerate(sorted(pairs), start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_top_ranks_without_global_sort(spark):
    ranked_df = top(spark.range(1_000), [desc("id")], 2)
    assert ranked_df.collect() == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_physical_plan(ranked_df)


def test_first_per_key_returns_whole_row_and_uses_partial_aggregation(spark):
    rows = [(3, "a", "late"), (1, "a", None), (5, None, "x"), (4, None, "y")]
    df = create_literal_df(spark, rows, "line int, key string, note string")
    deduplicated_df = first_per_key(df, "key", "line", count_as="n")
    assert_same_rows(deduplicated_df, [(1, "a", None, 2), (4, None, "y", 2)])
    assert "partial_min_by" in get_physical_plan(deduplicated_df)


def test_sample_has_exact_size_and_is_independent_of_partitioning_and_plan(spark):
    df = spark.range(20_000)
    sampled_ids = column(exact_sample(df, ["id"], 1_000, seed=7), "id")
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert (
            column(exact_sample(df.repartition(3), ["id"], 1_000, seed=7), "id")
            == sampled_ids
        )
    assert len(set(sampled_ids)) == 1_000
    assert np.histogram(sampled_ids, bins=4, range=(0, 20_000))[0] == pytest.approx(
        [250] * 4, abs=50
    )
    assert column(exact_sample(df, ["id"], 1_000, seed=8), "id") != sampled_ids


def test_sample_larger_than_table_returns_all_rows(spark, either_plan):
    assert column(exact_sample(spark.range(20), ["id"], 50, seed=1), "id") == list(
        range(20)
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark, either_plan):
    df = create_literal_df(
        spark, [(0, 7), (1, 7), (8, None), (8, None)], "a double, flat double"
    )
    stacked_df = stack_series(df, {"a": "a", "flat": "flat"})
    histogram_df = histogram(
        stacked_df, "series", value_ranges(stacked_df, "series", 4)
    )
    expected = [("a", 0, 0.0, 2), ("a", 1, 2.0, 0), ("a", 2, 4.0, 0), ("a", 3, 6.0, 2)]
    expected += [
        ("flat", bin_index, 7.0, 0 if bin_index else 2) for bin_index in range(4)
    ]
    assert_same_rows(histogram_df.select("series", "bin", "bin_start", "n"), expected)


def test_correlations_are_pairwise_complete_and_match_pandas(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "c"])
    pdf["b"] += pdf["a"]
    pdf["far"] = 1e6 + pdf["c"]
    pdf["flat"] = 0.1
    pdf["void"] = np.nan
    pdf.loc[::7, "a"] = np.nan
    pdf.loc[::5, "b"] = INF
    pdf["flat_where_a"] = np.where(pdf["a"].isna(), pdf["c"], 0.3)
    df = create_literal_df(
        spark, pdf.to_numpy(), ", ".join(f"{name} double" for name in pdf)
    )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = correlation_matrix(df, list(pdf)).collect()

    def count_finite_pairs(a, b):
        return int(np.isfinite(pdf[a] + pdf[b]).sum())

    matrix = pdf.replace(INF, np.nan).corr()
    expected = [
        (
            a,
            b,
            count_finite_pairs(a, b),
            None if np.isnan(matrix[a][b]) else float(matrix[a][b]),
        )
        for a in pdf
        for b in pdf
        if a < b
    ]
    assert_same_rows(actual, expected)


def test_append_new_rows_deduplicates_by_key(spark, warehouse, either_plan):
    table = warehouse.table("seen")
    for keys in ([1, 1, 5], [], [5, 3, 3, 9], [1, 9]):
        append_new_rows(create_literal_df(spark, zip(keys), "key bigint"), table, "key")
    assert column(table.read(), "key") == [1, 3, 5, 9]
