import random

import pytest

from lotwise.model.timeline import (
    Timeline,
    describe_folds,
    fraction_to_count,
    with_split_labels,
)
from tests.builders import column, day, sales


@pytest.fixture(scope="module")
def in_order():
    """Return sales records sorted by date, then by ID (lexicographically, nulls last).

    Most records share one date so that split boundaries fall within that date.
    """
    same_day_ids = [*sorted(f"b-{i}" for i in range(30)), "é", None]
    rows = [("2020-01-01", "z-1"), ("2020-01-01", "z-2")]
    rows += [("2021-06-15", sale_id) for sale_id in same_day_ids]
    rows += [(f"2022-01-0{i}", f"a-{i}") for i in range(1, 7)]
    return [
        {"date_mutation": day(date), "id_mutation": sale_id} for date, sale_id in rows
    ]


@pytest.fixture(scope="module")
def table(spark, in_order):
    return sales(spark, *random.Random(0).sample(in_order, len(in_order)))


def ids(rows):
    return {
        row["id_mutation"]
        for row in (rows if isinstance(rows, list) else rows.collect())
    }


def test_fraction_to_count_rounds_down_without_float_error():
    assert [
        fraction_to_count(100, 0.29),
        fraction_to_count(19, 0.85),
        fraction_to_count(20, 0.85),
    ] == [29, 16, 17]


@pytest.mark.parametrize("share", [0.0, 0.5, 0.825, 0.85, 1.0])
def test_split_matches_slices_of_sorted_sales(table, in_order, either_plan, share):
    train_df, test_df = Timeline(table).split(share)
    n_train = fraction_to_count(len(in_order), share)
    assert (ids(train_df), ids(test_df)) == (
        ids(in_order[:n_train]),
        ids(in_order[n_train:]),
    )


def test_folds_use_expanding_window_and_end_at_last_sale(table, in_order, either_plan):
    folds = Timeline(table).folds(5)
    assert [(fold.n_train, fold.n_test) for fold in folds] == [
        (n, 6) for n in (10, 16, 22, 28, 34)
    ]
    for fold in folds:
        train_df, test_df = fold.split(table)
        assert ids(train_df) == ids(in_order[: fold.n_train])
        assert ids(test_df) == ids(in_order[fold.n_train : fold.n_train + 6])


def test_split_handles_mistyped_year_at_boundary(spark):
    train_df, test_df = Timeline(
        sales(spark, {}, {"date_mutation": day("0202-05-10")})
    ).split(0.5)
    assert (ids(train_df), ids(test_df)) == ({"sale-00002"}, {"sale-00001"})


def test_describe_folds_is_empty_with_too_few_sales(spark):
    assert describe_folds(sales(spark, *[{}] * 5)).isEmpty()


def test_split_labels_are_assigned_by_row_position(table, in_order, either_plan):
    labelled_df = with_split_labels(table)
    assert column(labelled_df, "id_mutation", "row_position") == [
        row["id_mutation"] for row in in_order
    ]
    assert (
        column(labelled_df, "final_split", "row_position")
        == ["train"] * 36 + ["validation"] * 4
    )
    assert (
        column(labelled_df, "holdout_split", "row_position")
        == ["train"] * 34 + ["test"] * 6
    )
