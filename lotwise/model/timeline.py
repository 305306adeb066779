"""Time-based splits, so that a model is always tested on sales later than its training data.

Sales are ordered by date and then by id, nulls last. Splitting avoids a global sort or row
numbering: it finds the sale at the split point, then filters each side on date and id.
"""

import datetime
import math
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, expr, lit, when

from lotwise.operators.ordering import with_row_number
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import require_columns

# The fraction of sales used to train the served model, and the fraction before the hold-out set.
TRAINING_FRACTION = 0.9
PRE_HOLDOUT_FRACTION = 0.85
DEFAULT_FOLDS = 5


def fraction_to_count(n_sales: int, fraction: float) -> int:
    """Return ``floor(fraction * n_sales)`` without floating-point error."""
    return math.floor(Fraction(str(fraction)) * n_sales)


def _date_literal(date: datetime.date) -> Column:
    """Build a date literal. ``lit`` cannot handle the mistyped years before 1000 in raw data."""
    return expr(f"DATE '{date.isoformat()}'")


def _time_order() -> list[Column]:
    return [asc("date_mutation"), asc_nulls_last("id_mutation")]


@dataclass(frozen=True)
class SplitPoint:
    """A split boundary immediately after a sale. If ``date`` is None, it precedes all sales."""

    date: datetime.date | None = None
    sale_id: str | None = None

    def includes(self) -> Column:
        """Return a predicate matching sales at or before the split point."""
        if self.date is None:
            return lit(False)
        date = col("date_mutation")
        sale_id = col("id_mutation")
        split_date = _date_literal(self.date)
        if self.sale_id is None:
            return date <= split_date
        id_in_range = sale_id.isNotNull() & (sale_id <= self.sale_id)
        return (date < split_date) | ((date == split_date) & id_in_range)


@dataclass(frozen=True)
class Fold:
    """An expanding-window fold: train on all sales up to a split point, test on the next block.

    Training sales after ``last_fitted`` form the validation set for early stopping.
    """

    number: int
    n_train: int
    n_test: int
    last_train: SplitPoint
    first_test: SplitPoint
    last_test: SplitPoint
    last_fitted: SplitPoint

    def split(self, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the fold's training and test sets."""
        is_train = self.last_train.includes()
        return sales.where(is_train), sales.where(~is_train & self.last_test.includes())


class Timeline:
    """Daily sale counts for locating split points. Driver memory is bounded by the day count."""

    def __init__(self, sales: DataFrame):
        require_columns(
            sales, ("date_mutation", "id_mutation"), "ordering sales in time"
        )
        self.sales = sales.where("date_mutation IS NOT NULL")
        daily_counts = sorted(self.sales.groupBy("date_mutation").count().collect())
        self.days = [day for day, _ in daily_counts]
        self._sizes = [count for _, count in daily_counts]
        self._ends = list(accumulate(self._sizes))
        self.size = sum(self._sizes)

    def cuts_at(self, positions: Iterable[int]) -> dict[int, SplitPoint]:
        """Return the split point after each 1-based position, sorting only the days involved."""
        day_idx_by_position = {
            position: bisect_left(self._ends, position)
            for position in positions
            if position
        }
        split_points = {0: SplitPoint()}
        if not day_idx_by_position:
            return split_points
        day_indices = sorted(set(day_idx_by_position.values()))
        cumulative_counts = dict(
            zip(day_indices, accumulate(self._sizes[idx] for idx in day_indices))
        )
        position_by_row_no = {
            position - self._ends[idx] + cumulative_counts[idx]: position
            for position, idx in day_idx_by_position.items()
        }
        split_day_sales = self.sales.select("date_mutation", "id_mutation").where(
            col("date_mutation").isin(
                [_date_literal(self.days[idx]) for idx in day_indices]
            )
        )
        numbered = with_row_number(
            split_day_sales, _time_order(), "place", cumulative_counts[day_indices[-1]]
        )
        boundary_rows = numbered.where(
            col("place").isin(list(position_by_row_no))
        ).collect()
        return split_points | {
            position_by_row_no[row_no]: SplitPoint(date, sale_id)
            for date, sale_id, row_no in boundary_rows
        }

    def cut_after(self, fraction: float) -> SplitPoint:
        """Return the split point after the earliest ``fraction`` of sales, rounded down."""
        position = fraction_to_count(self.size, fraction)
        return self.cuts_at([position])[position]

    def split(self, fraction: float) -> tuple[DataFrame, DataFrame]:
        """Split sales into the earliest ``fraction``, rounded down, and the remainder."""
        is_before_split = self.cut_after(fraction).includes()
        return self.sales.where(is_before_split), self.sales.where(~is_before_split)

    def folds(self, n_folds: int = DEFAULT_FOLDS) -> list[Fold]:
        """Return folds with equal test blocks ending at the last sale, or none if too few sales."""
        if n_folds < 1:
            raise ValueError("At least one fold is needed")
        test_size = self.size // (n_folds + 1)
        if not test_size:
            return []
        train_sizes = range(self.size - n_folds * test_size, self.size, test_size)
        return self._folds(train_sizes, test_size)

    def holdout(self) -> Fold:
        """Return a single fold that holds out the latest sales for testing."""
        train_size = fraction_to_count(self.size, PRE_HOLDOUT_FRACTION)
        if not train_size:
            raise ValueError(f"A hold-out needs at least 2 sales, and got {self.size}")
        return self._folds([train_size], self.size - train_size)[0]

    def _folds(self, train_sizes: Iterable[int], test_size: int) -> list[Fold]:
        fold_positions = {
            n: (n, n + 1, n + test_size, fraction_to_count(n, TRAINING_FRACTION))
            for n in train_sizes
        }
        split_points = self.cuts_at(
            position for positions in fold_positions.values() for position in positions
        )
        return [
            Fold(
                fold_no,
                train_size,
                test_size,
                *map(split_points.get, fold_positions[train_size]),
            )
            for fold_no, train_size in enumerate(fold_positions, start=1)
        ]


def with_split_labels(sales: DataFrame) -> DataFrame:
    """Add each sale's chronological ``row_position`` and its final and hold-out split labels."""
    n_sales = sales.count()

    def get_split_label(fraction: float, eval_label: str) -> Column:
        return when(
            col("row_position") <= fraction_to_count(n_sales, fraction), "train"
        ).otherwise(eval_label)

    return with_row_number(sales, _time_order(), "row_position", n_sales).withColumns(
        {
            "final_split": get_split_label(TRAINING_FRACTION, "validation"),
            "holdout_split": get_split_label(PRE_HOLDOUT_FRACTION, "test"),
        }
    )


def describe_folds(sales: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return one row per fold with its sizes and boundaries."""
    timeline = Timeline(sales)
    rows = [
        (
            fold.number,
            fold.n_train,
            fold.n_test,
            timeline.days[0],
            fold.last_train.date,
            fold.first_test.date,
            fold.last_test.date,
            fold.first_test.sale_id,
            fold.last_test.sale_id,
        )
        for fold in timeline.folds(n_folds)
    ]
    schema = """fold int, n_train bigint, n_test bigint, train_start date, train_end date,
        test_start date, test_end date, first_test_id string, last_test_id string"""
    return create_literal_df(sales.sparkSession, rows, schema)
