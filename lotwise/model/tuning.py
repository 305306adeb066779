"""Hyperparameter tuning for the price model using time-series cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from lotwise.model.timeline import DEFAULT_FOLDS
from lotwise.model.validation import score_candidates
from lotwise.operators.ordering import top
from lotwise.reports.performance import fold_summary_aggregates
from lotwise.runtime.literals import create_literal_df
from lotwise.settings import BoostingSettings, ZoneSettings


def build_param_grid(
    base: BoostingSettings, **grid: Sequence
) -> list[BoostingSettings]:
    """Copy ``base`` for every combination in ``grid``, e.g. ``depth=[6, 10], rate=[0.03, 0.1]``."""
    return [
        replace(base, **dict(zip(grid, values))) for values in product(*grid.values())
    ]


def rank_candidates(
    sales: DataFrame,
    candidates: Sequence[BoostingSettings],
    n_folds: int = DEFAULT_FOLDS,
    zone_settings: ZoneSettings = ZoneSettings(),
) -> DataFrame:
    """Return one row per candidate, ranked by mean fold RMSE, with ``is_best`` set on the first."""
    candidate_params = create_literal_df(
        sales.sparkSession,
        [
            (
                candidate_no,
                settings.depth,
                float(settings.rate),
                settings.max_rounds,
                settings.min_leaf_rows,
            )
            for candidate_no, settings in enumerate(candidates, start=1)
        ],
        "candidate int, depth int, rate double, max_rounds int, min_leaf_rows int",
    )
    scores = (
        score_candidates(sales, candidates, n_folds, zone_settings)
        .groupBy("candidate")
        .agg(
            count("*").alias("n_folds"),
            avg("best_iter").alias("best_iter_mean"),
            *fold_summary_aggregates(),
            avg("baseline_rmse").alias("baseline_rmse_mean"),
        )
    )
    ranked = top(
        candidate_params.join(scores, "candidate"),
        ["rmse_mean", "candidate"],
        len(candidates),
    )
    return ranked.withColumn("is_best", col("rank_no") == 1)
