"""Cleaning pipeline: validate lots, trim outliers per department, then deduplicate by sale.

The order matters. Trim bounds are computed from valid lots before deduplication, and each sale is
represented by its first lot remaining after the trim. That lot holds the price of the whole sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from lotwise.cleaning.screening import (
    KEPT,
    filter_valid_lots,
    build_validation_checks,
    with_verdict,
)
from lotwise.cleaning.trimming import trim, compute_trim_bounds, with_trim_outcome
from lotwise.functions.numbers import percent
from lotwise.functions.property import price_per_m2
from lotwise.operators.ordering import first_per_key
from lotwise.runtime.scratch import stage
from lotwise.settings import CleaningRules


def get_first_lot_per_sale(lots: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the lot with the smallest ``line_id`` per sale. Null sale ids form a single group.

    Without a ``line_id`` column there is no load order, so lots are ordered by all their columns.
    """
    sort_key = col("line_id") if "line_id" in lots.columns else struct(*lots.columns)
    return first_per_key(lots, "id_mutation", sort_key, count_as)


class Cleaning:
    """Cleaning pipeline for one raw table. Trim bounds are computed once, on construction.

    The table is scanned twice: once for each lot's validation result and price, which feed the
    bounds and the funnel, and once for the clean sales.
    """

    def __init__(
        self,
        lots: DataFrame,
        rules: CleaningRules = CleaningRules(),
        exact: bool = True,
    ):
        self.lots = lots
        self.rules = rules
        self.plausible = filter_valid_lots(lots, rules)
        self._screened = with_verdict(lots, rules).withColumn("prix_m2", price_per_m2())
        self._prices = stage(
            self._screened.select("verdict", "code_departement", "prix_m2")
        )
        self.bounds = compute_trim_bounds(
            self._prices.where(col("verdict") == KEPT), rules.trim, exact
        )
        self._has_sale_ids = "id_mutation" in lots.columns

    def sales(self) -> DataFrame:
        """Return the clean sales. Deduplication is skipped without an ``id_mutation`` column."""
        trimmed = trim(self.plausible, self.bounds)
        return get_first_lot_per_sale(trimmed) if self._has_sale_ids else trimmed

    def funnel(self, n_sales: int | None = None) -> DataFrame:
        """Count the lots before and after each cleaning step in a single scan.

        Pass ``n_sales``, the clean table's row count, to avoid reading and shuffling the sale ids.
        """
        needs_sale_count = self._has_sale_ids and n_sales is None
        validated = self._screened if needs_sale_count else self._prices
        outcomes = with_trim_outcome(validated, self.bounds).withColumn(
            "verdict",
            expr(f"if(verdict = '{KEPT}' AND NOT within_bounds, 'trim', verdict)"),
        )
        is_valid = col("verdict") == KEPT
        sale_keys = [when(is_valid, col("id_mutation"))] if needs_sale_count else []
        verdict_counts = outcomes.groupBy("verdict", *sale_keys).count()

        def count_lots(verdict: str) -> Column:
            return expr(f"coalesce(sum(count) FILTER (WHERE verdict = '{verdict}'), 0)")

        removed_counts = {
            step: count_lots(step)
            for step in (*build_validation_checks(self.lots, self.rules), "trim")
        }
        if self._has_sale_ids:
            removed_counts["dedupe"] = count_lots(KEPT) - (
                count_if(is_valid) if needs_sale_count else n_sales
            )
        totals = verdict_counts.agg(
            expr("coalesce(sum(count), 0) AS n_lots"),
            array(*removed_counts.values()).alias("removed"),
        )
        return _build_funnel_steps(totals, list(removed_counts))


def _build_funnel_steps(totals: DataFrame, step_names: list[str]) -> DataFrame:
    """Explode a row of ``n_lots`` and the array of ``removed`` counts into one row per step."""
    steps = totals.select(
        "*", posexplode(lit(step_names)).alias("i", "step")
    ).withColumn(
        "n_before",
        expr("aggregate(slice(removed, 1, i), n_lots, (n, gone) -> n - gone)"),
    )
    return steps.selectExpr(
        "i + 1 AS step_no",
        "step",
        "n_before",
        "n_before - removed[i] AS n_after",
        "removed[i] AS n_removed",
    ).withColumn("pct_removed", coalesce(percent("n_removed", "n_before"), lit(0.0)))
