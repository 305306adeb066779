"""Trimming of price outliers within each department.

Prices vary too much across the country for global bounds, so each department's bounds come from its
own quantiles. The bounds are joined as a lookup, so rows are never shuffled by department.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from lotwise.operators.lookup import Lookup
from lotwise.operators.quantiles import summarise
from lotwise.operators.sketches import summarise_roughly
from lotwise.settings import TrimRule

_GROUP_KEYS = ["code_departement"]


def compute_trim_bounds(
    lots: DataFrame, rule: TrimRule = TrimRule(), exact: bool = True
) -> Lookup:
    """Compute ``n``, ``cv`` (in percent), ``heterogeneous``, ``low`` and ``high`` per department.

    Exact bounds take two or three scans of a large table; approximate ones take one.
    """
    quantile_names = ("low", "high", "mixed_low", "mixed_high")
    quantiles = dict(zip(quantile_names, rule.quantiles + rule.mixed_quantiles))
    summary = (summarise if exact else summarise_roughly)(
        lots, _GROUP_KEYS, "prix_m2", quantiles
    )
    cv = expr("coalesce(100 * try_divide(std, mean), 0D)")
    is_heterogeneous = cv > rule.mixed_above_cv
    bounds = summary.select(
        *_GROUP_KEYS,
        "n",
        cv.alias("cv"),
        is_heterogeneous.alias("heterogeneous"),
        when(is_heterogeneous, col("mixed_low")).otherwise(col("low")).alias("low"),
        when(is_heterogeneous, col("mixed_high")).otherwise(col("high")).alias("high"),
    )
    return Lookup.of(bounds)


def with_trim_outcome(lots: DataFrame, bounds: Lookup) -> DataFrame:
    """Add ``within_bounds``, which is null for a department that has no bounds."""
    lots_with_bounds = bounds.select(*_GROUP_KEYS, "low", "high").attach(
        lots, _GROUP_KEYS
    )
    return lots_with_bounds.withColumn("within_bounds", _within_bounds()).drop(
        "low", "high"
    )


def trim(lots: DataFrame, bounds: Lookup) -> DataFrame:
    """Return the lots within their department's bounds (inclusive)."""
    return with_trim_outcome(lots, bounds).where("within_bounds").drop("within_bounds")


def build_trim_report(lots: DataFrame, bounds: Lookup) -> DataFrame:
    """Return each department's bounds with its counts of retained and trimmed lots."""
    return (
        bounds.attach(lots, _GROUP_KEYS, "inner")
        .groupBy(*bounds.table.columns)
        .agg(count_if(_within_bounds()).alias("n_kept"))
        .withColumn("n_trimmed", expr("n - n_kept"))
    )


def _within_bounds() -> Column:
    return expr("prix_m2 >= low AND prix_m2 <= high")
