"""Aggregations for the exploration dashboard, filterable by property type and sale year."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, year

from lotwise.functions.dates import quarter_start
from lotwise.operators.histograms import histogram, stack_series, value_ranges
from lotwise.operators.lookup import join_on
from lotwise.operators.ordering import top_n_by_orderings
from lotwise.operators.quantiles import cube_medians, expand_cube_rows
from lotwise.reports.market import median_prices
from lotwise.runtime.scratch import checkpoint


@dataclass(frozen=True)
class DashboardFilter:
    """Property types and sale years to include. ``None`` disables the corresponding filter."""

    types: Collection[str] | None = None
    years: Collection[int] | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        if self.types is not None:
            sales = sales.where(col("type_local").isin(list(self.types)))
        if self.years is not None:
            sales = sales.where(year("date_mutation").isin(list(self.years)))
        return sales


def choices(sales: DataFrame) -> DataFrame:
    """Return the property type and year filter options, each with its sales count."""
    return (
        sales.selectExpr("type_local", "string(year(date_mutation)) AS annee")
        .unpivot([], None, "dimension", "choice")
        .where("choice IS NOT NULL")
        .groupBy("dimension", "choice")
        .agg(count("*").alias("nb_transactions"))
    )


def totals(
    sales: DataFrame, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Compute summary metrics for the filtered sales over a cube of property type and year.

    A null key marks a subtotal, so the row with both keys null is the grand total.
    """
    keys = ["type_local", "annee"]
    filtered = selection.apply(sales).withColumn("annee", year("date_mutation"))
    base_aggregates = filtered.groupBy(keys).agg(
        count("*").alias("n"),
        F.min("date_mutation").alias("first"),
        F.max("date_mutation").alias("last"),
    )
    metrics = (
        expand_cube_rows(base_aggregates, keys)
        .groupBy(keys)
        .agg(
            F.sum("n").alias("nb_transactions"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    for alias, column in ("prix_m2_median", "prix_m2"), (
        "surface_median",
        "surface_reelle_bati",
    ):
        medians = cube_medians(filtered, keys, column).withColumnRenamed(
            "median", alias
        )
        metrics = join_on(metrics, medians, keys, "left", match_nulls=True)
    return metrics


def top_departments(
    sales: DataFrame, selection: DashboardFilter = DashboardFilter(), size: int = 30
) -> DataFrame:
    """Return the top departments, ranked separately by median ``price`` and by ``volume``."""
    filtered = selection.apply(sales).where("code_departement IS NOT NULL")
    departments = median_prices(filtered, "code_departement").selectExpr(
        "code_departement", "n", "median AS prix_m2_median"
    )
    orderings = {
        "price": [desc("prix_m2_median"), "code_departement"],
        "volume": [desc("n"), "code_departement"],
    }
    return top_n_by_orderings(checkpoint(departments), "ranking", orderings, size)


def quarterly_trend(
    sales: DataFrame, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Compute the median price per m² by quarter and property type."""
    with_quarter = selection.apply(sales).withColumn(
        "periode", quarter_start("date_mutation")
    )
    keys = ["periode", "type_local"]
    return median_prices(with_quarter, *keys).selectExpr(
        *keys, "median AS prix_m2_median"
    )


def price_histogram(
    sales: DataFrame, selection: DashboardFilter = DashboardFilter(), bins: int = 80
) -> DataFrame:
    """Build price per m² histograms by property type, with shared bins so they can be overlaid."""
    values = stack_series(
        selection.apply(sales), {"price_m2": "prix_m2"}, ["type_local"]
    )
    counts = histogram(
        values, "series", value_ranges(values, "series", bins), ["type_local"]
    )
    return counts.select("type_local", "bin", "bin_start", "n")
