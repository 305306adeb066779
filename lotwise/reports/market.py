"""Market price and volume reports. All take sales with a ``prix_m2`` column; medians are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    month,
    quarter,
    year,
)

from lotwise.functions.dates import month_start, quarter_label
from lotwise.functions.property import surface_band
from lotwise.operators.ordering import top
from lotwise.operators.quantiles import rounded_medians, summarise

# Coefficient of variation, in percent, above which a department is too heterogeneous to model well.
CV_ALERT_THRESHOLD = 80.0

_ROUNDED_MEDIAN = "round(median) AS prix_m2_median"


def median_prices(sales: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``median`` price per m², ``n``, ``mean``, ``std``, ``min``, ``max``."""
    return summarise(sales, keys, "prix_m2", {"median": 0.5})


def _rounded_median_prices(sales: DataFrame, *keys: str) -> DataFrame:
    return rounded_medians(sales, keys, "prix_m2")


def prices_by_department_and_type(sales: DataFrame) -> DataFrame:
    """Return sale counts and price statistics in whole euros, sorted by descending median."""
    keys = ["code_departement", "type_local"]
    stats_df = _rounded_median_prices(sales, *keys).selectExpr(
        *keys,
        "n AS nb_transactions",
        _ROUNDED_MEDIAN,
        "round(mean) AS prix_m2_moyen",
        "round(std) AS prix_m2_std",
    )
    return stats_df.orderBy(desc("prix_m2_median"), *keys)


def dearest_communes(
    sales: DataFrame, size: int = 20, min_sales: int = 50
) -> DataFrame:
    """Return the top communes by median price, requiring ``min_sales`` for a reliable median."""
    communes_df = (
        _rounded_median_prices(sales, "code_commune")
        .where(col("n") >= min_sales)
        .selectExpr("code_commune", "n AS nb_ventes", _ROUNDED_MEDIAN)
    )
    return top(
        communes_df, [desc("prix_m2_median"), asc_nulls_last("code_commune")], size
    )


def monthly_prices(sales: DataFrame) -> DataFrame:
    """Return sales volume and median price by calendar month and property type."""
    keys = ["mois_debut", "type_local"]
    with_month_df = sales.withColumn("mois_debut", month_start("date_mutation"))
    stats_df = _rounded_median_prices(with_month_df, *keys)
    return stats_df.selectExpr(*keys, "n AS nb_transactions", _ROUNDED_MEDIAN).orderBy(
        keys
    )


def prices_by_surface_band(sales: DataFrame) -> DataFrame:
    """Return sales volume and median price by surface band and property type."""
    keys = ["tranche_surface", "type_local"]
    banded_df = sales.withColumn("tranche_surface", surface_band("surface_reelle_bati"))
    stats_df = _rounded_median_prices(banded_df, *keys).selectExpr(
        *keys, "n AS nb", _ROUNDED_MEDIAN
    )
    return stats_df.orderBy("type_local", "tranche_surface")


def seasonality(sales: DataFrame) -> DataFrame:
    """Return sales volume and median price by month of the year, across all years."""
    stats_df = _rounded_median_prices(
        sales.withColumn("mois", month("date_mutation")), "mois"
    )
    return stats_df.selectExpr("mois", "n AS nb_transactions", _ROUNDED_MEDIAN).orderBy(
        "mois"
    )


def quarterly_prices(sales: DataFrame) -> DataFrame:
    """Return market-wide sales volume and median price by quarter."""
    period_columns = {
        "annee": year("date_mutation"),
        "trimestre": quarter("date_mutation"),
    }
    return median_prices(sales.withColumns(period_columns), *period_columns).select(
        quarter_label(*period_columns).alias("periode"),
        *period_columns,
        "n",
        col("median").alias("prix_m2_median"),
    )


def monthly_volume(sales: DataFrame) -> DataFrame:
    """Count sales per month over the full date range, zero-filling empty months to expose gaps."""
    counts_df = sales.groupBy(month_start("date_mutation").alias("mois_debut")).count()
    date_range_df = counts_df.selectExpr(
        "min(mois_debut) AS first", "max(mois_debut) AS last"
    )
    date_spine_df = date_range_df.selectExpr(
        "first", "explode(sequence(0, int(months_between(last, first)))) AS step"
    ).selectExpr("add_months(first, step) AS mois_debut")
    return date_spine_df.join(counts_df, "mois_debut", "left").selectExpr(
        "mois_debut", "coalesce(count, 0) AS nb_transactions"
    )


def department_profile(sales: DataFrame) -> DataFrame:
    """Summarise prices by department; ``cv`` is the coefficient of variation in percent."""
    quantiles = {"prix_p10": 0.1, "prix_median": 0.5, "prix_p90": 0.9}
    valid_df = sales.where("code_departement IS NOT NULL")
    return summarise(valid_df, ["code_departement"], "prix_m2", quantiles).selectExpr(
        "code_departement",
        "n",
        "prix_median",
        "mean AS prix_mean",
        "std AS prix_std",
        "prix_p10",
        "prix_p90",
        "bround(try_divide(100 * std, mean), 1) AS cv",
    )


def most_mixed_departments(sales: DataFrame, size: int = 20) -> DataFrame:
    """Return the top departments by ``cv``, setting ``alert`` above ``CV_ALERT_THRESHOLD``."""
    profile_df = department_profile(sales).select(
        "code_departement", "n", "prix_median", "cv"
    )
    ranked_df = top(profile_df, [desc_nulls_last("cv"), "code_departement"], size)
    return ranked_df.withColumn(
        "alert", (col("cv") > CV_ALERT_THRESHOLD).eqNullSafe(True)
    )
