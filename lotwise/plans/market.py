"""Queries that aggregate market prices and sales volumes."""

from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise.jobs.modelling import build_features
from lotwise.jobs.scripts import run_script
from lotwise.plans import tables
from lotwise.reports import dashboard, market
from lotwise.warehouse import Warehouse


def price_by_department_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, median, mean and stddev of price per m² by department and type."""
    return market.prices_by_department_and_type(tables.priced(spark, data_dir))


def top_priced_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive communes among those with at least 50 sales."""
    return market.dearest_communes(tables.priced(spark, data_dir))


def monthly_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume and median price per m² by calendar month and property type."""
    return market.monthly_prices(tables.priced(spark, data_dir))


def price_by_surface_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume and median price per m² by floor area band and property type."""
    return market.prices_by_surface_band(tables.priced(spark, data_dir))


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume and median price per m² by month of the year."""
    return market.seasonality(tables.priced(spark, data_dir))


def quarterly_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall sales volume and median price per m² by quarter."""
    return market.quarterly_prices(tables.priced(spark, data_dir))


def monthly_volume_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per month, filling gaps in the date range with zero."""
    return market.monthly_volume(tables.sales(spark, data_dir))


def department_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of price per m² for each department."""
    return market.department_profile(tables.priced(spark, data_dir))


def department_heterogeneity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 departments by coefficient of variation of price."""
    return market.most_mixed_departments(tables.priced(spark, data_dir))


def dashboard_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type and year filter options for the exploration page."""
    return dashboard.choices(tables.priced(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics by property type and year, with subtotals and a grand total."""
    return dashboard.totals(tables.priced(spark, data_dir))


def dashboard_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 departments by median price per m² and by sales volume."""
    return dashboard.top_departments(tables.priced(spark, data_dir))


def dashboard_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per m² by quarter and property type."""
    return dashboard.quarterly_trend(tables.priced(spark, data_dir))


def dashboard_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by property type in 80 shared bins of price per m²."""
    return dashboard.price_histogram(tables.priced(spark, data_dir))


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``market_tables.sql`` on the stored feature table and union its five result sets."""
    warehouse = Warehouse.scratch(spark)
    build_features(tables.sales(spark, data_dir), warehouse)
    script = (
        resources.files(__package__).joinpath("market_tables.sql").read_text("utf-8")
    )
    results = [
        df.withColumn("statement_no", lit(statement_no))
        for statement_no, df in enumerate(run_script(script, warehouse), start=1)
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results
    ).select(
        "statement_no",
        "row_no",
        "code_departement",
        "code_commune",
        "type_local",
        "mois_debut",
        "tranche_surface",
        "mois",
        "n",
        "prix_m2_median",
        "prix_m2_moyen",
        "prix_m2_std",
    )
