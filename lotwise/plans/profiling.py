"""Queries that profile the raw lots and the sales."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import tables
from lotwise.reports import checklist, distributions, profile, target
from lotwise.reports.errors import filter_valid_estimates
from lotwise.sources.tables import ParquetTable, read_latest_stage


def missing_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column, omitting fully populated columns."""
    return profile.missing_values(tables.lots(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact percentiles of the raw numeric columns and price per m²."""
    return profile.describe_numbers(tables.lots(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of price, surface area and price per m² in one scan."""
    return profile.approximate_percentiles(tables.lots(spark, data_dir))


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each raw text column."""
    return profile.describe_texts(tables.lots(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sales, communes, streets and departments, by source year and overall."""
    return profile.distinct_coverage(tables.lots(spark, data_dir))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for property type, sale year and room count."""
    return profile.value_shares(tables.lots(spark, data_dir))


def outlier_threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of raw lots outside each of three price per m² ranges."""
    return profile.price_range_exclusions(tables.lots(spark, data_dir))


def extreme_price_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lots with the ten highest and ten lowest positive prices per m²."""
    return profile.extreme_prices(tables.lots(spark, data_dir))


def gps_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate coverage of the raw lots and the share outside mainland France."""
    return profile.gps_coverage(tables.lots(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of capped raw price, surface area and price per m², and of log prices."""
    return distributions.value_histograms(tables.lots(spark, data_dir))


def surface_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of built surface area for each property type."""
    return distributions.surface_histogram_by_type(tables.lots(spark, data_dir))


def price_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the raw price for each property type."""
    return distributions.price_boxes(tables.lots(spark, data_dir))


def price_surface_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30,000 raw lots uniformly for plotting price per m² against surface area."""
    return distributions.price_surface_sample(tables.lots(spark, data_dir))


def gps_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50,000 geolocated sales uniformly for the price map."""
    return distributions.map_sample(tables.priced(spark, data_dir))


def target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis of price per m² before and after the log transform."""
    return target.moments(tables.priced(spark, data_dir))


def target_density_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the density of log price per m² with a fitted normal distribution."""
    return target.density_against_normal(tables.priced(spark, data_dir))


def target_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for log price per m²."""
    return target.quantiles_against_normal(tables.priced(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw numeric columns by their correlation with log price per m²."""
    return target.correlations_with_target(tables.lots(spark, data_dir))


def quality_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven pass/fail quality checks on the raw lots and the estimate log."""
    scored = filter_valid_estimates(tables.estimate_log(spark, data_dir))
    return checklist.quality_checklist(tables.lots(spark, data_dir), scored)


def diagnostic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest available stage, once with the clean sales and once with raw lots only."""
    raw_stage = {"raw": ParquetTable(spark, tables.path(data_dir, "mutation_lots"))}
    clean_stage = {"clean": ParquetTable(spark, tables.path(data_dir, "home_sales"))}
    latest_summary = profile.stage_summary(*read_latest_stage(raw_stage | clean_stage))
    return latest_summary.unionByName(
        profile.stage_summary(*read_latest_stage(raw_stage))
    )
