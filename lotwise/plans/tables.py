"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.cleaning.values import filter_priced_sales
from lotwise.features.zones import Zones


def path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, table_name))


def lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned lots as published, one row per lot."""
    return read(spark, data_dir, "mutation_lots")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lots from later releases, including ``published_at``."""
    return read(spark, data_dir, "lot_revisions")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales of flats and houses, one row per sale."""
    return read(spark, data_dir, "home_sales")


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales that have a price per m²."""
    return filter_priced_sales(sales(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the property estimate requests, including retries."""
    return read(spark, data_dir, "estimate_requests")


def estimate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of past predictions and actual sale prices."""
    return read(spark, data_dir, "past_estimates")


def supplied_zones(spark: SparkSession, data_dir: str) -> Zones:
    """Load the predefined micro-zone centroids, which were not fitted to these sales."""
    return Zones.from_table(read(spark, data_dir, "zone_centres"))
