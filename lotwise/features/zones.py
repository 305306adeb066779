"""Micro-zones: geographic cluster centres and the assignment of sales to them.

Distances are squared Euclidean distances in unprojected degrees.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from lotwise.functions.nearest import nearest_centre
from lotwise.functions.property import is_located
from lotwise.runtime.scratch import stage

log = logging.getLogger(__name__)

NO_ZONE = -1

# Centres are model parameters held on every executor, so their number must be bounded.
MAX_ZONES = 100_000


class Zones:
    """Zone IDs in ascending order, each with a ``(latitude, longitude)`` centre."""

    def __init__(self, spark: SparkSession, zone_ids: np.ndarray, centres: np.ndarray):
        self.spark = spark
        self.numbers = np.asarray(zone_ids, dtype=np.int64)
        self.centres = np.asarray(centres, dtype=np.float64).reshape(-1, 2)

    @classmethod
    def from_table(cls, df: DataFrame, allow_empty: bool = False) -> "Zones":
        """Build zones from ``geo_cluster`` rows, ignoring centres without finite coordinates."""
        valid_df = df.where(is_located()).select("geo_cluster", "latitude", "longitude")
        rows = sorted(valid_df.take(MAX_ZONES + 1))
        if len(rows) > MAX_ZONES:
            raise ValueError(f"More than {MAX_ZONES} zone centres")
        if not rows and not allow_empty:
            raise ValueError("There are no zone centres; fit or supply them first")
        return cls(df.sparkSession, [row[0] for row in rows], [row[1:] for row in rows])

    def table(self) -> DataFrame:
        """Return the centres as a DataFrame with the schema :meth:`from_table` expects."""
        latitudes, longitudes = self.centres.T
        columns = {
            "geo_cluster": self.numbers,
            "latitude": latitudes,
            "longitude": longitudes,
        }
        return self.spark.createDataFrame(pa.table(columns))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``geo_cluster``: the nearest zone's ID, or -1 unless both coordinates are finite."""
        return self.assign_with_distance(df).drop("sq_distance")

    def assign_with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``geo_cluster`` and ``sq_distance`` without a shuffle. Ties go to the lowest zone ID.

        Rows already marked -1 keep that value because their coordinates are imputed.
        """
        latitude = col("latitude")
        if "geo_cluster" in df.columns:
            latitude = when(~col("geo_cluster").eqNullSafe(NO_ZONE), latitude)
        if len(self.numbers):
            nearest = nearest_centre(latitude, "longitude", self.numbers, self.centres)
        else:
            nearest = expr("struct(bigint(NULL) AS id, double(NULL) AS sq_distance)")
        output_cols = {
            "geo_cluster": expr(f"coalesce(_nearest.id, {NO_ZONE})"),
            "sq_distance": col("_nearest.sq_distance"),
        }
        return (
            df.withColumn("_nearest", nearest).withColumns(output_cols).drop("_nearest")
        )

    def members(self, sales: DataFrame, weight: Column | int = 1) -> DataFrame:
        """Aggregate by zone: ``n_sales``, ``cost`` (total squared distance), ``mean`` location."""
        weight = lit(weight)
        means = [
            F.sum(weight * col(axis)) / F.sum(weight)
            for axis in ("latitude", "longitude")
        ]
        return (
            self.assign_with_distance(sales.where(is_located()))
            .groupBy("geo_cluster")
            .agg(
                F.sum(weight).alias("n_sales"),
                F.sum(weight * col("sq_distance")).alias("cost"),
                array(*means).alias("mean"),
            )
        )

    def assign_once(self, sales: DataFrame) -> DataFrame:
        """Like :meth:`assign_with_distance`, but materialise the result and log zone coverage."""
        coverage = Observation()
        counts = count_if(col("geo_cluster") != NO_ZONE).alias("zoned"), count(
            "*"
        ).alias("n")
        zoned_df = stage(self.assign_with_distance(sales).observe(coverage, *counts))
        log.info("%(zoned)d of %(n)d sales have a zone", coverage.get)
        return zoned_df

    def describe(self, sales: DataFrame) -> DataFrame:
        """Return the centres of the non-empty zones, with ``n_sales`` and ``cost``."""
        return broadcast(self.table()).join(
            self.members(sales).drop("mean"), "geo_cluster"
        )
