"""Streaming queries that maintain tables of running aggregates.

State is one row of aggregates per month or location, so it is bounded by the number of groups
rather than the number of sales. Each output table is small and is overwritten every micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from lotwise.cleaning.values import filter_priced_sales
from lotwise.features.encodings import (
    COMMUNE,
    DEPARTMENT,
    TargetEncodings,
    compute_category_totals,
)
from lotwise.features.rows import with_row_features
from lotwise.functions.dates import month_start
from lotwise.functions.statistics import error_metrics
from lotwise.reports.errors import ACCURACY, filter_valid_estimates
from lotwise.streaming.runner import start
from lotwise.warehouse import Warehouse

MONTHLY_MARKET_TABLE = "monthly_market"
MONTHLY_ERRORS_TABLE = "monthly_errors"
LIVE_ENCODINGS_TABLE = "live_encodings"


def track_market(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track sales volume and price per square metre by month, department and property type.

    Late-arriving sales are counted in their month of sale.
    """
    market_stats = (
        filter_priced_sales(sales)
        .groupBy(
            month_start("date_mutation").alias("mois_debut"),
            "code_departement",
            "type_local",
        )
        .agg(
            count("*").alias("nb_transactions"),
            avg("prix_m2").alias("prix_m2_moyen"),
            F.min("prix_m2").alias("prix_m2_min"),
            F.max("prix_m2").alias("prix_m2_max"),
        )
    )
    return _start_overwrite_stream(market_stats, warehouse, MONTHLY_MARKET_TABLE, every)


def track_errors(
    estimates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track error metrics and bias by month of sale from an estimate log."""
    error_stats = (
        filter_valid_estimates(estimates)
        .where("date_mutation IS NOT NULL")
        .groupBy(month_start("date_mutation").alias("mois_debut"))
        .agg(count("*").alias("n"), *error_metrics(*ACCURACY, "biais"))
    )
    return _start_overwrite_stream(error_stats, warehouse, MONTHLY_ERRORS_TABLE, every)


def track_encodings(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the target encodings for departments and communes.

    The state holds only counts and sums. Smoothing is applied at write time, because every new sale
    changes the global mean and therefore every encoding.
    """
    encodings = (DEPARTMENT, COMMUNE)
    totals = compute_category_totals(
        with_row_features(filter_priced_sales(sales)), encodings
    )

    def apply_smoothing(batch_df: DataFrame) -> DataFrame:
        return TargetEncodings.from_totals(batch_df, encodings).values.table

    return _start_overwrite_stream(
        totals, warehouse, LIVE_ENCODINGS_TABLE, every, apply_smoothing
    )


def _start_overwrite_stream(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    return start(
        aggregates,
        lambda batch_df, _: warehouse.table(table_name).replace(transform(batch_df)),
        [warehouse.table(table_name)],
        warehouse.stream_checkpoint(table_name),
        every,
        "complete",
    )
