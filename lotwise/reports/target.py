"""Normality diagnostics and correlations for the target, the log price per m²."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    log1p,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType

from lotwise.cleaning.values import with_price_per_m2
from lotwise.functions.statistics import sample_kurtosis, sample_skewness, sample_std
from lotwise.operators.correlation import correlation_matrix
from lotwise.operators.histograms import histogram, stack_series
from lotwise.operators.ordering import top
from lotwise.operators.quantiles import order_statistics
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import MODEL_INPUTS, TARGET, require_columns


def moments(sales: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of price per m² and its log."""
    moment_structs = [
        struct(
            count(name).alias("n"),
            avg(name).alias("mean_value"),
            sample_std(name).alias("std_value"),
            sample_skewness(name).alias("skew"),
            sample_kurtosis(name).alias("kurt"),
        ).alias(name)
        for name in ("prix_m2", TARGET)
    ]
    moments_df = sales.withColumn(TARGET, log1p("prix_m2")).agg(*moment_structs)
    return moments_df.unpivot([], None, "series", "figures").select(
        "series", "figures.*"
    )


def density_against_normal(sales: DataFrame, bins: int = 100) -> DataFrame:
    """Compare the log price density to a normal PDF with the same mean and standard deviation."""
    values_df = stack_series(sales, {TARGET: log1p("prix_m2")})
    stats_df = values_df.groupBy("series").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        lit(bins).alias("bins"),
        count("*").alias("total"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    bin_width = expr("(high - low) / bins")
    bin_centre = col("low") + (col("bin") + 0.5) * bin_width
    z_score = (bin_centre - col("mean")) / col("std")
    return histogram(values_df, "series", stats_df.where("low < high")).select(
        "bin",
        bin_centre.alias("bin_centre"),
        "n",
        (col("n") / (bin_width * col("total"))).alias("density"),
        (exp(-z_score * z_score / 2) / (col("std") * math.sqrt(math.tau))).alias(
            "normal_density"
        ),
    )


def quantiles_against_normal(sales: DataFrame) -> DataFrame:
    """Return per-mille Q-Q plot data: ``observed``, standard normal ``theoretical``, ``fitted``."""
    steps = range(1, 1000)
    normal_df = create_literal_df(
        sales.sparkSession,
        [(step, NormalDist().inv_cdf(step / 1000)) for step in steps],
        "per_mille int, theoretical double",
    )
    quantiles_df = order_statistics(
        sales, [], log1p("prix_m2"), [step / 1000 for step in steps]
    )
    observed_df = quantiles_df.where("n > 0").selectExpr(
        "mean", "std", "posexplode(quantiles) AS (i, observed)"
    )
    return observed_df.join(broadcast(normal_df), expr("per_mille = i + 1")).selectExpr(
        "per_mille", "observed", "theoretical", "mean + theoretical * std AS fitted"
    )


def correlations_with_target(
    rows: DataFrame, ignore: Sequence[str] = ("line_id",), size: int = 25
) -> DataFrame:
    """Return the numeric columns most correlated with the log price, on pairwise-complete rows."""
    if TARGET not in rows.columns:
        rows = with_price_per_m2(rows).withColumn(TARGET, log1p("prix_m2"))
    feature_columns = [
        name for name in _numeric_columns(rows) if name not in (TARGET, *ignore)
    ]
    feature_name = expr(f"if(column_a = '{TARGET}', column_b, column_a) AS column_name")
    correlations_df = (
        correlation_matrix(rows.dropna(subset=[TARGET]), [*feature_columns, TARGET])
        .where(f"'{TARGET}' IN (column_a, column_b) AND pearson IS NOT NULL")
        .select(feature_name, "n_pairs", "pearson")
    )
    # Round so that a column and a shifted copy of it tie despite floating-point error.
    ranked_df = top(
        correlations_df, [F.round(F.abs("pearson"), 10).desc(), "column_name"], size
    )
    return ranked_df.select(*correlations_df.columns, "rank_no")


def input_correlations(features_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the model inputs and the target."""
    columns = (*MODEL_INPUTS, TARGET)
    require_columns(features_df, columns, "correlating model inputs")
    return correlation_matrix(features_df, columns).drop("n_pairs")


def _numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
