"""Simple baselines that a model must outperform to justify its cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    isnotnull,
    lit,
    log1p,
    when,
)

from lotwise.features.encodings import COMMUNE, smoothed_mean
from lotwise.functions.statistics import error_metrics
from lotwise.model.timeline import DEFAULT_FOLDS, Timeline
from lotwise.operators.lookup import Lookup
from lotwise.runtime.scratch import checkpoint


def with_department_mean(test: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``y_baseline``: the department's mean training price, or the global mean if unseen."""
    department_means = Lookup.of(
        training.groupBy("code_departement").agg(
            avg("prix_m2").alias("y_baseline"), count("prix_m2").alias("n")
        )
    )
    global_mean = department_means.table.selectExpr(
        "sum(n * y_baseline) / sum(n)"
    ).scalar()
    joined = department_means.select("code_departement", "y_baseline").attach(
        test, ["code_departement"]
    )
    return joined.withColumn("y_baseline", coalesce("y_baseline", global_mean))


def backtest_commune_encoding(
    sales: DataFrame, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Compute error metrics per time fold, using the commune target encoding as the prediction.

    Fold k trains on blocks 0 to k - 1 and tests on block k. Sales are aggregated once by commune
    and block, and cumulative sums over the blocks give every fold's encodings, so the number of
    scans is independent of the number of folds.
    """
    folds = Timeline(sales).folds(n_folds)
    after_split_flags = [(~fold.last_train.includes()).cast("int") for fold in folds]
    sales_with_fold = sales.select(
        "code_commune", "prix_m2", sum(after_split_flags, lit(0)).alias("fold")
    )
    totals = checkpoint(
        sales_with_fold.groupBy("code_commune", "fold").agg(
            count("*").alias("n"), F.sum(log1p("prix_m2")).alias("total")
        )
    )

    def sum_preceding_blocks(df: DataFrame, *keys: str) -> DataFrame:
        fold_window = Window.partitionBy(*keys).orderBy("fold")
        preceding_window = fold_window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {
            name: coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in ("n", "total")
        }
        return df.withColumns(sums).where("fold > 0")

    block_totals = totals.groupBy("fold").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    priors = sum_preceding_blocks(block_totals).selectExpr("fold", "total / n AS prior")
    encoding = smoothed_mean(col("total"), col("n"), col("prior"), COMMUNE.smoothing)
    prediction = expm1(
        when(isnotnull("code_commune"), encoding).otherwise(col("prior"))
    )
    prediction_lookup = Lookup.of(
        sum_preceding_blocks(totals, "code_commune")
        .join(broadcast(priors), "fold")
        .select("code_commune", "fold", prediction.alias("y_pred"))
    )
    return (
        prediction_lookup.attach(
            sales_with_fold, ["code_commune", "fold"], "inner", match_nulls=True
        )
        .withColumnRenamed("prix_m2", "y_true")
        .groupBy("fold")
        .agg(*error_metrics("rmse", "mae", "r2", "mape"))
    )
