"""Pass/fail quality checks for the data and the estimator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p

from lotwise.cleaning.values import with_price_per_m2
from lotwise.features.income import INCOME, commune_incomes, with_commune_income
from lotwise.functions.numbers import percent
from lotwise.functions.statistics import error_metrics, pearson, sample_skewness
from lotwise.operators.lookup import Lookup
from lotwise.schema import TARGET
from lotwise.settings import CleaningRules

# SQL predicate that each check's metric must satisfy.
PASS_CONDITIONS = {
    "volume": "measured >= 200000",
    "price_outliers": "measured < 5",
    "surface_missing": "measured < 5",
    "gps_coverage": "measured > 70",
    "target_skew": "abs(measured) < 1",
    "income_correlation": "abs(measured) > 0.3",
    "model_r2": "measured > 0.8",
}


def quality_checklist(
    df: DataFrame,
    scored: DataFrame | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Run the quality checks and return ``check_name``, ``measured`` and ``passed``.

    An undefined metric fails its check. A check is skipped if its columns are absent, and
    ``model_r2`` is skipped if ``scored`` is ``None``.
    """
    priced = with_price_per_m2(df).withColumn(TARGET, log1p("prix_m2"))
    n_rows = count("*")
    n_outliers = count_if(~col("prix_m2").between(*rules.price_m2))
    metric_exprs = {
        "volume": n_rows.cast("double"),
        "price_outliers": percent(n_outliers, count("prix_m2")),
        "surface_missing": percent(n_rows - count("surface_reelle_bati"), n_rows),
    }
    if "latitude" in df.columns:
        metric_exprs["gps_coverage"] = percent(count("latitude"), n_rows)
    metric_exprs["target_skew"] = sample_skewness(TARGET)
    if "code_commune" in df.columns:
        priced = with_commune_income(priced, Lookup.of(commune_incomes(priced)))
        metric_exprs["income_correlation"] = pearson(TARGET, INCOME)

    metrics = priced.agg(*[expr.alias(name) for name, expr in metric_exprs.items()])
    if scored is not None:
        metrics = metrics.withColumn(
            "model_r2", scored.agg(*error_metrics("r2")).scalar()
        )
    cases = " ".join(
        f"WHEN '{name}' THEN {condition}" for name, condition in PASS_CONDITIONS.items()
    )
    return metrics.unpivot([], None, "check_name", "measured").withColumn(
        "passed", F.expr(f"coalesce(CASE check_name {cases} END, false)")
    )
