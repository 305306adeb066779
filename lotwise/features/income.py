"""Household income proxy per commune, derived from property sale prices."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from lotwise.functions.numbers import clamp
from lotwise.operators.lookup import Lookup
from lotwise.operators.quantiles import summarise, weighted_median
from lotwise.operators.sketches import summarise_roughly
from lotwise.runtime.scratch import checkpoint

INCOME = "revenu_median_commune"

# Annual income in euros is estimated as slope * median price per m² + base, clamped to the range.
INCOME_SLOPE = 8.0
INCOME_BASE = 5_000.0
INCOME_RANGE = (15_000.0, 80_000.0)


def commune_incomes(sales: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the median ``prix_m2``, sale count and income proxy for each commune.

    Exact medians need two or three scans of a large table. Approximate medians need one scan and
    have a rank error of at most 0.5%.
    """
    valid_df = sales.where("code_commune IS NOT NULL AND prix_m2 IS NOT NULL")
    summarise_fn = summarise if exact else partial(summarise_roughly, rank_error=0.005)
    medians = summarise_fn(valid_df, ["code_commune"], "prix_m2", {"median": 0.5})
    return medians.select(
        "code_commune",
        col("median").alias("prix_m2_median_commune"),
        col("n").alias("n_transactions_commune"),
        clamp(col("median") * INCOME_SLOPE + INCOME_BASE, *INCOME_RANGE).alias(INCOME),
    )


def with_commune_income(df: DataFrame, communes: Lookup) -> DataFrame:
    """Join the commune income onto each row. Null or unseen communes get a null income."""
    return communes.select("code_commune", INCOME).attach(
        df.drop(INCOME), ["code_commune"]
    )


@dataclass(frozen=True)
class IncomeProxy:
    """Income lookup by commune, with department-level and global fallbacks."""

    communes: Lookup
    departments: Lookup
    overall: float | None

    @classmethod
    def fit(cls, sales: DataFrame, typical: DataFrame) -> "IncomeProxy":
        """Fit commune incomes on ``sales``, weighting fallbacks by the sale counts in ``typical``.

        The department fallback is the median income over its ``typical`` sales in known communes.
        The global fallback is the median after department-level imputation. Both are medians over
        sales, but are computed from one weighted row per commune.
        """
        keys = ["code_departement"]
        communes = Lookup.of(commune_incomes(sales))
        counts = typical.groupBy(*keys, "code_commune").count()
        incomes_df = checkpoint(with_commune_income(counts, communes))
        medians = weighted_median(incomes_df.dropna(subset=keys), keys, INCOME, "count")
        departments = Lookup.of(
            medians.withColumnRenamed("median", "department_income")
        )
        filled = departments.attach(incomes_df, keys).withColumn(
            INCOME, coalesce(INCOME, "department_income")
        )
        return cls(
            communes,
            departments,
            weighted_median(filled, [], INCOME, "count").first()[0],
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the income and its ``income_source``: ``commune``, ``departement`` or ``global``."""
        joined_df = self.departments.attach(
            with_commune_income(df, self.communes), ["code_departement"]
        )
        source = (
            when(isnotnull(INCOME), "commune")
            .when(isnotnull("department_income"), "departement")
            .otherwise("global")
        )
        income = coalesce(INCOME, "department_income", lit(self.overall))
        return joined_df.withColumns({INCOME: income, "income_source": source}).drop(
            "department_income"
        )
