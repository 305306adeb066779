"""Target encoding of locations by the mean log price of their sales.

The mean is smoothed as ``(sum + s * global mean) / (count + s)``, which shrinks locations with few
sales towards the global mean. Counts and sums are additive, so the same two steps (aggregate, then
smooth) work for both batch and streaming input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lotwise.operators.lookup import Lookup
from lotwise.schema import TARGET


@dataclass(frozen=True)
class Encoding:
    """Target encoding settings: input column, smoothing weight ``s`` and output column."""

    column: str
    smoothing: float
    output: str


DEPARTMENT = Encoding("code_departement", 20.0, "code_departement_te")
# Despite its output column name, this is also a smoothed mean of log prices, not a median.
COMMUNE = Encoding("code_commune", 10.0, "prix_m2_median_commune_te")
ZONE = Encoding("geo_cluster", 15.0, "geo_cluster_te")
ENCODINGS = (DEPARTMENT, COMMUNE, ZONE)


def smoothed_mean(
    total: Column, n: Column, prior: Column, smoothing: Column | float
) -> Column:
    return (total + prior * smoothing) / (n + smoothing)


def compute_category_totals(
    sales: DataFrame, encodings: Sequence[Encoding] = ENCODINGS
) -> DataFrame:
    """Aggregate the target's count (``n``) and sum (``total``) per ``feature`` and ``category``.

    Null categories are included, so each feature's rows cover all sales. The sum uses decimal
    arithmetic so that the result is exactly the same regardless of partitioning.
    """
    columns = [encoding.column for encoding in encodings]
    df = sales.select(*columns, col(TARGET).try_cast("decimal(18, 15)").alias("total"))
    df = df.dropna(subset=["total"])
    count = F.count("*")
    total = F.sum("total").alias("total")
    if not sales.isStreaming:
        # Pre-aggregate to avoid unpivoting every sale. Streams use a single aggregation.
        df = df.groupBy(*columns).agg(count.alias("n"), total)
        count = F.sum("n")
    return (
        df.withColumns({name: col(name).cast("string") for name in columns})
        .unpivot(df.drop(*columns).columns, columns, "feature", "category")
        .groupBy("feature", "category")
        .agg(count.alias("n"), total)
    )


@dataclass(frozen=True)
class TargetEncodings:
    """Fitted lookup of ``feature``, ``category``, ``n``, ``encoded`` and ``global_mean``."""

    values: Lookup
    global_mean: float | None
    encodings: Sequence[Encoding] = ENCODINGS

    @classmethod
    def fit(
        cls, sales: DataFrame, encodings: Sequence[Encoding] = ENCODINGS
    ) -> "TargetEncodings":
        """Fit all encodings and the global mean in a single scan."""
        return cls.from_totals(compute_category_totals(sales, encodings), encodings)

    @classmethod
    def from_totals(
        cls, totals: DataFrame, encodings: Sequence[Encoding] = ENCODINGS
    ) -> "TargetEncodings":
        """Build smoothed encodings from the output of :func:`compute_category_totals`."""
        totals_lookup = Lookup.of(totals)
        first_feature_totals = totals_lookup.table.where(
            col("feature") == encodings[0].column
        )
        global_mean = first_feature_totals.selectExpr(
            "double(sum(total)) / sum(n)"
        ).first()[0]

        prior = lit(global_mean).cast("double")
        smoothing = coalesce(
            *[
                when(col("feature") == encoding.column, encoding.smoothing)
                for encoding in encodings
            ]
        )
        total = col("total").cast("double")
        values = totals_lookup.where("category IS NOT NULL").select(
            "feature",
            "category",
            "n",
            smoothed_mean(total, col("n"), prior, smoothing).alias("encoded"),
            prior.alias("global_mean"),
        )
        return cls(values, global_mean, encodings)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add each encoding's output column. Null and unseen categories get the global mean."""
        for encoding in self.encodings:
            category_lookup = self.values.where(
                col("feature") == encoding.column
            ).select(expr("category AS _category"), expr("encoded AS _encoded"))
            keyed_df = df.withColumn("_category", col(encoding.column).cast("string"))
            df = (
                category_lookup.attach(keyed_df, ["_category"])
                .withColumn(
                    encoding.output, coalesce("_encoded", lit(self.global_mean))
                )
                .drop("_category", "_encoded")
            )
        return df
