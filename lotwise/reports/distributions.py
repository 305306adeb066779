"""Data for distribution plots: histograms, box plots and scatter plot samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, log1p, when

from lotwise.cleaning.values import with_price_per_m2, with_finite_numbers
from lotwise.functions.numbers import clamp
from lotwise.functions.property import in_box, is_located
from lotwise.operators.histograms import histogram, stack_series, value_ranges
from lotwise.operators.lookup import Lookup
from lotwise.operators.ordering import exact_sample
from lotwise.operators.quantiles import interpolate, order_statistics, summarise
from lotwise.reports.profile import MAINLAND
from lotwise.settings import SEED
from lotwise.sources.tables import select_existing_columns

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def value_histograms(rows: DataFrame, cap_quantile: float = 0.99) -> DataFrame:
    """Build histograms of price, surface area, price per m² and both log-transformed prices.

    The linear series are clamped between 0 and their ``cap_quantile`` quantile.
    """
    priced = with_price_per_m2(rows)
    linear_series = {
        "price": "valeur_fonciere",
        "surface": "surface_reelle_bati",
        "price_m2": "prix_m2",
    }
    log_series = {
        "log_price": log1p("valeur_fonciere"),
        "log_price_m2": log1p("prix_m2"),
    }
    stats = summarise(
        stack_series(priced, linear_series), ["series"], "value", {"cap": cap_quantile}
    )
    bin_ranges = stats.selectExpr(
        "series",
        "greatest(min, 0D) AS low",
        "greatest(cap, 0D) AS high",
        "if(series = 'surface', 80, 100) AS bins",
    ).unionByName(value_ranges(stack_series(priced, log_series), "series", 100))
    counts = histogram(
        stack_series(priced, linear_series | log_series), "series", bin_ranges
    )
    return counts.select("series", "bin", "bin_start", "n")


def surface_histogram_by_type(
    rows: DataFrame, largest: float = 300.0, bins: int = 60
) -> DataFrame:
    """Build histograms of built area capped at ``largest``, with separate bins per property type."""
    surface = clamp("surface_reelle_bati", 0.0, largest).alias("value")
    values = with_finite_numbers(rows).select("type_local", surface).dropna()
    counts = histogram(values, "type_local", value_ranges(values, "type_local", bins))
    return counts.select("type_local", "bin", "bin_start", "n")


def price_boxes(rows: DataFrame, cap_quantile: float = 0.95) -> DataFrame:
    """Compute box plot statistics of price by property type.

    Prices are clamped between 0 and their ``cap_quantile`` quantile. Clamping preserves sort order,
    so the quartile ranks are unchanged and one order statistics search finds both the quartiles and
    the cap.
    """
    keys = ["type_local"]
    prices = with_finite_numbers(rows).select(*keys, "valeur_fonciere").dropna()
    order_stats = order_statistics(
        prices, keys, "valeur_fonciere", [cap_quantile, 0.25, 0.5, 0.75]
    )

    def cap_price(price: Column | str) -> Column:
        return clamp(price, 0.0, col("cap"))

    def compute_quartile(index: int) -> Column:
        bounds = col("neighbours")[index]
        return interpolate(
            cap_price(bounds.below), cap_price(bounds.above), bounds.fraction
        ).alias(f"q{index}")

    with_cap = order_stats.withColumn("cap", col("quantiles")[0])
    box_stats = Lookup.of(
        with_cap.select(*keys, "n", "cap", *map(compute_quartile, (1, 2, 3)))
    )
    q1 = col("q1")
    q3 = col("q3")
    price = cap_price("valeur_fonciere")
    is_inlier = price.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        box_stats.attach(prices, keys, "inner")
        .groupBy(box_stats.table.columns)
        .agg(
            least(F.min(when(is_inlier, price)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, price)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def price_surface_sample(
    rows: DataFrame, size: int = 30_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample for plotting price per m² against surface area."""
    id_col = "line_id" if "line_id" in rows.columns else "id_mutation"
    columns = (id_col, "code_departement", "surface_reelle_bati", "prix_m2")
    eligible = select_existing_columns(with_price_per_m2(rows), columns).where(
        "prix_m2 IS NOT NULL"
    )
    return exact_sample(eligible, eligible.columns, size, seed)


def map_sample(sales: DataFrame, size: int = 50_000, seed: int = SEED) -> DataFrame:
    """Draw a reproducible uniform sample of geolocated sales for a map coloured by price."""
    columns = ("id_mutation", "latitude", "longitude", "prix_m2")
    eligible = select_existing_columns(sales.where(is_located()), columns)
    plot_cols = {"log_prix_m2": log1p("prix_m2"), "mainland": in_box(MAINLAND)}
    return (
        exact_sample(eligible, eligible.columns, size, seed)
        .withColumns(plot_cols)
        .drop("prix_m2")
    )
