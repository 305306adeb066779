"""Equal-width histograms for multiple series, including empty bins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, when

from lotwise.functions.numbers import as_column, clamp
from lotwise.operators.lookup import Lookup


def stack_series(
    df: DataFrame, series: Mapping[str, Column | str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``(series, value)`` rows for single-pass processing, dropping nulls."""
    value_cols = [
        as_column(value).cast("double").alias(name) for name, value in series.items()
    ]
    stacked = df.select(*id_cols, *value_cols).unpivot(
        list(id_cols), list(series), "series", "value"
    )
    return stacked.where("value IS NOT NULL")


def bin_index(value: Column | str, low: Column, high: Column, bins: Column) -> Column:
    """Return the zero-based bin index. Out-of-range values are clamped to the first or last bin."""
    index = floor(bins * (clamp(value, low, high) - low) / (high - low)).cast("int")
    return when(high > low, least(index, bins - 1)).otherwise(0)


def value_ranges(df: DataFrame, key: str, bins: Column | int) -> DataFrame:
    """Build bin specs for :func:`histogram` from each key's minimum and maximum value."""
    ranges = df.groupBy(key).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return ranges.withColumn("bins", lit(bins))


def histogram(
    df: DataFrame, key: str, bin_specs: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram of ``value`` for each key and ``split_by`` group.

    ``bin_specs`` has one row per key with ``low``, ``high`` and ``bins``. The last bin includes
    ``high``. Each output row has its bin spec's columns plus ``bin``, ``bin_start`` and ``n``.
    """
    spec_lookup = Lookup.of(bin_specs)
    bin_col = bin_index("value", col("low"), col("high"), col("bins"))
    counts = (
        spec_lookup.attach(df, [key], "inner")
        .groupBy(key, *split_by, bin_col.alias("bin"))
        .count()
        .groupBy(key, *split_by)
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS _counts"))
    )
    all_bins = spec_lookup.attach(counts, [key], "inner").withColumn(
        "bin", expr("explode(sequence(0, bins - 1))")
    )
    output_cols = {
        "bin_start": expr("low + bin * (high - low) / bins"),
        "n": expr("coalesce(_counts[bin], 0L)"),
    }
    return all_bins.withColumns(output_cols).drop("_counts")
