"""Data profiling for any pipeline stage: missing values, distributions and outliers.

Rows are not deduplicated. NaN and infinite values are treated as null unless noted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lotwise.cleaning.values import (
    with_price_per_m2,
    with_sale_date,
    with_finite_numbers,
)
from lotwise.functions.numbers import percent
from lotwise.functions.property import in_box, is_located
from lotwise.operators.histograms import stack_series
from lotwise.operators.ordering import top_n_by_orderings
from lotwise.operators.quantiles import summarise
from lotwise.operators.sketches import summarise_roughly, partition_bucket
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import checkpoint
from lotwise.schema import RAW_NUMERIC_COLUMNS, RAW_TEXT_COLUMNS
from lotwise.settings import BoundingBox
from lotwise.sources.tables import select_existing_columns

# Bounding box of mainland France, used by coverage checks.
MAINLAND = BoundingBox(latitude=(41.0, 51.0), longitude=(-5.0, 10.0))

# Candidate price per m² ranges for the cleaning rule.
CANDIDATE_PRICE_RANGES = ((200, 25_000), (500, 20_000), (500, 15_000))

PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p10": 0.1,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}

# Maps the output name of each approximate distinct count to its source column.
COVERAGE_COLUMNS = {
    "n_sales": "id_mutation",
    "n_communes": "code_commune",
    "n_streets": "adresse_nom_voie",
    "n_departements": "code_departement",
}


def missing_values(rows: DataFrame) -> DataFrame:
    """Count nulls and NaNs in columns that have any. Infinities and blank strings don't count."""

    def build_missing_count_expr(name: str, dtype: str) -> str:
        is_nan = f"isnan(`{name}`)" if dtype in ("double", "float") else "false"
        return f"count_if(`{name}` IS NULL OR {is_nan}) AS `{name}`"

    counts_df = rows.selectExpr(
        "count(*) AS _rows",
        *[build_missing_count_expr(*column) for column in rows.dtypes],
    )
    return (
        counts_df.unpivot("_rows", None, "column_name", "n_missing")
        .where("n_missing > 0")
        .select(
            "column_name",
            "n_missing",
            percent("n_missing", "_rows").alias("pct_missing"),
        )
    )


def describe_numbers(
    rows: DataFrame,
    columns: Sequence[str] = (*RAW_NUMERIC_COLUMNS, "prix_m2"),
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute summary statistics and exact percentiles for the ``columns`` that exist."""
    numeric_df = select_existing_columns(with_price_per_m2(rows), columns)
    values_df = stack_series(numeric_df, {name: name for name in numeric_df.columns})
    summary_df = summarise(values_df, ["series"], "value", percentiles)
    return _add_missing_series(summary_df, numeric_df.columns).selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "mean AS mean_value",
        "std AS std_value",
        "min AS min_value",
        *percentiles,
        "max AS max_value",
    )


def approximate_percentiles(
    rows: DataFrame,
    columns: Sequence[str] = ("valeur_fonciere", "surface_reelle_bati", "prix_m2"),
) -> DataFrame:
    """Estimate percentiles in a single scan, one row per column and percentile, with exact counts."""
    values_df = stack_series(with_price_per_m2(rows), {name: name for name in columns})
    summary_df = summarise_roughly(values_df, ["series"], "value", PERCENTILES)
    estimates = [
        struct(
            lit(round(1000 * probability)).alias("per_mille"),
            col(name).alias("estimate"),
        )
        for name, probability in PERCENTILES.items()
    ]
    return (
        _add_missing_series(summary_df, columns)
        .select("column_name", "n", inline(array(*estimates)))
        .selectExpr("column_name", "per_mille", "coalesce(n, 0) AS n", "estimate")
    )


def describe_texts(
    rows: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS
) -> DataFrame:
    """Return the non-null count, distinct count and mode of the ``columns`` that exist."""
    text_df = select_existing_columns(rows, columns)
    frequencies_df = (
        text_df.selectExpr(*[f"string({name}) AS {name}" for name in text_df.columns])
        .unpivot([], None, "series", "value")
        .where("value IS NOT NULL")
        .groupBy("series", "value")
        .count()
    )
    summary_df = frequencies_df.groupBy("series").agg(
        F.sum("count").alias("n"),
        count("*").alias("n_unique"),
        expr("min(struct(-count AS rarity, value)) AS commonest"),
    )
    return _add_missing_series(summary_df, text_df.columns).selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "coalesce(n_unique, 0) AS n_unique",
        "commonest.value AS top_value",
        "coalesce(-commonest.rarity, 0) AS top_count",
    )


def distinct_coverage(lots: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sales and locations by source year, plus a grand total (null year).

    The same HyperLogLog sketches are merged once per year and once for the whole table. The
    default ``precision`` gives a standard error of 0.8%.
    """
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketches_df = lots.groupBy("annee_source", partition_bucket()).agg(
        count("*").alias("n_lots"),
        *[
            hll_sketch_agg(when(isnotnull(source), xxhash64(source)), precision).alias(
                name
            )
            for name, source in COVERAGE_COLUMNS.items()
        ],
    )
    # A placeholder row with no year or sketch ensures a grand total even for empty input.
    placeholder_df = create_literal_df(lots.sparkSession, [(0,)], "n_lots bigint")
    estimates = [
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in COVERAGE_COLUMNS
    ]
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("annee_source")
        .agg(
            F.sum("n_lots").alias("n_lots"), *estimates, grouping_id().alias("is_total")
        )
        .where("is_total = 1 OR n_lots > 0")
        .drop("is_total")
    )


def value_shares(rows: DataFrame, listed_room_counts: int = 15) -> DataFrame:
    """Return frequency tables for property type, sale year and the lowest room counts."""
    stack_expr = """stack(3,
        'type_local', type_local, double(NULL),
        'annee', NULL, double(year(date_mutation)),
        'rooms', NULL, nombre_pieces_principales) AS (dimension, value_text, value_number)"""
    counts_df = checkpoint(
        with_finite_numbers(with_sale_date(rows))
        .selectExpr(stack_expr)
        .where("value_text IS NOT NULL OR value_number IS NOT NULL")
        .groupBy("dimension", "value_text", "value_number")
        .agg(count("*").alias("n"))
    )
    rooms_df = counts_df.where("dimension = 'rooms'").orderBy("value_number")
    reported_df = counts_df.where("dimension != 'rooms'").union(
        rooms_df.limit(listed_room_counts)
    )
    dimension_totals_df = counts_df.groupBy("dimension").agg(F.sum("n").alias("total"))
    joined_df = reported_df.join(broadcast(dimension_totals_df), "dimension")
    return joined_df.withColumn("pct", percent("n", "total")).drop("total")


def price_range_exclusions(
    rows: DataFrame, ranges: Sequence[tuple[int, int]] = CANDIDATE_PRICE_RANGES
) -> DataFrame:
    """Count the rows that each price per m² range would exclude."""
    price = col("prix_m2")
    range_stats = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            count(price).alias("n"),
            count_if(~price.between(low, high)).alias("n_outside"),
        )
        for low, high in ranges
    ]
    counts_df = with_price_per_m2(rows).agg(array(*range_stats).alias("ranges"))
    return counts_df.select(inline("ranges")).withColumn(
        "pct_outside", percent("n_outside", "n")
    )


def extreme_prices(rows: DataFrame, size: int = 10) -> DataFrame:
    """Return the rows with the ``highest`` and the ``lowest`` positive price per m²."""
    output_columns = (
        "line_id",
        "valeur_fonciere",
        "surface_reelle_bati",
        "prix_m2",
        "type_local",
        "code_departement",
        "nom_commune",
        "date_mutation",
    )
    priced_df = select_existing_columns(with_price_per_m2(rows), output_columns).where(
        "prix_m2 IS NOT NULL"
    )
    tiebreakers = priced_df.columns
    highest_df = top_n_by_orderings(
        priced_df, "side", {"highest": [desc("prix_m2"), *tiebreakers]}, size
    )
    lowest_df = top_n_by_orderings(
        priced_df.where("prix_m2 > 0"),
        "side",
        {"lowest": ["prix_m2", *tiebreakers]},
        size,
    )
    return highest_df.unionByName(lowest_df)


def gps_coverage(rows: DataFrame) -> DataFrame:
    """Count the rows that have coordinates, and how many of those lie outside the mainland."""
    n_rows = count("*")
    counts_df = with_finite_numbers(rows).agg(
        n_rows.alias("n_rows"),
        percent(count("latitude"), n_rows).alias("latitude_pct"),
        percent(count("longitude"), n_rows).alias("longitude_pct"),
        count_if(is_located()).alias("n_located"),
        count_if(is_located() & ~in_box(MAINLAND)).alias("n_outside"),
    )
    return counts_df.withColumn("outside_pct", percent("n_outside", "n_located"))


def stage_summary(stage: str, rows: DataFrame) -> DataFrame:
    """Summarise a pipeline stage in one row: counts, date range, prices and GPS coverage."""
    typed_df = with_price_per_m2(with_sale_date(rows))
    quantiles = {"prix_m2_p01": 0.01, "prix_m2_median": 0.5, "prix_m2_p99": 0.99}
    prices_df = summarise(typed_df, [], "prix_m2", quantiles).select(struct(*quantiles))
    counts_df = typed_df.selectExpr(
        "count(*) AS n_rows",
        "min(date_mutation) AS first_date",
        "max(date_mutation) AS last_date",
        "count_if(type_local = 'Appartement') AS n_appartement",
        "count_if(type_local = 'Maison') AS n_maison",
        "count(DISTINCT code_departement) AS n_departements",
        "count(latitude) AS n_latitudes",
    )
    return counts_df.withColumn("prices", prices_df.scalar()).select(
        lit(stage).alias("stage"),
        *counts_df.drop("n_latitudes").columns,
        "prices.*",
        percent("n_latitudes", "n_rows").alias("gps_pct"),
    )


def _add_missing_series(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, including all-null columns that have no ``series`` in the summary."""
    series_df = create_literal_df(
        summary_df.sparkSession, zip(columns), "series string"
    )
    return series_df.join(broadcast(summary_df), "series", "left").withColumnRenamed(
        "series", "column_name"
    )
