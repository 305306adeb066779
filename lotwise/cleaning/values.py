"""Type casting and value normalization for lots or sales at any pipeline stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from lotwise.functions.dates import parse_date
from lotwise.functions.numbers import finite, is_positive, parse_number
from lotwise.functions.property import price_per_m2
from lotwise.schema import RAW_NUMERIC_COLUMNS


def with_doubles(df: DataFrame) -> DataFrame:
    """Cast the raw numeric columns to double from any type. Unparseable strings become null."""
    casts = {
        name: parse_number(name) if dtype == "string" else col(name).cast("double")
        for name, dtype in df.dtypes
        if name in RAW_NUMERIC_COLUMNS and dtype != "double"
    }
    return df.withColumns(casts) if casts else df


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Cast the raw numeric columns to double and replace non-finite values with null.

    Spark orders NaN above every number, so it would otherwise pass all lower-bound checks.
    """
    numeric_columns = [name for name in df.columns if name in RAW_NUMERIC_COLUMNS]
    return with_doubles(df).withColumns(
        {name: finite(name) for name in numeric_columns}
    )


def parse_sale_date(df: DataFrame) -> Column:
    """Return ``date_mutation`` as a date, or null if it cannot be parsed."""
    raw_date = col("date_mutation")
    is_string = dict(df.dtypes)["date_mutation"] == "string"
    return parse_date(raw_date) if is_string else raw_date.cast("date")


def with_sale_date(df: DataFrame) -> DataFrame:
    """Convert ``date_mutation`` to a date if the column exists."""
    if "date_mutation" not in df.columns:
        return df
    return df.withColumn("date_mutation", parse_sale_date(df))


def with_price_per_m2(df: DataFrame) -> DataFrame:
    """Normalize the numeric columns and add ``prix_m2``, which is null where undefined."""
    return with_finite_numbers(df).withColumn("prix_m2", price_per_m2())


def filter_priced_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a finite, positive price and surface, and add ``prix_m2``."""
    return sales.where(
        is_positive("valeur_fonciere") & is_positive("surface_reelle_bati")
    ).withColumn("prix_m2", try_divide("valeur_fonciere", "surface_reelle_bati"))
