"""Column expressions for a property's unit price, size band, location and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    trim,
    try_divide,
    when,
)

from lotwise.functions.numbers import as_column, finite, is_finite
from lotwise.settings import BoundingBox

# Exclusive upper bound of each size band in m²; the largest band is unbounded.
SURFACE_BANDS = {"<30 m²": 30, "30-50 m²": 50, "50-80 m²": 80, "80-120 m²": 120}
LARGEST_SURFACE_BAND = "120+ m²"

# Inclusive upper bound of each price band, per m².
PRICE_BANDS = {
    "<2k": 2_000,
    "2–4k": 4_000,
    "4–6k": 6_000,
    "6–8k": 8_000,
    "8–12k": 12_000,
    "12–20k": 20_000,
    ">20k": 99_999,
}


def price_per_m2() -> Column:
    """Divide price by built area. Null if either is null or non-finite, or if the area is 0."""
    return try_divide(finite("valeur_fonciere"), finite("surface_reelle_bati"))


def surface_band(surface: Column | str) -> Column:
    """Return the size band label. Boundary values fall in the upper band."""
    surface = as_column(surface)
    bands = [when(surface < bound, label) for label, bound in SURFACE_BANDS.items()]
    return coalesce(*bands, lit(LARGEST_SURFACE_BAND))


def price_band_number(price_m2: Column | str) -> Column:
    """Return the 1-based price band index. Boundary values fall in the lower band."""
    price_m2 = as_column(price_m2)
    upper_bounds = enumerate(PRICE_BANDS.values(), start=1)
    return coalesce(*[when(price_m2 <= bound, index) for index, bound in upper_bounds])


def is_located() -> Column:
    """Check that both latitude and longitude are finite."""
    return is_finite("latitude") & is_finite("longitude")


def in_box(box: BoundingBox) -> Column:
    return col("latitude").between(*box.latitude) & col("longitude").between(
        *box.longitude
    )


def normalize_code(code: Column | str) -> Column:
    """Trim a manually entered code, returning null if the result is empty."""
    return nullif(trim(code), lit(""))


def tidy_department(code: Column | str) -> Column:
    """Normalise a department code, zero-padding it if it is a single digit."""
    return regexp_replace(normalize_code(code), r"\A([0-9])\z", "0$1")
