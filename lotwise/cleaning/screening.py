"""Row-level validation rules for lots."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from lotwise.cleaning.values import (
    parse_sale_date,
    with_doubles,
    with_price_per_m2,
    with_sale_date,
)
from lotwise.functions.numbers import finite_or, is_finite
from lotwise.functions.property import in_box, is_located
from lotwise.schema import require_columns
from lotwise.settings import CleaningRules

KEPT = "kept"

_ZERO_IF_UNKNOWN = ("nombre_pieces_principales", "surface_terrain")
_REQUIRED_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    *_ZERO_IF_UNKNOWN,
)


def build_validation_checks(lots: DataFrame, rules: CleaningRules) -> dict[str, Column]:
    """Return the validation predicates by name, in check order. A null result counts as a failure.

    Predicates use the stored values, not cleaned ones, so range filters are pushed down to Parquet.
    Missing room counts and land areas count as 0. ``gps`` is skipped without coordinate columns.
    """
    require_columns(lots, _REQUIRED_COLUMNS, "cleaning")
    price = col("valeur_fonciere")
    surface = col("surface_reelle_bati")
    rooms, land = (finite_or(name, 0.0) for name in _ZERO_IF_UNKNOWN)
    checks = {
        "cast": is_finite(price) & parse_sale_date(lots).isNotNull(),
        "nature": col("nature_mutation").isin(*rules.natures),
        "type": col("type_local").isin(*rules.types),
        "missing": is_finite(surface) & isnotnull("code_departement"),
        "surface": surface.between(*rules.surface),
        "price": price.between(*rules.price),
        "rooms": rooms <= rules.max_rooms,
        "price_m2": try_divide(price, surface).between(*rules.price_m2),
        "land_ratio": try_divide(land, surface) <= rules.max_land_ratio,
    }
    if {"latitude", "longitude"} <= set(lots.columns):
        missing_coordinates = ~is_located().eqNullSafe(True)
        checks["gps"] = reduce(
            operator.or_, map(in_box, rules.territories), missing_coordinates
        )
    return checks


def with_verdict(lots: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add ``verdict``: the name of the first failed check, or ``kept`` if all checks pass."""
    failures = [
        when(~predicate.eqNullSafe(True), name)
        for name, predicate in build_validation_checks(lots, rules).items()
    ]
    return with_doubles(lots).withColumn("verdict", coalesce(*failures, lit(KEPT)))


def filter_valid_lots(
    lots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the lots that pass all checks, with a parsed date, finite numbers and ``prix_m2``."""
    valid_lots = with_doubles(lots).where(_passes_all_checks(lots, rules))
    return with_price_per_m2(with_sale_date(valid_lots)).fillna(0.0, _ZERO_IF_UNKNOWN)


def rejected_lots(lots: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return the invalid lots with their ``verdict``, preserving raw values for debugging."""
    return with_verdict(lots, rules).where(
        ~_passes_all_checks(lots, rules).eqNullSafe(True)
    )


def _passes_all_checks(lots: DataFrame, rules: CleaningRules) -> Column:
    checks = build_validation_checks(lots, rules)
    # Date parsing is the most expensive check, so run it only on lots that pass all the others.
    cast_check = checks.pop("cast")
    return reduce(operator.and_, checks.values()) & cast_check
