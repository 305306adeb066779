"""Row-level features, computed from each sale's own columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import log1p, month, quarter, try_divide, year

from lotwise.cleaning.values import with_finite_numbers
from lotwise.functions.numbers import finite_or
from lotwise.schema import TARGET

BASE_YEAR = 2020

CALENDAR_FEATURES = ("annee", "mois", "trimestre", "annee_relative")
SIZE_AND_PRICE_FEATURES = ("ratio_terrain_bati", "log_prix", TARGET, "log_surface")


def with_row_features(sales: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Add calendar features, the land-to-built area ratio and log transforms.

    Price features are skipped if the input has no price column.
    """
    land_ratio = try_divide("surface_terrain", "surface_reelle_bati")
    features = {
        "annee": year("date_mutation"),
        "mois": month("date_mutation"),
        "trimestre": quarter("date_mutation"),
        "annee_relative": year("date_mutation") - base_year,
        "ratio_terrain_bati": finite_or(land_ratio, 0.0),
        "log_surface": log1p("surface_reelle_bati"),
    }
    if "valeur_fonciere" in sales.columns:
        price_m2 = try_divide("valeur_fonciere", "surface_reelle_bati")
        features["prix_m2"] = price_m2
        features["log_prix"] = log1p("valeur_fonciere")
        features[TARGET] = log1p(price_m2)
    return with_finite_numbers(sales).withColumns(features)
