"""Validation and scoring of property price requests."""

import datetime
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    when,
)

from lotwise.features.income import INCOME
from lotwise.functions.dates import utc_date
from lotwise.functions.numbers import finite, finite_or
from lotwise.functions.property import normalize_code, tidy_department
from lotwise.model.price_model import PriceModel
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import REQUEST_SCHEMA, require_columns

# Missing coordinates default to the centre of mainland France.
DEFAULT_LATITUDE = 46.5
DEFAULT_LONGITUDE = 2.5
# Appended to the department code to form a placeholder code for an unknown commune.
UNKNOWN_COMMUNE_SUFFIX = "000"


@dataclass(frozen=True)
class Property:
    """A property to estimate. The valuation date defaults to today."""

    type_local: str
    surface_reelle_bati: float
    nombre_pieces_principales: int
    code_departement: str
    code_commune: str | None = None
    surface_terrain: float = 0.0
    latitude: float | None = None
    longitude: float | None = None
    date_mutation: datetime.date | None = None


_PROPERTY_FIELDS = tuple(Property.__dataclass_fields__)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Retries are exact duplicates, so any row can be kept."""
    return requests.dropDuplicates(["request_id"])


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Normalise user-entered codes, fill in defaults, and add a ``valid`` flag."""
    require_columns(requests, ("request_id", *_PROPERTY_FIELDS), "estimates")
    department = tidy_department("code_departement")
    unknown_commune = concat(department, lit(UNKNOWN_COMMUNE_SUFFIX))
    requested_at = (
        "requested_at" if "requested_at" in requests.columns else current_timestamp()
    )
    normalised = requests.withColumns(
        {
            "surface_reelle_bati": finite("surface_reelle_bati"),
            "code_departement": department,
            "code_commune": coalesce(normalize_code("code_commune"), unknown_commune),
            "surface_terrain": finite_or("surface_terrain", 0.0),
            "latitude": finite_or("latitude", DEFAULT_LATITUDE),
            "longitude": finite_or("longitude", DEFAULT_LONGITUDE),
            "date_mutation": coalesce("date_mutation", utc_date(requested_at)),
        }
    )
    return normalised.select(
        "request_id", _rejection_reason().isNull().alias("valid"), *_PROPERTY_FIELDS
    )


def rejected_requests(normalised_requests: DataFrame) -> DataFrame:
    """Return the invalid requests, with the first failed validation check in ``problem``."""
    return (
        normalised_requests.where("NOT valid")
        .drop("valid")
        .withColumn("problem", _rejection_reason())
    )


def estimate(normalised_requests: DataFrame, model: PriceModel) -> DataFrame:
    """Predict prices for valid requests, and include the most influential location features.

    Income is returned only when commune-level data exists; otherwise the model used a fallback.
    """
    commune_income = when(col("income_source") == "commune", col(INCOME))
    return model.predict(normalised_requests.where("valid")).select(
        "request_id",
        *_prices(),
        bround(commune_income).alias("revenu_median_commune_estime"),
        "geo_cluster",
        bround("code_departement_te", 3).alias("code_departement_te"),
    )


def score_requests(normalised_requests: DataFrame, model: PriceModel) -> DataFrame:
    """Return one row per request, with ``status`` ``estimated`` or ``rejected`` (null prices)."""
    status = expr("if(valid, 'estimated', 'rejected') AS status")
    return model.predict(normalised_requests).select("request_id", status, *_prices())


def estimate_property(prop: Property, model: PriceModel) -> DataFrame:
    """Estimate a single property using the same code path as batch requests."""
    request = (0, datetime.datetime.now(datetime.UTC), *astuple(prop))
    normalised = normalise_requests(
        create_literal_df(model.lookups.zones.spark, [request], REQUEST_SCHEMA)
    )
    rejection = rejected_requests(normalised).first()
    if rejection:
        raise ValueError(f"Cannot estimate this property: {rejection.problem}")
    return estimate(normalised, model).drop("request_id")


def _prices() -> list[Column]:
    price_m2 = when(col("valid"), col("y_pred"))
    return [
        bround(price_m2).alias("prix_m2_estime"),
        bround(price_m2 * col("surface_reelle_bati")).alias("prix_total_estime"),
    ]


def _rejection_reason() -> Column:
    return expr(
        """CASE WHEN type_local IS NULL THEN 'no type'
                WHEN nombre_pieces_principales IS NULL THEN 'no number of rooms'
                WHEN code_departement IS NULL THEN 'no departement'
                WHEN coalesce(surface_reelle_bati, 0) <= 0 THEN 'no positive surface' END"""
    )
