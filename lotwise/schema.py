"""Column names and schemas shared by all pipeline stages.

A sale (``mutation``) has one or more lots, and the price of the whole sale is repeated on each lot.
Each commune belongs to a department. Column names match the published French sales files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Columns selected from the yearly files, in order, with their data types in the raw table.
RAW_COLUMNS = {
    "id_mutation": "string",
    "date_mutation": "string",
    "nature_mutation": "string",
    "valeur_fonciere": "double",
    "adresse_nom_voie": "string",
    "code_postal": "string",
    "code_commune": "string",
    "nom_commune": "string",
    "code_departement": "string",
    "type_local": "string",
    "surface_reelle_bati": "double",
    "nombre_pieces_principales": "double",
    "surface_terrain": "double",
    "longitude": "double",
    "latitude": "double",
}
RAW_NUMERIC_COLUMNS = tuple(
    name for name, dtype in RAW_COLUMNS.items() if dtype == "double"
)
RAW_TEXT_COLUMNS = tuple(
    name for name, dtype in RAW_COLUMNS.items() if dtype == "string"
)

# Features of the price model, in feature vector order, and its target column.
MODEL_INPUTS = (
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "type_local_encoded",
    "ratio_terrain_bati",
    "log_surface",
    "code_departement_te",
    "geo_cluster_te",
    "prix_m2_median_commune_te",
    "latitude",
    "longitude",
    "revenu_median_commune",
    "annee",
    "mois",
    "trimestre",
    "annee_relative",
)
TARGET = "log_prix_m2"


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# Explicit schemas for the streaming file sources.
LINE_SCHEMA = "line_id bigint, file_id bigint, line_text string"
LOT_SCHEMA = f"line_id bigint, {_to_ddl(RAW_COLUMNS)}, annee_source bigint"
REVISION_SCHEMA = f"{LOT_SCHEMA}, published_at timestamp"
SALE_SCHEMA = _to_ddl(RAW_COLUMNS | {"date_mutation": "date", "annee_source": "bigint"})
REQUEST_SCHEMA = """request_id bigint, requested_at timestamp, type_local string,
    surface_reelle_bati double, nombre_pieces_principales int, code_departement string,
    code_commune string, surface_terrain double, latitude double, longitude double,
    date_mutation date"""
ESTIMATE_LOG_SCHEMA = """id_mutation string, date_mutation date, fold int, type_local string,
    code_departement string, surface_reelle_bati double, prix_m2_paye double,
    log_prix_m2_estime double"""


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise :class:`MissingColumnsError` listing any of ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"Columns missing for {purpose}: {', '.join(missing)}"
        )
