"""Builders for small test DataFrames. All sales, locations and addresses are synthetic."""

import datetime
import math
import random
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise import schema
from lotwise.runtime.literals import create_literal_df
from lotwise.settings import BoostingSettings

NAN, INF = math.nan, math.inf

TINY_BOOSTING_SETTINGS = BoostingSettings(max_rounds=3, depth=3, rate=0.5, bins=16)

_PROPERTY_DEFAULTS = {
    "nature_mutation": "Vente",
    "valeur_fonciere": 200_000.0,
    "code_commune": "11001",
    "code_departement": "11",
    "type_local": "Maison",
    "surface_reelle_bati": 80.0,
    "nombre_pieces_principales": 4,
    "surface_terrain": 400.0,
    "longitude": 3.0,
    "latitude": 45.0,
    "annee_source": 2022,
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def _build_dataframe(
    spark: SparkSession, schema_ddl: str, defaults: dict, overrides: tuple
) -> DataFrame:
    """Build one row per dict in ``overrides``, on top of the defaults and sequential IDs from 1."""
    row_schema = StructType.fromDDL(schema_ddl)
    rows = []
    for row_id, row_overrides in enumerate(overrides, start=1):
        assert set(row_overrides) <= set(row_schema.names)
        ids = {
            "line_id": row_id,
            "request_id": row_id,
            "id_mutation": f"sale-{row_id:05d}",
        }
        values = _PROPERTY_DEFAULTS | defaults | ids | row_overrides
        rows.append([values.get(name) for name in row_schema.names])
    return create_literal_df(spark, rows, row_schema)


def lots(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _build_dataframe(
        spark, schema.LOT_SCHEMA, {"date_mutation": "2022-05-10"}, overrides
    )


def revisions(spark: SparkSession, *overrides: dict) -> DataFrame:
    defaults = {
        "date_mutation": "2022-05-10",
        "published_at": parse_utc_timestamp("2025-01-01"),
    }
    return _build_dataframe(spark, schema.REVISION_SCHEMA, defaults, overrides)


def sales(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _build_dataframe(
        spark, schema.SALE_SCHEMA, {"date_mutation": day("2022-05-10")}, overrides
    )


def requests(spark: SparkSession, *overrides: dict) -> DataFrame:
    defaults = {"requested_at": parse_utc_timestamp("2025-02-01T23:30")}
    return _build_dataframe(spark, schema.REQUEST_SCHEMA, defaults, overrides)


def build_estimate_log(spark: SparkSession, *overrides: dict) -> DataFrame:
    defaults = {
        "date_mutation": day("2022-05-10"),
        "fold": 1,
        "prix_m2_paye": 2_500.0,
        "log_prix_m2_estime": math.log1p(2_000.0),
    }
    return _build_dataframe(spark, schema.ESTIMATE_LOG_SCHEMA, defaults, overrides)


def market(size: int, seed: int = 1) -> list[dict]:
    """Generate date-ordered overrides for :func:`sales`, priced by location and floor area."""
    rng = random.Random(seed)
    overrides = []
    for index in range(size):
        commune = rng.randrange(12)
        area = float(rng.randrange(20, 200))
        price_m2 = (
            (1_500 + 900 * (commune // 3)) * (80 / area) ** 0.3 * rng.uniform(0.9, 1.1)
        )
        overrides.append(
            {
                "date_mutation": day("2020-01-01")
                + datetime.timedelta(index * 1_500 // size),
                "valeur_fonciere": float(round(price_m2 * area)),
                "code_commune": f"{10 + commune % 3}{commune:03d}",
                "code_departement": f"{10 + commune % 3}",
                "type_local": rng.choice(["Appartement", "Maison"]),
                "surface_reelle_bati": area,
                "latitude": 44 + commune / 2 + rng.gauss(0, 0.05),
                "longitude": commune % 3 + rng.gauss(0, 0.05),
            }
        )
    return overrides


def column(df: DataFrame, name: str, by: str | None = None) -> list:
    """Collect a column's values, ordered by ``by`` (the first column by default)."""
    return [row[name] for row in df.orderBy(by or df.columns[0]).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
