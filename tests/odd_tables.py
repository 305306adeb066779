"""Synthetic test datasets with deliberately dirty, constant or empty tables."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwise.runtime.literals import create_literal_df
from lotwise.schema import LINE_SCHEMA
from tests import builders
from tests.builders import INF, NAN, day, parse_utc_timestamp

_EDGE_CASE_NUMBERS = [NAN, INF, -INF, 0.0, -3.0]
_EDGE_CASE_STRINGS = ["", " ", "é", "e\u0301", "2a", "\U0001f3e0", "\uffee"]
_DIRTY_LOCATION_VALUES = {
    "code_commune": [None, *_EDGE_CASE_STRINGS],
    "latitude": [None, *_EDGE_CASE_NUMBERS],
    "longitude": [None, *_EDGE_CASE_NUMBERS],
}
_DIRTY_SALE_VALUES = _DIRTY_LOCATION_VALUES | {
    "code_departement": _EDGE_CASE_STRINGS,
    "type_local": _EDGE_CASE_STRINGS,
    "valeur_fonciere": _EDGE_CASE_NUMBERS,
    "surface_reelle_bati": _EDGE_CASE_NUMBERS,
    "nombre_pieces_principales": _EDGE_CASE_NUMBERS,
    "surface_terrain": _EDGE_CASE_NUMBERS,
}
_DIRTY_LOT_VALUES = {
    name: [None, *values] for name, values in _DIRTY_SALE_VALUES.items()
} | {
    "id_mutation": [None, ""],
    "date_mutation": [None, "", "2021-02-30", "2021-06", "0000-01-01"],
    "nature_mutation": [None, "Echange"],
}
_DIRTY_REQUEST_VALUES = _DIRTY_LOCATION_VALUES | {
    "code_departement": [None, " 1", "1", *_EDGE_CASE_STRINGS],
    "type_local": [None, *_EDGE_CASE_STRINGS],
    "surface_reelle_bati": [None, *_EDGE_CASE_NUMBERS],
    "nombre_pieces_principales": [None, 0],
}
_DIRTY_ESTIMATE_LOG_VALUES = {
    "date_mutation": [None, day("2024-12-31")],
    "fold": [None, 2, 3],
    "type_local": [None, ""],
    "code_departement": [None, ""],
    "surface_reelle_bati": [None, NAN],
    "prix_m2_paye": [None, 2_000.0, 99_999.0, 200_000.0, *_EDGE_CASE_NUMBERS],
    "log_prix_m2_estime": [None, NAN, INF],
}


def _inject_dirty_values(
    rows: list[dict], dirty_values: dict[str, list], rng: random.Random
) -> list[dict]:
    return [
        row
        | {
            name: rng.choice(values)
            for name, values in dirty_values.items()
            if rng.random() < 0.06
        }
        for row in rows
    ]


def _generate_skewed_lots(size: int, rng: random.Random) -> list[dict]:
    """Generate dirty lots, about a third of which share one hot sale ID."""
    rows = [
        sale
        | {
            "id_mutation": rng.choice(["hot", *[f"sale-{rng.randrange(300)}"] * 2]),
            "date_mutation": str(sale["date_mutation"]),
            "annee_source": sale["date_mutation"].year,
        }
        for sale in builders.market(size, seed=size)
    ]
    return _inject_dirty_values(rows, _DIRTY_LOT_VALUES, rng)


def build_dirty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    rng = random.Random(5)
    revisions = [
        lot
        | {
            "line_id": line_id,
            "published_at": parse_utc_timestamp(
                f"2025-0{rng.randrange(1, 4)}-01T23:00"
            ),
        }
        for line_id, lot in enumerate(_generate_skewed_lots(120, rng))
    ]
    requests = _inject_dirty_values(
        [{"request_id": request_id} for request_id in range(200)],
        _DIRTY_REQUEST_VALUES,
        rng,
    )
    estimates = [
        {
            "prix_m2_paye": rng.uniform(500, 9_000),
            "log_prix_m2_estime": rng.uniform(6, 9),
        }
        for _ in range(400)
    ]
    lines = [None, "", "  ", "a,1,11,50", 'b,"1,5","2A",NA', "c", ",,,,,,", "a,1,11,50"]
    return _build_static_tables(spark) | {
        "mutation_lots": builders.lots(spark, *_generate_skewed_lots(500, rng)),
        "lot_revisions": builders.revisions(spark, *revisions, *revisions[:30]),
        "home_sales": builders.sales(
            spark, *_inject_dirty_values(builders.market(400), _DIRTY_SALE_VALUES, rng)
        ),
        "estimate_requests": builders.requests(spark, *requests, *requests[:20]),
        "past_estimates": builders.build_estimate_log(
            spark, *_inject_dirty_values(estimates, _DIRTY_ESTIMATE_LOG_VALUES, rng)
        ),
        "source_lines": create_literal_df(
            spark, [(n, n % 5, lines[n % len(lines)]) for n in range(40)], LINE_SCHEMA
        ),
    }


def constant_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return tables of eight rows that differ only in their IDs, plus the static tables."""
    rows = [{}] * 8
    return _build_static_tables(spark) | {
        "mutation_lots": builders.lots(spark, *rows),
        "lot_revisions": builders.revisions(spark, *rows),
        "home_sales": builders.sales(spark, *rows),
        "estimate_requests": builders.requests(spark, *rows),
        "past_estimates": builders.build_estimate_log(spark, *rows),
        "source_lines": create_literal_df(
            spark, [(n, 1, "a") for n in range(8)], LINE_SCHEMA
        ),
    }


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    empty_dfs = {name: df.limit(0) for name, df in constant_tables(spark).items()}
    return empty_dfs | _build_static_tables(spark)


def write_data_dir(tables: dict[str, DataFrame], data_dir: Path) -> str:
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def _build_static_tables(spark: SparkSession) -> dict[str, DataFrame]:
    header = "id_mutation,valeur_fonciere,code_departement,surface_reelle_bati"
    headers = [
        (0, 2019, header),
        (1, 2024, header),
        (2, 2024, "code_departement"),
        (3, 2021, ""),
    ]
    return {
        "source_files": create_literal_df(
            spark,
            [(*file, "sales.csv.gz") for file in [*headers, (9, 2022, header)]],
            "file_id bigint, annee_source bigint, header_text string, file_name string",
        ),
        "zone_centres": create_literal_df(
            spark,
            [(4, 45.0, 1.0), (2, 45.0, 1.0), (0, NAN, 0.0), (9, 48.0, 2.0)],
            "geo_cluster bigint, latitude double, longitude double",
        ),
    }
