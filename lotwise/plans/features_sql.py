"""DuckDB reference SQL for the feature queries."""

from lotwise.plans.tables_sql import (
    INCOME_PROXY,
    PRICED_SALES,
    TIME_ORDERED_SALES,
    log1p,
    pad_with_null_row,
    sanitise_table,
    zoned,
)

_TRAINING_SALES = (
    f"(SELECT * FROM {TIME_ORDERED_SALES} WHERE place <= total * 85 // 100)"
)
_HOLDOUT_SALES = f"(SELECT * FROM {TIME_ORDERED_SALES} WHERE place > total * 85 // 100)"

_CALENDAR = """year(date_mutation)::INT AS annee, month(date_mutation)::INT AS mois,
    quarter(date_mutation)::INT AS trimestre, (year(date_mutation) - 2020)::INT AS annee_relative"""
_LAND_RATIO = "coalesce(surface_terrain / nullif(surface_reelle_bati, 0), 0) AS ratio_terrain_bati"
_IMPUTED_COORDINATES = """coalesce(latitude, median(latitude) OVER ()) AS latitude,
    coalesce(longitude, median(longitude) OVER ()) AS longitude"""


def _type_classes(train_table: str) -> str:
    return f"""(
        SELECT type_local, (row_number() OVER (ORDER BY type_local) - 1)::INT AS number
        FROM (SELECT DISTINCT type_local FROM {train_table}))"""


def _commune_incomes(train_table: str) -> str:
    return f"""
        SELECT code_commune, median(prix_m2) AS prix_m2_median_commune,
               count(*) AS n_transactions_commune, {INCOME_PROXY} AS revenu_median_commune
        FROM {train_table} WHERE code_commune IS NOT NULL GROUP BY code_commune"""


def _lookup_incomes(table: str, train_table: str) -> str:
    return f"""
        SELECT id_mutation, coalesce(filled, median(filled) OVER ()) AS revenu_median_commune,
               CASE WHEN own IS NOT NULL THEN 'commune' WHEN filled IS NOT NULL THEN 'departement'
                    ELSE 'global' END AS income_source
        FROM (SELECT id_mutation, revenu_median_commune AS own,
                     coalesce(own, median(own) OVER (PARTITION BY code_departement)) AS filled
              FROM {table} LEFT JOIN ({_commune_incomes(train_table)}) USING (code_commune))"""


def _target_encodings(train_table: str) -> str:
    return f"""
        WITH smoothing(feature, s) AS (
            VALUES ('code_departement', 20), ('code_commune', 10), ('geo_cluster', 15)),
        stacked AS (
            FROM (SELECT y, avg(y) OVER () AS g, code_departement, code_commune,
                         geo_cluster::VARCHAR AS geo_cluster
                  FROM {zoned(train_table)})
            UNPIVOT (category FOR feature IN (code_departement, code_commune, geo_cluster)))
        SELECT feature, category, count(*) AS n, (sum(y) + s * g) / (count(*) + s) AS encoded,
               g AS global_mean
        FROM stacked JOIN smoothing USING (feature) GROUP BY feature, category, s, g"""


def encoded(table: str, train_table: str) -> str:
    """Build SQL that adds the zone and the three target encodings fitted on ``train_table``."""
    return f"""(
        WITH encodings AS ({_target_encodings(train_table)})
        SELECT r.*, coalesce(d.encoded, g) AS code_departement_te,
               coalesce(c.encoded, g) AS prix_m2_median_commune_te,
               coalesce(z.encoded, g) AS geo_cluster_te
        FROM (SELECT *, (SELECT avg(y) FROM {train_table}) AS g FROM {zoned(table)}) r
        LEFT JOIN encodings d ON d.feature = 'code_departement' AND d.category = r.code_departement
        LEFT JOIN encodings c ON c.feature = 'code_commune' AND c.category = r.code_commune
        LEFT JOIN encodings z ON z.feature = 'geo_cluster' AND z.category = r.geo_cluster::TEXT)"""


def model_inputs(table: str, train_table: str) -> str:
    """Build SQL that selects the ID, features and target, with lookups fitted on ``train_table``."""
    return f"""
        SELECT id_mutation, surface_reelle_bati, nombre_pieces_principales, surface_terrain,
               coalesce(number, 0) AS type_local_encoded, {_LAND_RATIO},
               ln(1 + surface_reelle_bati) AS log_surface, code_departement_te, geo_cluster_te,
               prix_m2_median_commune_te, {_IMPUTED_COORDINATES}, revenu_median_commune, {_CALENDAR},
               y AS log_prix_m2
        FROM {encoded(table, train_table)}
        LEFT JOIN {_type_classes(train_table)} USING (type_local)
        JOIN ({_lookup_incomes(table, train_table)}) USING (id_mutation)"""


ROW_FEATURES = f"""
    SELECT id_mutation, {_CALENDAR}, prix_m2, {_LAND_RATIO}, {log1p("valeur_fonciere")} AS log_prix,
           {log1p("prix_m2")} AS log_prix_m2, {log1p("surface_reelle_bati")} AS log_surface
    FROM {sanitise_table("home_sales")}"""

ENCODE_PROPERTY_TYPE = f"""
    SELECT DISTINCT request_id, number IS NOT NULL AS known,
           if(known, r.type_local, (SELECT min(type_local) FROM home_sales)) AS type_local,
           coalesce(number, 0) AS type_local_encoded
    FROM estimate_requests r LEFT JOIN {_type_classes("home_sales")} USING (type_local)"""

ASSIGN_GEO_ZONES = (
    f"SELECT id_mutation, geo_cluster, sq_distance FROM {zoned('home_sales')}"
)

COMMUNE_INCOME_TABLE = _commune_incomes(PRICED_SALES)

ATTACH_COMMUNE_INCOME = _lookup_incomes(_HOLDOUT_SALES, _TRAINING_SALES)

FIT_TARGET_ENCODINGS = _target_encodings(PRICED_SALES)

APPLY_TARGET_ENCODINGS = f"""
    SELECT id_mutation, code_departement_te, prix_m2_median_commune_te, geo_cluster_te
    FROM {encoded(_HOLDOUT_SALES, _TRAINING_SALES)}"""

IMPUTE_COORDINATES = f"""
    SELECT id_mutation, {_IMPUTED_COORDINATES}, s.latitude + s.longitude IS NULL AS imputed
    FROM {sanitise_table("home_sales")} s"""

HOLDOUT_FEATURE_MATRIX = model_inputs(_HOLDOUT_SALES, _TRAINING_SALES)

_ALL_INPUTS = f"({model_inputs(PRICED_SALES, PRICED_SALES)})"

FEATURE_CORRELATION_MATRIX = f"""
    WITH cells AS (
        FROM (SELECT id_mutation, COLUMNS(* EXCLUDE (id_mutation))::DOUBLE
              FROM {pad_with_null_row(_ALL_INPUTS)})
        UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (id_mutation)))))
    SELECT a.name AS column_a, b.name AS column_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x)
                THEN nullif(corr(a.x, b.x), 'nan') END AS pearson
    FROM cells a
    JOIN cells b ON a.id_mutation IS NOT DISTINCT FROM b.id_mutation AND a.name < b.name
    GROUP BY a.name, b.name"""

FEATURE_TARGET_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY round(abs(pearson), 10) DESC, column_name)::INT AS rank_no
    FROM (SELECT column_name, count(*) AS n_pairs, corr(x, log_prix_m2) AS pearson
          FROM (SELECT COLUMNS(* EXCLUDE (id_mutation))::DOUBLE FROM {_ALL_INPUTS})
          UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (log_prix_m2))))
          GROUP BY column_name HAVING min(x) < max(x) AND min(log_prix_m2) < max(log_prix_m2))"""
