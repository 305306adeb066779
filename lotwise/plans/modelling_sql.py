"""DuckDB reference SQL for the modelling queries that do not train a model."""

from lotwise.plans.tables_sql import ERROR_METRICS, TIME_ORDERED_SALES, finite

# One row per (sale, fold) where the sale is in the fold's training or test set.
_SALES_IN_FOLDS = f"""(
    SELECT *, place <= total - (6 - fold) * (total // 6) AS trains
    FROM (SELECT *, unnest(range(1, 6))::INT AS fold FROM {TIME_ORDERED_SALES} WHERE total >= 6)
    WHERE place <= total - (5 - fold) * (total // 6))"""

TEMPORAL_SPLIT_LABELS = f"""
    SELECT id_mutation, place AS row_position,
           if(place <= total * 90 // 100, 'train', 'validation') AS final_split,
           if(place <= total * 85 // 100, 'train', 'test') AS holdout_split
    FROM {TIME_ORDERED_SALES}"""

TIME_SERIES_FOLDS = f"""
    SELECT fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           min(date_mutation) FILTER (trains) AS train_start,
           max(date_mutation) FILTER (trains) AS train_end,
           min(date_mutation) FILTER (NOT trains) AS test_start,
           max(date_mutation) FILTER (NOT trains) AS test_end,
           arg_min(id_mutation, place) FILTER (NOT trains) AS first_test_id,
           arg_max(id_mutation, place) FILTER (NOT trains) AS last_test_id
    FROM {_SALES_IN_FOLDS} GROUP BY fold"""

CROSS_VALIDATE_COMMUNE_BASELINE = f"""
    WITH sales AS (SELECT * FROM {_SALES_IN_FOLDS}),
    means AS (SELECT fold, avg(y) AS g FROM sales WHERE trains GROUP BY fold),
    communes AS (
        SELECT fold, code_commune, sum(y) AS s, count(*) AS n FROM sales WHERE trains GROUP BY ALL)
    SELECT fold, {ERROR_METRICS}
    FROM (SELECT fold, prix_m2 AS t, t - (exp(coalesce((s + 10 * g) / (n + 10), g)) - 1) AS e
          FROM sales JOIN means USING (fold) LEFT JOIN communes USING (fold, code_commune)
          WHERE NOT trains)
    GROUP BY fold"""

NORMALISE_ESTIMATE_REQUESTS = f"""
    WITH trimmed AS (
        SELECT DISTINCT *, nullif(trim(code_departement, ' '), '') AS code,
               if(regexp_full_match(code, '[0-9]'), '0' || code, code) AS department,
               {finite("surface_reelle_bati")} AS surface
        FROM estimate_requests)
    SELECT request_id,
           type_local IS NOT NULL AND nombre_pieces_principales IS NOT NULL
               AND department IS NOT NULL AND coalesce(surface > 0, false) AS valid,
           type_local, surface AS surface_reelle_bati, nombre_pieces_principales,
           department AS code_departement,
           coalesce(nullif(trim(code_commune, ' '), ''), department || '000') AS code_commune,
           coalesce({finite("surface_terrain")}, 0) AS surface_terrain,
           coalesce({finite("latitude")}, 46.5) AS latitude,
           coalesce({finite("longitude")}, 2.5) AS longitude,
           coalesce(date_mutation, make_timestamp(epoch_us(requested_at))::DATE) AS date_mutation
    FROM trimmed"""

REJECTED_ESTIMATE_REQUESTS = f"""
    SELECT request_id,
           CASE WHEN type_local IS NULL THEN 'no type'
                WHEN nombre_pieces_principales IS NULL THEN 'no number of rooms'
                WHEN code_departement IS NULL THEN 'no departement'
                ELSE 'no positive surface' END AS problem
    FROM ({NORMALISE_ESTIMATE_REQUESTS}) WHERE NOT valid"""
