"""DuckDB reference SQL for the profiling queries."""

from lotwise.plans.tables_sql import (
    INCOME_PROXY,
    LOTS,
    PRICED_SALES,
    SCORED_ESTIMATES,
    histogram,
    log1p,
    pad_with_null_row,
    parse_iso_date,
    sanitise_table,
)

_NUMERIC_COLUMNS = """valeur_fonciere, surface_reelle_bati, nombre_pieces_principales, surface_terrain,
    longitude, latitude, prix_m2"""
_TEXT_COLUMNS = """id_mutation, date_mutation, nature_mutation, adresse_nom_voie, code_postal,
    code_commune, nom_commune, code_departement, type_local"""

MISSING_VALUE_MAP = """
    SELECT column_name, n_missing::BIGINT AS n_missing,
           100 * n_missing / (SELECT count(*) FROM mutation_lots) AS pct_missing
    FROM (SELECT count_if(COLUMNS(*) IS NULL
                          OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'))
          FROM mutation_lots)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    WHERE n_missing > 0"""

DESCRIBE_NUMERIC_COLUMNS = f"""
    SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05,
           quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
           quantile_cont(x, 0.99) AS p99, quantile_cont(x, 0.999) AS p999, max(x) AS max_value
    FROM {pad_with_null_row(LOTS)} UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_NUMERIC_COLUMNS}))
    GROUP BY column_name"""

DESCRIBE_TEXT_COLUMNS = f"""
    SELECT column_name, sum(n)::BIGINT AS n, count(x) AS n_unique,
           first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
    FROM (SELECT column_name, x, count(x) AS n
          FROM {pad_with_null_row(LOTS)} UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_TEXT_COLUMNS}))
          GROUP BY ALL)
    GROUP BY column_name"""

VALUE_SHARES = f"""
    WITH stacked AS (
        SELECT 'type_local' AS dimension, type_local AS value_text, NULL::DOUBLE AS value_number
        FROM {LOTS}
        UNION ALL SELECT 'annee', NULL, year({parse_iso_date("date_mutation")}) FROM {LOTS}
        UNION ALL SELECT 'rooms', NULL, nombre_pieces_principales FROM {LOTS})
    SELECT *, 100 * n / sum(n) OVER (PARTITION BY dimension) AS pct
    FROM (SELECT *, count(*) AS n FROM stacked
          WHERE value_text IS NOT NULL OR value_number IS NOT NULL GROUP BY ALL)
    QUALIFY dimension != 'rooms'
            OR row_number() OVER (PARTITION BY dimension ORDER BY value_number) <= 15"""

OUTLIER_THRESHOLD_SHARES = f"""
    SELECT *, 100 * n_outside / nullif(n, 0) AS pct_outside
    FROM (SELECT low, high, (SELECT count(prix_m2) FROM {LOTS}) AS n,
                 (SELECT count(*) FROM {LOTS} WHERE prix_m2 < low OR prix_m2 > high) AS n_outside
          FROM (VALUES (200, 25000), (500, 20000), (500, 15000)) ranges(low, high))"""

EXTREME_PRICE_LOTS = f"""
    WITH priced AS (
        SELECT line_id, valeur_fonciere, surface_reelle_bati, prix_m2, type_local, code_departement,
               nom_commune, date_mutation
        FROM {LOTS} WHERE prix_m2 IS NOT NULL)
    SELECT * FROM (
        SELECT 'highest' AS side,
               row_number() OVER (ORDER BY prix_m2 DESC, line_id)::INT AS rank_no, *
        FROM priced
        UNION ALL
        SELECT 'lowest', row_number() OVER (ORDER BY prix_m2, line_id)::INT, *
        FROM priced WHERE prix_m2 > 0)
    WHERE rank_no <= 10"""

GPS_COVERAGE = f"""
    SELECT *, 100 * n_outside / nullif(n_located, 0) AS outside_pct
    FROM (SELECT count(*) AS n_rows, 100 * count(latitude) / nullif(count(*), 0) AS latitude_pct,
                 100 * count(longitude) / nullif(count(*), 0) AS longitude_pct,
                 count(latitude + longitude) AS n_located,
                 count(latitude + longitude) FILTER (
                     latitude NOT BETWEEN 41 AND 51 OR longitude NOT BETWEEN -5 AND 10) AS n_outside
          FROM {LOTS})"""

VALUE_HISTOGRAMS = histogram(
    f"""(
    WITH plain AS (
        FROM (SELECT valeur_fonciere AS price, surface_reelle_bati AS surface, prix_m2 AS price_m2
              FROM {LOTS})
        UNPIVOT (v FOR series IN (price, surface, price_m2)))
    SELECT series, greatest(least(v, quantile_cont(v, 0.99) OVER (PARTITION BY series)), 0) AS x,
           if(series = 'surface', 80, 100) AS bins
    FROM plain
    UNION ALL SELECT 'log_' || series, {log1p("v")}, 100 FROM plain WHERE series != 'surface')""",
    "series",
)

SURFACE_HISTOGRAM_BY_TYPE = histogram(
    f"""(
    SELECT type_local, least(greatest(surface_reelle_bati, 0), 300) AS x, 60 AS bins
    FROM {LOTS} WHERE type_local IS NOT NULL AND surface_reelle_bati IS NOT NULL)""",
    "type_local",
)

PRICE_BOX_BY_TYPE = f"""
    WITH prices AS (
        SELECT type_local, valeur_fonciere AS v,
               quantile_cont(valeur_fonciere, 0.95) OVER (PARTITION BY type_local) AS cap
        FROM {LOTS} WHERE type_local IS NOT NULL AND valeur_fonciere IS NOT NULL),
    capped AS (SELECT type_local, cap, greatest(least(v, cap), 0) AS x FROM prices),
    boxes AS (
        SELECT type_local, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
               quantile_cont(x, 0.75) AS q3
        FROM capped GROUP BY ALL)
    SELECT type_local, count(*) AS n, cap, q1, q2, q3,
           least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
           greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
           count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM capped JOIN boxes USING (type_local) GROUP BY type_local, cap, q1, q2, q3"""

TARGET_MOMENTS = f"""
    SELECT series, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           CASE WHEN count(x) >= 3 THEN if(min(x) < max(x), skewness(x), 0) END AS skew,
           CASE WHEN count(x) >= 4 THEN if(min(x) < max(x), kurtosis(x), 0) END AS kurt
    FROM (SELECT prix_m2, y AS log_prix_m2 FROM {pad_with_null_row(PRICED_SALES)})
    UNPIVOT INCLUDE NULLS (x FOR series IN (prix_m2, log_prix_m2))
    GROUP BY series"""

TARGET_DENSITY_VS_NORMAL = f"""
    WITH logs AS (SELECT 'log' AS series, y AS x, 100 AS bins FROM {PRICED_SALES}),
    fit AS (
        SELECT series, count(*) AS total, avg(x) AS mean, stddev_samp(x) AS std,
               (max(x) - min(x)) / 100 AS w
        FROM logs GROUP BY ALL HAVING min(x) < max(x))
    SELECT bin, bin_start + w / 2 AS bin_centre, n, n / (w * total) AS density,
           exp(-pow((bin_centre - mean) / std, 2) / 2) / (std * sqrt(2 * pi())) AS normal_density
    FROM ({histogram("logs", "series")}) JOIN fit USING (series)"""

TARGET_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY abs(pearson) DESC, column_name)::INT AS rank_no
    FROM (SELECT column_name, count(*) AS n_pairs, corr(x, y) AS pearson
          FROM (SELECT * REPLACE (annee_source::DOUBLE AS annee_source), {log1p("prix_m2")} AS y
                FROM {LOTS})
          UNPIVOT (x FOR column_name IN ({_NUMERIC_COLUMNS}, annee_source))
          WHERE y IS NOT NULL GROUP BY column_name HAVING min(x) < max(x) AND min(y) < max(y))"""

QUALITY_CHECKLIST = f"""
    WITH lots AS (SELECT *, {log1p("prix_m2")} AS y FROM {LOTS}),
    incomes AS (SELECT code_commune, {INCOME_PROXY} AS income FROM lots GROUP BY ALL),
    checks AS (
        SELECT 'volume' AS check_name, count(*)::DOUBLE AS m, m >= 200000 AS passed FROM lots
        UNION ALL
        SELECT 'price_outliers', 100 * avg((prix_m2 NOT BETWEEN 500 AND 20000)::INT) AS m, m < 5
        FROM lots
        UNION ALL
        SELECT 'surface_missing', 100 * avg((surface_reelle_bati IS NULL)::INT) AS m, m < 5
        FROM lots
        UNION ALL
        SELECT 'gps_coverage', 100 * avg((latitude IS NOT NULL)::INT) AS m, m > 70 FROM lots
        UNION ALL
        SELECT 'target_skew',
               CASE WHEN count(y) >= 3 THEN if(min(y) < max(y), skewness(y), 0) END AS m, abs(m) < 1
        FROM lots
        UNION ALL
        SELECT 'income_correlation', nullif(corr(y, income), 'nan') AS m, abs(m) > 0.3
        FROM lots JOIN incomes USING (code_commune)
        UNION ALL
        SELECT 'model_r2', 1 - avg(e * e) / nullif(var_pop(t), 0) AS m, m > 0.8 FROM {SCORED_ESTIMATES})
    SELECT check_name, m AS measured, coalesce(passed, false) AS passed FROM checks"""


def _stage_summary(stage: str, table: str, date_expr: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, count(*) AS n_rows, min({date_expr}) AS first_date,
               max({date_expr}) AS last_date,
               count(*) FILTER (type_local = 'Appartement') AS n_appartement,
               count(*) FILTER (type_local = 'Maison') AS n_maison,
               count(DISTINCT code_departement) AS n_departements,
               quantile_cont(prix_m2, 0.01) AS prix_m2_p01, median(prix_m2) AS prix_m2_median,
               quantile_cont(prix_m2, 0.99) AS prix_m2_p99,
               100 * count(latitude) / nullif(count(*), 0) AS gps_pct
        FROM {table}"""


DIAGNOSTIC_SUMMARY = f"""
    {_stage_summary("clean", sanitise_table("home_sales"), "date_mutation")}
    UNION ALL
    {_stage_summary("raw", LOTS, parse_iso_date("date_mutation"))}"""
