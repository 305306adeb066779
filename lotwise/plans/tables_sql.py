"""DuckDB SQL fragments shared by the reference queries.

Thresholds are deliberately hard-coded instead of imported from the library, so that a library bug
cannot go undetected by affecting both sides of a comparison.
"""


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def sanitise_table(table: str) -> str:
    """Select all lots or sales, replacing non-finite values with null and adding ``prix_m2``."""
    return f"""(
        SELECT *, valeur_fonciere / nullif(surface_reelle_bati, 0) AS prix_m2
        FROM (SELECT * REPLACE (
                  {finite("valeur_fonciere")} AS valeur_fonciere,
                  {finite("surface_reelle_bati")} AS surface_reelle_bati,
                  {finite("nombre_pieces_principales")} AS nombre_pieces_principales,
                  {finite("surface_terrain")} AS surface_terrain,
                  {finite("longitude")} AS longitude,
                  {finite("latitude")} AS latitude)
              FROM {table}))"""


def pad_with_null_row(table: str) -> str:
    """Append an all-null row so that ``UNPIVOT INCLUDE NULLS`` always emits every column."""
    return f"(FROM {table} UNION ALL BY NAME SELECT NULL AS id_mutation)"


def parse_iso_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {column} >= '0001' THEN try_cast({column} AS DATE) END"""


def log1p(expr: str) -> str:
    return f"ln(CASE WHEN {expr} > -1 THEN 1 + {expr} END)"


def zoned(table: str) -> str:
    """Add the ``geo_cluster`` and ``sq_distance`` of the nearest predefined centroid."""
    return f"""(
        SELECT * EXCLUDE (nearest), coalesce(nearest.zone, -1) AS geo_cluster,
               nearest.distance AS sq_distance
        FROM (SELECT s.*, (
                  SELECT min({{'distance': (s.latitude - z.latitude) * (s.latitude - z.latitude)
                                  + (s.longitude - z.longitude) * (s.longitude - z.longitude),
                              'zone': z.geo_cluster}})
                  FROM zone_centres z
                  WHERE isfinite(s.latitude + s.longitude + z.latitude + z.longitude)) AS nearest
              FROM {table} s))"""


def histogram(table: str, key: str) -> str:
    """Build a histogram query per ``key``, including empty bins.

    ``table`` must contain the ``key`` column, ``x`` and ``bins``.
    """
    return f"""
        WITH v AS (SELECT * FROM {table} WHERE x IS NOT NULL),
        scales AS (SELECT {key}, bins, min(x) AS lo, max(x) AS hi FROM v GROUP BY ALL),
        counts AS (
            SELECT {key}, count(*) AS n,
                   if(hi = lo, 0, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)) AS bin
            FROM v JOIN scales USING ({key}, bins) GROUP BY ALL),
        grid AS (SELECT *, unnest(range(bins)) AS bin FROM scales)
        SELECT {key}, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_start, coalesce(n, 0) AS n
        FROM grid LEFT JOIN counts USING ({key}, bin)"""


LOTS = sanitise_table("mutation_lots")

PRICED_SALES = f"""(
    SELECT *, {log1p("prix_m2")} AS y FROM {sanitise_table("home_sales")}
    WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0)"""

TIME_ORDERED_SALES = f"""(
    SELECT *, row_number() OVER (ORDER BY date_mutation, id_mutation) AS place,
           count(*) OVER () AS total
    FROM {PRICED_SALES})"""

SCORED_ESTIMATES = """(
    SELECT *, t - p AS e
    FROM (SELECT *, prix_m2_paye AS t, exp(log_prix_m2_estime) - 1 AS p FROM past_estimates
          WHERE isfinite(log_prix_m2_estime) AND isfinite(prix_m2_paye) AND prix_m2_paye > 0))"""

# Aggregate expressions over the actual value t and the residual e.
ERROR_METRICS = """sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN min(t) < max(t) THEN 1 - avg(e * e) / var_pop(t) END AS r2,
    100 * avg(abs(e) / t) AS mape"""
BIAS = "100 * avg(e / t) AS biais"

# Aggregate expression over sales grouped by commune.
INCOME_PROXY = "least(greatest(8 * median(prix_m2) + 5000, 15000), 80000)"
