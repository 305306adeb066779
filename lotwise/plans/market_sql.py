"""DuckDB reference SQL for the market queries."""

from lotwise.plans.tables_sql import PRICED_SALES


def department_prices_sql(sales: str) -> str:
    return f"""
        SELECT code_departement, type_local, count(*) AS nb_transactions,
               round(median(prix_m2)) AS prix_m2_median, round(avg(prix_m2)) AS prix_m2_moyen,
               round(stddev_samp(prix_m2)) AS prix_m2_std
        FROM {sales} GROUP BY ALL ORDER BY prix_m2_median DESC"""


PRICE_BY_DEPARTMENT_TYPE = department_prices_sql(PRICED_SALES)

TOP_PRICED_COMMUNES = f"""
    SELECT row_number() OVER (ORDER BY prix_m2_median DESC, code_commune)::INT AS rank_no, *
    FROM (SELECT code_commune, count(*) AS nb_ventes, round(median(prix_m2)) AS prix_m2_median
          FROM {PRICED_SALES} GROUP BY ALL HAVING count(*) >= 50)
    QUALIFY rank_no <= 20"""

MONTHLY_PRICE_BY_TYPE = f"""
    SELECT date_trunc('month', date_mutation)::DATE AS mois_debut, type_local,
           count(*) AS nb_transactions, round(median(prix_m2)) AS prix_m2_median
    FROM {PRICED_SALES} GROUP BY ALL ORDER BY mois_debut, type_local"""

PRICE_BY_SURFACE_BAND = f"""
    WITH bands(start, tranche_surface) AS (
        VALUES (0, '<30 m²'), (30, '30-50 m²'), (50, '50-80 m²'), (80, '80-120 m²'),
               (120, '120+ m²'))
    SELECT tranche_surface, type_local, count(*) AS nb, round(median(prix_m2)) AS prix_m2_median
    FROM {PRICED_SALES} ASOF JOIN bands ON surface_reelle_bati >= start
    GROUP BY ALL ORDER BY type_local, tranche_surface"""

PRICE_SEASONALITY = f"""
    SELECT month(date_mutation)::INT AS mois, count(*) AS nb_transactions,
           round(median(prix_m2)) AS prix_m2_median
    FROM {PRICED_SALES} GROUP BY ALL ORDER BY mois"""

QUARTERLY_PRICE_VOLUME = f"""
    SELECT annee || '-Q' || trimestre AS periode, *
    FROM (SELECT year(date_mutation)::INT AS annee, quarter(date_mutation)::INT AS trimestre,
                 count(*) AS n, median(prix_m2) AS prix_m2_median
          FROM {PRICED_SALES} GROUP BY ALL)"""

MONTHLY_VOLUME_DENSE = """
    WITH counts AS (
        SELECT date_trunc('month', date_mutation)::DATE AS mois_debut, count(*) AS n
        FROM home_sales GROUP BY ALL),
    months AS (
        SELECT unnest(generate_series(min(mois_debut), max(mois_debut), INTERVAL 1 MONTH))::DATE
               AS mois_debut
        FROM counts)
    SELECT mois_debut, coalesce(n, 0) AS nb_transactions
    FROM months LEFT JOIN counts USING (mois_debut)"""

DEPARTMENT_PRICE_PROFILE = f"""
    SELECT code_departement, count(*) AS n, median(prix_m2) AS prix_median,
           avg(prix_m2) AS prix_mean, stddev_samp(prix_m2) AS prix_std,
           quantile_cont(prix_m2, 0.1) AS prix_p10, quantile_cont(prix_m2, 0.9) AS prix_p90,
           round_even(100 * stddev_samp(prix_m2) / avg(prix_m2), 1) AS cv
    FROM {PRICED_SALES} GROUP BY code_departement"""

DEPARTMENT_HETEROGENEITY_RANKING = f"""
    SELECT row_number() OVER (ORDER BY cv DESC NULLS LAST, code_departement)::INT AS rank_no,
           code_departement, n, prix_median, cv, coalesce(cv > 80, false) AS alert
    FROM ({DEPARTMENT_PRICE_PROFILE}) QUALIFY rank_no <= 20"""

DASHBOARD_CHOICES = f"""
    SELECT 'type_local' AS dimension, type_local AS choice, count(*) AS nb_transactions
    FROM {PRICED_SALES} GROUP BY choice
    UNION ALL
    SELECT 'annee', year(date_mutation)::VARCHAR AS choice, count(*)
    FROM {PRICED_SALES} GROUP BY choice"""

DASHBOARD_TOTALS = f"""
    SELECT type_local, annee, count(*) AS nb_transactions, min(date_mutation) AS first_date,
           max(date_mutation) AS last_date, median(prix_m2) AS prix_m2_median,
           median(surface_reelle_bati) AS surface_median
    FROM (SELECT *, year(date_mutation)::INT AS annee FROM {PRICED_SALES})
    GROUP BY CUBE (type_local, annee) HAVING count(*) > 0"""

DASHBOARD_TOP_DEPARTMENTS = f"""
    WITH departments AS (
        SELECT code_departement, count(*) AS n, median(prix_m2) AS prix_m2_median
        FROM {PRICED_SALES} GROUP BY ALL)
    SELECT * FROM (
        SELECT 'price' AS ranking,
               row_number() OVER (ORDER BY prix_m2_median DESC, code_departement)::INT AS rank_no, *
        FROM departments
        UNION ALL
        SELECT 'volume', row_number() OVER (ORDER BY n DESC, code_departement)::INT, *
        FROM departments)
    WHERE rank_no <= 30"""

DASHBOARD_QUARTERLY_TREND = f"""
    SELECT date_trunc('quarter', date_mutation)::DATE AS periode, type_local,
           median(prix_m2) AS prix_m2_median
    FROM {PRICED_SALES} GROUP BY ALL"""

DASHBOARD_PRICE_HISTOGRAM = f"""
    WITH scaled AS (
        SELECT type_local, prix_m2 AS x, min(prix_m2) OVER () AS lo, max(prix_m2) OVER () AS hi
        FROM {PRICED_SALES}),
    counts AS (
        SELECT type_local, if(hi = lo, 0, least(floor(80 * (x - lo) / (hi - lo)), 79)) AS bin,
               count(*) AS n
        FROM scaled GROUP BY ALL),
    grid AS (
        SELECT *, unnest(range(80)) AS bin FROM (SELECT DISTINCT type_local, lo, hi FROM scaled))
    SELECT type_local, bin::INT AS bin, lo + bin * (hi - lo) / 80 AS bin_start, coalesce(n, 0) AS n
    FROM grid LEFT JOIN counts USING (type_local, bin)"""

_SCRIPT = (
    (
        PRICE_BY_DEPARTMENT_TYPE,
        "nb_transactions",
        "-prix_m2_median, code_departement, type_local",
    ),
    (TOP_PRICED_COMMUNES, "nb_ventes", "rank_no"),
    (MONTHLY_PRICE_BY_TYPE, "nb_transactions", "mois_debut, type_local"),
    (PRICE_BY_SURFACE_BAND, "nb", "type_local, tranche_surface"),
    (PRICE_SEASONALITY, "nb_transactions", "mois"),
)
_SCRIPT_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT {statement_no} AS statement_no, row_number() OVER (ORDER BY {order_by})::INT AS row_no,
               {count_column} AS n, * FROM ({statement})"""
    for statement_no, (statement, count_column, order_by) in enumerate(_SCRIPT, start=1)
)
RUN_SQL_SCRIPT = f"""
    SELECT statement_no, row_no, code_departement, code_commune, type_local, mois_debut,
           tranche_surface, mois, n, prix_m2_median, prix_m2_moyen, prix_m2_std
    FROM ({_SCRIPT_ROWS})"""
