"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from lotwise.plans.cleaning_sql import MERGED_LOTS, PARSED_LINES, screened
from lotwise.plans.features_sql import COMMUNE_INCOME_TABLE, encoded
from lotwise.plans.modelling_sql import NORMALISE_ESTIMATE_REQUESTS
from lotwise.plans.tables_sql import (
    ERROR_METRICS,
    BIAS,
    PRICED_SALES,
    SCORED_ESTIMATES,
    sanitise_table,
)

STREAM_INGEST_LINES = f"""
    SELECT annee_source, code_departement, count(*) AS n_lots, count(valeur_fonciere) AS n_priced,
           sum(surface_reelle_bati) AS surface_total
    FROM {PARSED_LINES} GROUP BY ALL"""

STREAM_SCREEN_SALES = f"""
    SELECT line_id, id_mutation, date_mutation, code_departement, type_local, valeur_fonciere,
           surface_reelle_bati, prix_m2
    FROM {screened("mutation_lots")} WHERE verdict = 'kept'
    QUALIFY row_number() OVER (PARTITION BY id_mutation ORDER BY line_id) = 1"""

STREAM_MERGE_REVISIONS = f"""
    SELECT id_mutation,
           CASE WHEN release_date IS NULL THEN 'unchanged'
                WHEN id_mutation IN (SELECT id_mutation FROM mutation_lots) THEN 'replaced'
                ELSE 'inserted' END AS status,
           release_date, n_lots, surface_total
    FROM (SELECT id_mutation, release_date, count(*) AS n_lots,
                 sum(surface_reelle_bati) AS surface_total
          FROM {sanitise_table(MERGED_LOTS)} WHERE id_mutation IS NOT NULL GROUP BY ALL)"""

STREAM_MONTHLY_MARKET = f"""
    SELECT date_trunc('month', date_mutation)::DATE AS mois_debut, code_departement, type_local,
           count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen, min(prix_m2) AS prix_m2_min,
           max(prix_m2) AS prix_m2_max
    FROM {PRICED_SALES} GROUP BY ALL"""

STREAM_TARGET_ENCODINGS = f"""
    SELECT feature, category, n, (total + s * g) / (n + s) AS encoded
    FROM (SELECT feature, category, count(*) AS n, sum(y) AS total,
                 if(feature = 'code_departement', 20, 10) AS s,
                 (SELECT avg(y) FROM {PRICED_SALES}) AS g
          FROM {PRICED_SALES} UNPIVOT (category FOR feature IN (code_departement, code_commune))
          GROUP BY feature, category)"""

STREAM_ERROR_MONITOR = f"""
    SELECT date_trunc('month', date_mutation)::DATE AS mois_debut, count(*) AS n, {ERROR_METRICS}, {BIAS}
    FROM {SCORED_ESTIMATES} WHERE date_mutation IS NOT NULL GROUP BY mois_debut"""

_VALID_REQUESTS = f"(SELECT * FROM ({NORMALISE_ESTIMATE_REQUESTS}) WHERE valid)"

STREAM_REQUEST_FEATURES = f"""
    SELECT request_id, geo_cluster, revenu_median_commune, code_departement_te,
           prix_m2_median_commune_te, geo_cluster_te
    FROM {encoded(_VALID_REQUESTS, PRICED_SALES)}
    LEFT JOIN ({COMMUNE_INCOME_TABLE}) USING (code_commune)"""
