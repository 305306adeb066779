"""DuckDB reference SQL for the queries that audit, correct and clean the raw data."""

from lotwise.plans.market_sql import department_prices_sql
from lotwise.plans.tables_sql import LOTS, finite, parse_iso_date, sanitise_table
from lotwise.schema import RAW_COLUMNS, RAW_NUMERIC_COLUMNS

_LOT_COLUMNS = (
    "annee_source, code_departement, type_local, valeur_fonciere, surface_reelle_bati"
)


def _split_csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))"""


def _parse_number(text: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite(value)} END"


def _extract_field(name: str) -> str:
    value = f"fields[list_position(names, {name})]"
    null_tokens = "'', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'"
    return f"CASE WHEN {value} NOT IN ({null_tokens}) THEN {value} END"


_FILES = f"(SELECT *, {_split_csv_fields('header_text')} AS names FROM source_files WHERE header_text != '')"
_LINES = f"""(
    SELECT *, {_split_csv_fields("line_text")} AS fields FROM source_lines
    WHERE trim(line_text, ' ') != '')"""

PARSED_LINES = f"""(
    SELECT * REPLACE ({", ".join(f"{_parse_number(name)} AS {name}" for name in RAW_NUMERIC_COLUMNS)})
    FROM (SELECT line_id, {", ".join(f"{_extract_field(repr(name))} AS {name}" for name in RAW_COLUMNS)},
                 annee_source
          FROM {_LINES} JOIN {_FILES} USING (file_id)
          WHERE annee_source BETWEEN 2020 AND 2024))"""

SOURCE_FILE_AUDIT = f"""
    WITH wanted AS (SELECT *, unnest({list(RAW_COLUMNS)}) AS column_name FROM {_FILES}),
    cells AS (
        SELECT *, {_extract_field("column_name")} AS v FROM wanted LEFT JOIN {_LINES} USING (file_id))
    SELECT file_id, annee_source, column_name, list_contains(names, column_name) AS in_header,
           count(line_id) AS n_lines, count(line_id) - count(v) AS n_missing,
           count(v) FILTER (
               (column_name = 'date_mutation' AND {parse_iso_date("v")} IS NULL)
               OR (column_name IN {RAW_NUMERIC_COLUMNS} AND {_parse_number("v")} IS NULL)) AS n_invalid
    FROM cells GROUP BY ALL"""

MERGED_LOTS = """(
    SELECT *, NULL::DATE AS release_date
    FROM mutation_lots ANTI JOIN lot_revisions USING (id_mutation)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (published_at), make_timestamp(epoch_us(published_at))::DATE
    FROM lot_revisions WHERE id_mutation IS NOT NULL
    QUALIFY published_at = max(published_at) OVER (PARTITION BY id_mutation))"""

MERGE_REPUBLISHED_SALES = f"""
    SELECT release_date IS NOT NULL AS revised, line_id, id_mutation, release_date, {_LOT_COLUMNS}
    FROM {sanitise_table(MERGED_LOTS)}"""


def screened(lots: str) -> str:
    """Build SQL that casts the lot columns and adds the validation result as ``verdict``."""
    return f"""(
        SELECT *, CASE
            WHEN date_mutation IS NULL OR valeur_fonciere IS NULL THEN 'cast'
            WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'nature'
            WHEN type_local IS NULL OR type_local NOT IN ('Appartement', 'Maison') THEN 'type'
            WHEN surface_reelle_bati IS NULL OR code_departement IS NULL THEN 'missing'
            WHEN surface_reelle_bati NOT BETWEEN 9 AND 800 THEN 'surface'
            WHEN valeur_fonciere NOT BETWEEN 10000 AND 10000000 THEN 'price'
            WHEN nombre_pieces_principales > 15 THEN 'rooms'
            WHEN prix_m2 NOT BETWEEN 500 AND 20000 THEN 'price_m2'
            WHEN surface_terrain / surface_reelle_bati > 100 THEN 'land_ratio'
            WHEN latitude IS NULL OR longitude IS NULL
                 OR (latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 10)
                 OR (latitude BETWEEN -22 AND 16 AND longitude BETWEEN -63 AND 56) THEN 'kept'
            ELSE 'gps' END AS verdict
        FROM (SELECT * REPLACE ({parse_iso_date("date_mutation")} AS date_mutation,
                                coalesce(nombre_pieces_principales, 0) AS nombre_pieces_principales,
                                coalesce(surface_terrain, 0) AS surface_terrain)
              FROM {sanitise_table(lots)}))"""


def _with_trim_bounds(lots: str) -> str:
    return f"""(
        WITH kept AS (SELECT * EXCLUDE (verdict) FROM {screened(lots)} WHERE verdict = 'kept'),
        bounds AS (
            SELECT code_departement, coalesce(100 * stddev_samp(prix_m2) / avg(prix_m2), 0) AS cv,
                   if(cv > 65, quantile_cont(prix_m2, 0.025), quantile_cont(prix_m2, 0.01)) AS low,
                   if(cv > 65, quantile_cont(prix_m2, 0.975), quantile_cont(prix_m2, 0.99)) AS high
            FROM kept GROUP BY code_departement)
        SELECT * FROM kept JOIN bounds USING (code_departement))"""


def clean_sales_sql(lots: str) -> str:
    """Build SQL that validates raw lots, trims outliers and deduplicates by sale ID."""
    return f"""(
        SELECT * EXCLUDE (cv, low, high) FROM {_with_trim_bounds(lots)}
        WHERE prix_m2 BETWEEN low AND high
        QUALIFY row_number() OVER (PARTITION BY id_mutation ORDER BY line_id) = 1)"""


SCREEN_LOTS = f"SELECT line_id, id_mutation, verdict FROM {screened('mutation_lots')}"

CLEAN_TRANSACTIONS = f"SELECT * FROM {clean_sales_sql('mutation_lots')}"

RAW_TO_DEPARTMENT_PRICES = department_prices_sql(clean_sales_sql("mutation_lots"))

DEPARTMENT_TRIM_BOUNDS = f"""
    SELECT code_departement, count(*) AS n, cv, cv > 65 AS heterogeneous, low, high,
           count(*) FILTER (prix_m2 NOT BETWEEN low AND high) AS n_trimmed
    FROM {_with_trim_bounds("mutation_lots")} GROUP BY code_departement, cv, low, high"""

CLEANING_FUNNEL = f"""
    WITH steps AS (
        SELECT unnest(range(1, 13))::INT AS step_no,
               unnest(['cast', 'nature', 'type', 'missing', 'surface', 'price', 'rooms', 'price_m2',
                       'land_ratio', 'gps', 'trim', 'dedupe']) AS step),
    removed AS (
        SELECT verdict AS step, count(*) AS n FROM {screened("mutation_lots")} GROUP BY verdict
        UNION ALL SELECT 'trim', sum(n_trimmed) FROM ({DEPARTMENT_TRIM_BOUNDS})
        UNION ALL
        SELECT 'dedupe', sum(n - n_trimmed) - (SELECT count(*) FROM ({CLEAN_TRANSACTIONS}))
        FROM ({DEPARTMENT_TRIM_BOUNDS})),
    running AS (
        SELECT step_no, step, coalesce(n, 0)::BIGINT AS n_removed,
               ((SELECT count(*) FROM mutation_lots)
                - sum(coalesce(n, 0)) OVER (ORDER BY step_no))::BIGINT AS n_after
        FROM steps LEFT JOIN removed USING (step))
    SELECT step_no, step, n_after + n_removed AS n_before, n_after, n_removed,
           coalesce(100 * n_removed / nullif(n_before, 0), 0) AS pct_removed
    FROM running"""

FIRST_LOT_PER_SALE = f"""
    SELECT line_id, id_mutation, {_LOT_COLUMNS}, count(*) OVER (PARTITION BY id_mutation) AS n_lots
    FROM {LOTS} QUALIFY row_number() OVER (PARTITION BY id_mutation ORDER BY line_id) = 1"""

REFRESH_CLEAN_SALES = f"""
    WITH earlier AS (SELECT * EXCLUDE (line_id) FROM {clean_sales_sql("mutation_lots")}),
    later AS (SELECT * EXCLUDE (line_id, release_date) FROM {clean_sales_sql(MERGED_LOTS)})
    SELECT id_mutation,
           CASE WHEN earlier.id_mutation IS NULL THEN 'inserted'
                WHEN later.id_mutation IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
           earlier.prix_m2 AS old_prix_m2, later.prix_m2 AS new_prix_m2
    FROM earlier FULL JOIN later USING (id_mutation)
    WHERE id_mutation IS NOT NULL AND earlier IS DISTINCT FROM later"""
