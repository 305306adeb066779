-- The five market tables, as an analyst's script over the view "features".
--
-- median() would hold a whole group in one task. Prices are counted in bands of half a euro
-- instead, within which they all round alike; the one or two bands at the middle of a group then
-- give its exact median in whole euros.

-- Prices by département and type, dearest first.
WITH bands AS (
    SELECT code_departement, type_local,
        prix_m2 - prix_m2 % 0.5 AS band, count(*) AS size, min(prix_m2) AS low, max(prix_m2) AS high
    FROM features GROUP BY ALL
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY code_departement, type_local) AS n,
        sum(size) OVER (PARTITION BY code_departement, type_local ORDER BY band) AS reached
    FROM bands
), medians AS (
    SELECT code_departement, type_local, n, round((min(high) + max(low)) / 2) AS prix_m2_median
    FROM ranked WHERE n / 2 BETWEEN reached - size AND reached GROUP BY ALL
), moments AS (
    SELECT code_departement, type_local,
        round(avg(prix_m2)) AS prix_m2_moyen, round(stddev_samp(prix_m2)) AS prix_m2_std
    FROM features GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY prix_m2_median DESC, code_departement, type_local) AS row_no, *
FROM medians JOIN moments USING (code_departement, type_local) ORDER BY row_no;

-- The 20 dearest communes with at least 50 sales.
WITH bands AS (
    SELECT code_commune,
        prix_m2 - prix_m2 % 0.5 AS band, count(*) AS size, min(prix_m2) AS low, max(prix_m2) AS high
    FROM features GROUP BY ALL
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY code_commune) AS n,
        sum(size) OVER (PARTITION BY code_commune ORDER BY band) AS reached
    FROM bands
), medians AS (
    SELECT code_commune, n, round((min(high) + max(low)) / 2) AS prix_m2_median
    FROM ranked WHERE n / 2 BETWEEN reached - size AND reached GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY prix_m2_median DESC, code_commune NULLS LAST) AS row_no, *
FROM medians WHERE n >= 50 ORDER BY row_no LIMIT 20;

-- Volume and price by calendar month and type.
WITH bands AS (
    SELECT trunc(date_mutation, 'month') AS mois_debut, type_local,
        prix_m2 - prix_m2 % 0.5 AS band, count(*) AS size, min(prix_m2) AS low, max(prix_m2) AS high
    FROM features GROUP BY ALL
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY mois_debut, type_local) AS n,
        sum(size) OVER (PARTITION BY mois_debut, type_local ORDER BY band) AS reached
    FROM bands
), medians AS (
    SELECT mois_debut, type_local, n, round((min(high) + max(low)) / 2) AS prix_m2_median
    FROM ranked WHERE n / 2 BETWEEN reached - size AND reached GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY mois_debut, type_local) AS row_no, *
FROM medians ORDER BY row_no;

-- Volume and price by size band and type.
WITH bands AS (
    SELECT type_local,
        CASE WHEN surface_reelle_bati < 30 THEN '<30 m²'
            WHEN surface_reelle_bati < 50 THEN '30-50 m²'
            WHEN surface_reelle_bati < 80 THEN '50-80 m²'
            WHEN surface_reelle_bati < 120 THEN '80-120 m²'
            ELSE '120+ m²' END AS tranche_surface,
        prix_m2 - prix_m2 % 0.5 AS band, count(*) AS size, min(prix_m2) AS low, max(prix_m2) AS high
    FROM features GROUP BY ALL
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY tranche_surface, type_local) AS n,
        sum(size) OVER (PARTITION BY tranche_surface, type_local ORDER BY band) AS reached
    FROM bands
), medians AS (
    SELECT tranche_surface, type_local, n, round((min(high) + max(low)) / 2) AS prix_m2_median
    FROM ranked WHERE n / 2 BETWEEN reached - size AND reached GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY type_local, tranche_surface) AS row_no, *
FROM medians ORDER BY row_no;

-- Volume and price by month of the year.
WITH bands AS (
    SELECT mois,
        prix_m2 - prix_m2 % 0.5 AS band, count(*) AS size, min(prix_m2) AS low, max(prix_m2) AS high
    FROM features GROUP BY ALL
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY mois) AS n,
        sum(size) OVER (PARTITION BY mois ORDER BY band) AS reached
    FROM bands
), medians AS (
    SELECT mois, n, round((min(high) + max(low)) / 2) AS prix_m2_median
    FROM ranked WHERE n / 2 BETWEEN reached - size AND reached GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY mois) AS row_no, *
FROM medians ORDER BY row_no;
