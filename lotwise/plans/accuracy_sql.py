"""DuckDB reference SQL for the prediction accuracy queries."""

from lotwise.plans.tables_sql import (
    ERROR_METRICS,
    BIAS,
    SCORED_ESTIMATES,
    finite,
    histogram,
)

_ROUNDED_METRICS = """round_even(sqrt(avg(e * e)), 2) AS rmse, round_even(100 * avg(abs(e) / t), 2) AS mape,
    round_even(100 * avg(e / t), 2) AS biais"""

ERROR_METRICS_OVERALL = f"""
    SELECT count(*) AS n, (SELECT count(*) FROM past_estimates) - count(*) AS n_skipped, {ERROR_METRICS},
           median(100 * abs(e) / t) AS median_abs_pct
    FROM {SCORED_ESTIMATES}"""

ERROR_METRICS_BY_SEGMENT = f"""
    SELECT dimension, segment, count(*) AS n, {ERROR_METRICS}, {BIAS}
    FROM {SCORED_ESTIMATES} UNPIVOT (segment FOR dimension IN (type_local, code_departement))
    GROUP BY dimension, segment HAVING count(*) >= 50"""

BEST_WORST_DEPARTMENTS = f"""
    WITH departments AS (
        SELECT code_departement, count(*) AS n, {ERROR_METRICS} FROM {SCORED_ESTIMATES}
        WHERE code_departement IS NOT NULL GROUP BY code_departement HAVING count(*) >= 50)
    SELECT * FROM (
        SELECT 'best' AS side,
               row_number() OVER (ORDER BY rmse, code_departement)::INT AS rank_no, *
        FROM departments
        UNION ALL
        SELECT 'worst', row_number() OVER (ORDER BY rmse DESC, code_departement DESC)::INT, *
        FROM departments)
    WHERE rank_no <= 10"""

DEPARTMENT_ERROR_BIAS = f"""
    SELECT *, row_number() OVER (ORDER BY mape DESC, code_departement)::INT AS mape_rank,
           CASE WHEN n >= 200 THEN
               row_number() OVER (PARTITION BY n >= 200 ORDER BY biais, code_departement)::INT
           END AS bias_rank
    FROM (SELECT code_departement, count(*) AS n, {_ROUNDED_METRICS} FROM {SCORED_ESTIMATES}
          WHERE code_departement IS NOT NULL GROUP BY code_departement HAVING count(*) >= 100)"""

ERRORS_BY_PRICE_BAND = f"""
    WITH bands(band_no, tranche_prix, above, up_to) AS (
        VALUES (1, '<2k', 0, 2000), (2, '2–4k', 2000, 4000), (3, '4–6k', 4000, 6000),
               (4, '6–8k', 6000, 8000), (5, '8–12k', 8000, 12000), (6, '12–20k', 12000, 20000),
               (7, '>20k', 20000, 99999))
    SELECT band_no, tranche_prix, count(t) AS n, {_ROUNDED_METRICS}
    FROM bands LEFT JOIN {SCORED_ESTIMATES} ON t > above AND t <= up_to GROUP BY band_no, tranche_prix"""

WORST_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY abs(e) / t DESC, id_mutation, type_local, code_departement,
                                       surface, t, p)::INT AS rank_no,
           id_mutation, type_local, code_departement, surface AS surface_reelle_bati,
           t AS y_true, p AS y_pred, e AS residual, 100 * e / t AS pct_error
    FROM (SELECT *, {finite("surface_reelle_bati")} AS surface FROM {SCORED_ESTIMATES})
    QUALIFY rank_no <= 20"""

RESIDUAL_HISTOGRAMS = histogram(
    f"""(
    SELECT 'residual' AS series, e AS x, 80 AS bins FROM {SCORED_ESTIMATES}
    UNION ALL
    SELECT 'residual_clamped',
           least(greatest(e, quantile_cont(e, 0.01) OVER ()), quantile_cont(e, 0.99) OVER ()), 100
    FROM {SCORED_ESTIMATES}
    UNION ALL SELECT 'pct_error', least(greatest(100 * e / t, -100), 100), 100 FROM {SCORED_ESTIMATES})""",
    "series",
)

RESIDUAL_SPREAD = f"""
    SELECT count(*) AS n, quantile_cont(p, 0.99) AS pred_p99,
           quantile_cont(e, 0.01) AS residual_p01, quantile_cont(e, 0.99) AS residual_p99,
           (SELECT quantile_cont(v, 0.99) FROM (SELECT unnest([t, p]) AS v FROM {SCORED_ESTIMATES}))
               AS pooled_p99,
           CASE WHEN count(*) >= 3 THEN if(min(e) < max(e), skewness(e), 0) END AS residual_skew
    FROM {SCORED_ESTIMATES}"""

# DuckDB's quantiles of equal values can differ in the last bit, hence the 1e-9 tolerance.
RESIDUAL_SCATTER_GRIDS = f"""
    WITH points AS (SELECT *, (SELECT s FROM ({RESIDUAL_SPREAD}) s) AS limits FROM {SCORED_ESTIMATES}),
    plots(plot, x, y, width, bottom, height) AS (
        SELECT 'estimate_by_truth', t, p, limits.pooled_p99, 0, limits.pooled_p99 FROM points
        UNION ALL
        SELECT 'residual_by_estimate', p, e, limits.pred_p99, limits.residual_p01,
               limits.residual_p99 - limits.residual_p01
        FROM points)
    SELECT *, count(*) AS n
    FROM (SELECT plot,
                 if(width > 0, greatest(least(floor(50 * x / width), 49), 0), 0)::INT AS x_bin,
                 x_bin * width / 50 AS x_start,
                 if(height > 1e-9, greatest(least(floor(50 * (y - bottom) / height), 49), 0),
                    0)::INT AS y_bin,
                 bottom + y_bin * height / 50 AS y_start
          FROM plots)
    GROUP BY ALL"""

FOLD_METRICS_SUMMARY = f"""
    SELECT *, avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std,
           avg(r2) OVER () AS r2_mean, stddev_pop(r2) OVER () AS r2_std,
           avg(mape) OVER () AS mape_mean, stddev_pop(mape) OVER () AS mape_std
    FROM (SELECT fold, count(*) AS n_test, {ERROR_METRICS} FROM {SCORED_ESTIMATES}
          WHERE fold IS NOT NULL GROUP BY fold)"""
