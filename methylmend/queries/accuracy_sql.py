"""DuckDB SQL reference queries for the ``accuracy`` jobs."""

from methylmend.queries.shared_sql import (
    INTERPOLATION,
    WITH_STAGES,
    correlation_sql,
    snap_to_zero_sql,
    build_stage_ctes,
)

_ERROR = snap_to_zero_sql(f"{INTERPOLATION} - methylation")

LEAVE_ONE_OUT_ACCURACY = f"""{WITH_STAGES},
errors AS (
    SELECT sample_name, greatest(b_dist, f_dist) AS farther, {_ERROR} AS error
    FROM between_trusted WHERE b_dist IS NOT NULL AND f_dist IS NOT NULL),
bands AS (SELECT unnest([0, 50, 100, 250, 500, 1000, 2000]) AS band_from)
SELECT sample_name, band_from, count(*) AS n_sites, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors ASOF JOIN bands ON farther > band_from GROUP BY ALL"""

HOLDOUT_ACCURACY = f"""{WITH_STAGES},
trials AS (
    SELECT *, start_pos % 100 * 37 % 100 < hidden_percent AS hidden
    FROM trusted, (VALUES (10), (50), (90)) shares(hidden_percent)),
found AS (
    SELECT *, start_pos - max(if(hidden, NULL, start_pos)) OVER b AS b_dist,
           min(if(hidden, NULL, start_pos)) OVER f - start_pos AS f_dist,
           last_value(if(hidden, NULL, methylation) IGNORE NULLS) OVER b AS b_meth,
           last_value(if(hidden, NULL, methylation) IGNORE NULLS) OVER f AS f_meth
    FROM trials
    WINDOW b AS (PARTITION BY sample_name, hidden_percent, chr ORDER BY start_pos),
           f AS (PARTITION BY sample_name, hidden_percent, chr ORDER BY start_pos DESC)),
errors AS (
    SELECT *, if(hidden AND b_dist <= 1000 AND f_dist <= 1000, {_ERROR}, NULL) AS error FROM found)
SELECT sample_name, hidden_percent, count(*) FILTER (hidden) AS n_hidden,
       count(error) AS n_recovered, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""

PARAMETER_SWEEP = " UNION ALL ".join(
    f"""SELECT * FROM (
    WITH {build_stage_ctes(min_cov=min_cov)},
    limits AS (SELECT unnest([100, 500, 1000, 5000]) AS max_distance),
    yields AS (
        SELECT sample_name, max_distance, count(methylation) AS n_trusted,
               count(*) - count(methylation) AS n_imputed
        FROM gaps JOIN limits ON b_dist <= max_distance AND f_dist <= max_distance GROUP BY ALL),
    errors AS (
        SELECT sample_name, max_distance, count(*) AS n_tested, avg(abs({_ERROR})) AS mae
        FROM between_trusted JOIN limits ON b_dist <= max_distance AND f_dist <= max_distance
        GROUP BY ALL)
    SELECT sample_name, {min_cov} AS min_cov, max_distance, coalesce(n_trusted, 0) AS n_trusted,
           coalesce(n_imputed, 0) AS n_imputed, coalesce(n_tested, 0) AS n_tested, mae
    FROM (SELECT * FROM samples, limits)
    LEFT JOIN yields USING (sample_name, max_distance)
    LEFT JOIN errors USING (sample_name, max_distance))""" for min_cov in (1, 5, 10, 20)
)

REPLICATE_ACCURACY = f"""{WITH_STAGES},
registered AS (SELECT * FROM flagged JOIN sample_sheet USING (sample_name))
SELECT a.sample_name, b.sample_name AS replicate_name,
       if(a.imputed, 'imputed', 'trusted') AS origin,
       count(*) AS n_sites, avg(abs(a.methylation - b.methylation)) AS mae,
       {correlation_sql("a.methylation", "b.methylation")} AS correlation
FROM registered a JOIN registered b USING (specimen, chr, start_pos)
WHERE a.sample_name <> b.sample_name AND NOT b.imputed GROUP BY 1, 2, 3"""

CORRELATION_BY_DISTANCE = f"""{WITH_STAGES}
SELECT a.sample_name, (ceil((b.start_pos - a.start_pos) / 100) * 100)::INT AS distance_to,
       count(*) AS n_pairs, avg(abs(a.methylation - b.methylation)) AS mean_difference,
       {correlation_sql("a.methylation", "b.methylation")} AS correlation
FROM (SELECT *, start_pos // 2000 + unnest([0, 1]) AS stretch FROM trusted) a
JOIN (SELECT *, start_pos // 2000 AS stretch FROM trusted) b USING (sample_name, chr, stretch)
WHERE b.start_pos - a.start_pos BETWEEN 1 AND 2000 GROUP BY 1, 2"""
