"""DuckDB SQL reference queries for the ``comparison`` jobs that can be expressed in SQL."""

from methylmend.queries.interpolation_sql import WITH_PREPARED
from methylmend.queries.shared_sql import WITH_STAGES, correlation_sql, snap_to_zero_sql

METHYLATION_MATRIX = f"""{WITH_STAGES}
SELECT chr, start_pos, list(methylation ORDER BY sample_name) AS methylations,
       count(*) FILTER (NOT imputed) AS n_trusted, count(*) FILTER (imputed) AS n_imputed
FROM (SELECT * FROM samples, (SELECT DISTINCT chr, start_pos FROM flagged))
LEFT JOIN flagged USING (sample_name, chr, start_pos) GROUP BY chr, start_pos"""

MOST_VARIABLE_SITES = f"""{WITH_STAGES},
spreads AS (
    SELECT chr, start_pos, count(*) AS n_samples, avg(methylation) AS mean_methylation,
           {snap_to_zero_sql("var_samp(methylation)")} AS methylation_variance
    FROM result GROUP BY chr, start_pos
    HAVING n_samples >= 2 AND n_samples >= (SELECT count(DISTINCT sample_name) / 2 FROM result))
SELECT chr, start_pos,
       row_number() OVER (ORDER BY round(methylation_variance, 6) DESC, chr, start_pos)::INT
           AS site_rank,
       n_samples, mean_methylation, methylation_variance
FROM spreads QUALIFY site_rank <= 1000"""

DIFFERENTIAL_SITES = f"""{WITH_STAGES},
per_group AS (
    SELECT chr, start_pos, study_group, count(*) AS n, count(*) FILTER (imputed) AS n_imputed,
           avg(methylation) AS mean, var_samp(methylation) / count(*) AS spread
    FROM flagged JOIN sample_sheet USING (sample_name) GROUP BY ALL HAVING n >= 2)
SELECT chr, start_pos, a.n AS n_case, b.n AS n_control, a.n_imputed + b.n_imputed AS n_imputed,
       a.mean AS mean_case, b.mean AS mean_control,
       CASE WHEN a.spread + b.spread >= 1e-9
            THEN {snap_to_zero_sql("a.mean - b.mean")} / sqrt(a.spread + b.spread) END AS t_statistic
FROM per_group a JOIN per_group b USING (chr, start_pos)
WHERE a.study_group = 'case' AND b.study_group = 'control'"""

COHORT_OUTLIERS = f"""{WITH_PREPARED},
ranges AS (
    SELECT chr, start_pos, count(*) AS n_trusted,
           list_sort(list(methylation))[(n_trusted + 1) // 4 + 1] AS lower_quartile,
           list_sort(list(methylation))[(3 * n_trusted - 1) // 4 + 1] AS upper_quartile
    FROM flagged WHERE NOT imputed GROUP BY chr, start_pos HAVING n_trusted >= 20)
SELECT sample_name, chr, start_pos, methylation, imputed,
       if(methylation < lower_quartile, 'low', 'high') AS direction,
       n_trusted, lower_quartile, upper_quartile
FROM flagged JOIN ranges USING (chr, start_pos)
WHERE greatest(lower_quartile - methylation, methylation - upper_quartile)
      > greatest(3 * (upper_quartile - lower_quartile), 10) + 1e-9"""

REGION_METHYLATION = f"""{WITH_STAGES}
SELECT region_id, sample_name, count(*) AS n_sites, count(*) FILTER (imputed) AS n_imputed,
       avg(methylation) AS mean_methylation, avg(methylation) FILTER (NOT imputed) AS mean_trusted
FROM flagged site JOIN genome_regions r
  ON r.chr = site.chr AND r.start_pos <= site.start_pos AND site.start_pos < r.end_pos
GROUP BY ALL"""

_CORRELATIONS = f"""{WITH_STAGES},
correlations AS (
    SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, count(*) AS n_sites,
           avg(abs(a.methylation - b.methylation)) AS mean_difference,
           {correlation_sql("a.methylation", "b.methylation")} AS correlation
    FROM trusted a JOIN trusted b USING (chr, start_pos)
    WHERE a.sample_name <> b.sample_name GROUP BY 1, 2)"""

SAMPLE_CORRELATION = (
    f"{_CORRELATIONS} SELECT * FROM correlations WHERE sample_a < sample_b"
)

IMPUTE_FROM_SIMILAR_SAMPLES = f"""{_CORRELATIONS},
donors AS (
    SELECT sample_a, sample_b FROM correlations WHERE round(correlation, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY sample_a ORDER BY round(correlation, 9) DESC, sample_b) <= 3),
offered AS (
    SELECT sample_a AS sample_name, chr, start_pos, avg(methylation) AS methylation,
           count(*) AS n_donors
    FROM donors JOIN trusted ON trusted.sample_name = sample_b GROUP BY 1, 2, 3)
SELECT * FROM offered ANTI JOIN result USING (sample_name, chr, start_pos)"""
