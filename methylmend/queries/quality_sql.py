"""DuckDB SQL equivalents of the exact (non-approximate) ``quality`` queries."""

from methylmend.queries.shared_sql import (
    INTERPOLATION,
    VALID_CALL_PREDICATE,
    WITH_STAGES,
)

SAMPLE_QUALITY_REPORT = f"""{WITH_STAGES}
SELECT sample_name, count(start_pos) AS n_sites, count(*) FILTER (strand = '+/-') AS n_paired,
       avg(total_coverage) AS mean_coverage,
       list_sort(list(total_coverage))[count(start_pos) // 2 + 1] AS median_coverage,
       avg(methylation) AS mean_methylation,
       avg(abs(plus_percent - minus_percent)) FILTER (plus_coverage >= 5 AND minus_coverage >= 5)
           AS strand_difference
FROM samples LEFT JOIN (SELECT * FROM merged NATURAL JOIN paired) USING (sample_name)
GROUP BY sample_name"""

CALL_ATTRITION = f"""{WITH_STAGES},
placed_calls AS (
    SELECT sample_name, chr, strand, start_pos - (strand = '-')::INT AS start_pos,
           row_number() OVER (PARTITION BY sample_name, chr, valid.start_pos, strand) AS copy_no
    FROM valid),
outcomes AS (
    SELECT sample_name, 'invalid' AS outcome FROM strand_calls WHERE NOT {VALID_CALL_PREDICATE}
    UNION ALL
    SELECT sample_name,
           CASE WHEN copy_no > 1 THEN 'repeated'
                WHEN placed_calls.strand = '.' THEN 'no_strand'
                WHEN merged.strand IS NULL THEN 'no_reads'
                WHEN chr IN ('X', 'Y') THEN 'sex_chromosome'
                WHEN listed THEN 'blacklisted'
                ELSE coalesce(status, 'not_in_catalogue') END
    FROM placed_calls
    LEFT JOIN merged USING (sample_name, chr, start_pos)
    LEFT JOIN aligned USING (sample_name, chr, start_pos)
    LEFT JOIN (SELECT DISTINCT chr, start_pos, true AS listed FROM blacklist_sites)
        USING (chr, start_pos))
SELECT sample_name, outcome, count(*) AS n_rows FROM outcomes GROUP BY ALL"""

CATALOGUE_AUDIT = f"""{WITH_STAGES}
SELECT chr, count(copies) AS n_sites, count(*) FILTER (copies > 1) AS n_repeated_sites,
       count(listed) AS n_blacklisted,
       count(listed) FILTER (copies IS NULL) AS n_blacklisted_unknown,
       count(seen) AS n_called, count(seen) FILTER (copies IS NULL) AS n_called_unknown
FROM (SELECT chr, start_pos, count(*) AS copies FROM cpg_sites GROUP BY ALL)
FULL JOIN (SELECT DISTINCT chr, start_pos, 1 AS listed FROM blacklist_sites) USING (chr, start_pos)
FULL JOIN (SELECT DISTINCT chr, start_pos, 1 AS seen FROM merged) USING (chr, start_pos)
WHERE chr IS NOT NULL AND start_pos >= 0 GROUP BY chr"""

PROPOSE_BLACKLIST = f"""{WITH_STAGES}
SELECT chr, start_pos, count(*) AS n_samples,
       count(*) FILTER (total_coverage >= ceiling_coverage) AS n_high,
       max(total_coverage) AS max_coverage, count(listed) > 0 AS already_listed
FROM merged JOIN ceilings USING (sample_name)
LEFT JOIN (SELECT DISTINCT chr, start_pos, 1 AS listed FROM blacklist_sites) USING (chr, start_pos)
GROUP BY chr, start_pos HAVING n_high >= 3 AND n_high > n_samples / 2"""

UNCATALOGUED_SITES = f"""{WITH_STAGES}
SELECT chr, start_pos, start_pos + 2 AS end_pos, count(*) AS n_samples,
       sum(total_coverage)::BIGINT AS total_coverage, avg(methylation) AS mean_methylation
FROM merged ANTI JOIN cpg_sites USING (chr, start_pos)
WHERE methylation IS NOT NULL AND merged.total_coverage >= 10
GROUP BY chr, start_pos HAVING n_samples >= 2"""

IMPUTATION_YIELD = f"""{WITH_STAGES},
classed AS (
    SELECT *, CASE WHEN methylation IS NOT NULL THEN 'trusted'
                   WHEN b_dist IS NULL OR f_dist IS NULL THEN 'no_neighbour'
                   WHEN greatest(b_dist, f_dist) <= 1000 THEN 'imputed' ELSE 'too_far' END AS fate
    FROM gaps)
SELECT sample_name, chr, count(*) AS n_eligible,
       count(*) FILTER (fate = 'trusted') AS n_trusted,
       count(*) FILTER (fate = 'imputed') AS n_imputed,
       count(*) FILTER (fate = 'too_far') AS n_too_far,
       count(*) FILTER (fate = 'no_neighbour') AS n_no_neighbour,
       (n_trusted + n_imputed) / n_eligible AS filled_share, avg(methylation) AS mean_trusted,
       avg({INTERPOLATION}) FILTER (fate = 'imputed') AS mean_imputed
FROM classed GROUP BY sample_name, chr"""

GAP_RUNS = f"""{WITH_STAGES},
numbered AS (
    SELECT *, count(methylation) OVER (PARTITION BY sample_name, chr ORDER BY start_pos) AS run_no
    FROM gaps)
SELECT sample_name, chr, min(start_pos) AS first_pos, max(start_pos) AS last_pos,
       count(*) AS n_sites, min(b_start) AS b_start, min(f_start) AS f_start,
       count(*) FILTER (b_dist <= 1000 AND f_dist <= 1000) AS n_imputable
FROM numbered WHERE methylation IS NULL GROUP BY sample_name, chr, run_no"""
