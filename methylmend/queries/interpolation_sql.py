"""DuckDB SQL reference queries for the ``interpolation`` jobs."""

from methylmend.queries.shared_sql import (
    INTERPOLATION,
    WITH_STAGES,
    nearest_values_sql,
    build_stage_ctes,
)

IMPUTE_FAST = f"{WITH_STAGES} SELECT * FROM result"

IMPUTE_FAST_UNLIMITED = (
    f"WITH {build_stage_ctes(max_distance=None, blacklist=False)} SELECT * FROM result"
)

IMPUTE_FAST_UNCOLLAPSED = (
    f"WITH {build_stage_ctes(collapse=False)} SELECT * FROM result"
)

IMPUTE_FAST_SINGLE_STRAND = (
    f"WITH {build_stage_ctes(keep_single_strand=True)} SELECT * FROM result"
)

_OUTSIDE_PROBLEM_REGIONS = """NOT EXISTS (
    SELECT 1 FROM genome_regions r
    WHERE r.region_kind = 'problem' AND r.chr = site.chr
      AND r.start_pos <= site.start_pos AND site.start_pos < r.end_pos)"""

IMPUTE_REGION_BLACKLIST = f"WITH {build_stage_ctes(site_filter=_OUTSIDE_PROBLEM_REGIONS)} SELECT * FROM result"

IMPUTE_POOLED_REPLICATES = f"""
WITH pooled AS (
    {WITH_STAGES}
    SELECT specimen AS sample_name, chr, start_pos, end_pos, strand,
           sum(cleaned.coverage)::BIGINT AS coverage,
           least(100, sum(cleaned.coverage * percent_methylated) / sum(cleaned.coverage))
               AS percent_methylated
    FROM cleaned JOIN sample_sheet USING (sample_name)
    WHERE specimen IS NOT NULL AND cleaned.coverage > 0 AND cleaned.percent_methylated IS NOT NULL
    GROUP BY specimen, chr, start_pos, end_pos, strand)
SELECT sample_name AS specimen, * EXCLUDE (sample_name)
FROM (WITH {build_stage_ctes("pooled", respell=False)} SELECT * FROM result)"""

WRITE_SAMPLES = f"""{WITH_STAGES}
SELECT 'imputed_' || sample_name || '.bed' AS file_name,
       min(nullif(sample_label, 'imputed')) AS recovered_name,
       count(start_pos) AS n_rows,
       count(*) FILTER (sample_label = 'imputed') AS n_imputed,
       count(start_pos) - count(total_coverage) AS n_unmeasured,
       avg(methylation) AS mean_methylation
FROM samples LEFT JOIN result USING (sample_name) GROUP BY sample_name"""

_IN_REGIONS_OF_KIND = f"""{IMPUTE_FAST} SEMI JOIN genome_regions r
ON r.chr = result.chr AND r.start_pos <= result.start_pos AND result.start_pos < r.end_pos
   AND r.region_kind ="""

IMPUTE_PROMOTERS = f"{_IN_REGIONS_OF_KIND} 'promoter'"

FETCH_EXPORTED_ENHANCERS = f"{_IN_REGIONS_OF_KIND} 'enhancer'"

FILL_EVENT_SERIES = """
WITH observed AS (
    SELECT user_id, floor(epoch(date_trunc('hour', ts)) / 3600)::BIGINT AS hour_no,
           avg(value) AS filled_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL),
spans AS (
    SELECT *, lead(hour_no) OVER w AS f_hour, lead(filled_value) OVER w AS f_value
    FROM observed WINDOW w AS (PARTITION BY user_id ORDER BY hour_no))
SELECT *, false AS imputed FROM observed
UNION ALL
SELECT user_id, hour_no + step,
       (filled_value * (f_hour - hour_no - step) + f_value * step) / (f_hour - hour_no), true
FROM spans, range(1, 7) steps(step) WHERE f_hour - hour_no - step BETWEEN 1 AND 6"""

WITH_PREPARED = f"""
WITH kit AS (
    SELECT chr, start_pos, max(end_pos) AS end_pos
    FROM capture_sites ANTI JOIN blacklist_sites USING (chr, start_pos)
    WHERE chr NOT IN ('X', 'Y') AND start_pos >= 0 GROUP BY chr, start_pos),
masked AS (
    SELECT sample_name, chr, start_pos, end_pos, strand, total_coverage,
           if(p.methylation BETWEEN 0 AND 100 AND total_coverage >= 8 AND coverage_excess < 0,
              p.methylation, NULL) AS methylation
    FROM (SELECT * FROM (SELECT DISTINCT sample_name FROM prepared_samples), kit)
    LEFT JOIN prepared_samples p USING (sample_name, chr, start_pos)),
flagged AS (
    SELECT sample_name, chr, start_pos, end_pos, strand,
           if(g.methylation IS NULL, 'imputed', sample_name) AS sample_label,
           coalesce(g.methylation, {INTERPOLATION}) AS methylation, total_coverage,
           g.methylation IS NULL AS imputed
    FROM ({nearest_values_sql("masked")}) g WHERE b_dist <= 500 AND f_dist <= 500)"""

IMPUTE_PREPARED_SAMPLES = f"{WITH_PREPARED} SELECT * EXCLUDE (imputed) FROM flagged"
