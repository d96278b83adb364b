"""DuckDB SQL equivalents of the queries in ``updates``."""

from methylmend.queries.shared_sql import (
    NORMALISED_PROJECTION,
    VALID_CALL_PREDICATE,
    WITH_STAGES,
    build_stage_ctes,
)

UPSERT_CALL_REVISIONS = f"""{WITH_STAGES},
deciding AS (
    SELECT * FROM (SELECT {NORMALISED_PROJECTION} FROM (SELECT * FROM call_revisions WHERE {VALID_CALL_PREDICATE}))
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, chr, start_pos, strand
        ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT *, NULL::BIGINT AS revision_id
FROM cleaned ANTI JOIN deciding USING (sample_name, chr, start_pos, strand)
UNION ALL
SELECT sample_name, chr, start_pos, end_pos, strand, coverage, percent_methylated, revision_id
FROM deciding WHERE NOT withdrawn"""

REIMPUTE_REVISED_CALLS = f"""
WITH revised_calls AS ({UPSERT_CALL_REVISIONS}),
was AS ({WITH_STAGES} SELECT * FROM result),
now AS (WITH {build_stage_ctes("revised_calls", respell=False)} SELECT * FROM result)
SELECT sample_name, chr, start_pos,
       CASE WHEN was.sample_label IS NULL THEN 'insert'
            WHEN now.sample_label IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       was.methylation AS old_methylation, now.methylation AS new_methylation,
       was.sample_label AS old_label, now.sample_label AS new_label
FROM was FULL JOIN now USING (sample_name, chr, start_pos)
WHERE was.sample_label IS DISTINCT FROM now.sample_label OR was.strand IS DISTINCT FROM now.strand
   OR was.total_coverage IS DISTINCT FROM now.total_coverage
   OR abs(was.methylation - now.methylation) > 1e-9"""

REIMPUTE_NEW_BLACKLIST = f"""
WITH was AS (WITH {build_stage_ctes(blacklist=False)} SELECT * FROM result),
now AS ({WITH_STAGES} SELECT * FROM result)
SELECT sample_name, chr, start_pos,
       CASE WHEN listed THEN 'blacklisted'
            WHEN now.methylation IS NULL THEN 'unreachable' ELSE 'update' END AS change_type,
       was.methylation AS old_methylation, now.methylation AS new_methylation
FROM was LEFT JOIN now USING (sample_name, chr, start_pos)
LEFT JOIN (SELECT DISTINCT chr, start_pos, true AS listed FROM blacklist_sites)
    USING (chr, start_pos)
WHERE now.methylation IS NULL OR abs(was.methylation - now.methylation) > 1e-9"""
