"""DuckDB SQL equivalents of the ``preparation`` queries."""

from methylmend.queries.shared_sql import (
    DELIVERY_CTES,
    VALID_CALL_PREDICATE,
    WITH_STAGES,
)

VALIDATE_BED_FILES = f"""WITH {DELIVERY_CTES}
SELECT * FROM (
    SELECT file_path, line_no,
           CASE WHEN is_first THEN if(well_formed, 'data_as_header', NULL)
                WHEN len(f) < 11 THEN 'too_few_fields'
                WHEN NOT well_formed THEN 'not_a_number'
                WHEN NOT {VALID_CALL_PREDICATE} THEN 'invalid_call' END AS reason,
           line_text
    FROM parsed_lines)
WHERE reason IS NOT NULL"""

CLEAN_CALLS = f"{WITH_STAGES} SELECT * FROM cleaned"

MERGE_STRANDS = f"{WITH_STAGES} SELECT * FROM merged"

COVERAGE_CEILING = f"""{WITH_STAGES}
SELECT sample_name, n_sites, ceiling_coverage, count(*) AS n_at_or_above
FROM merged JOIN ceilings USING (sample_name)
WHERE total_coverage >= ceiling_coverage GROUP BY ALL"""

ELIGIBLE_SITES = f"{WITH_STAGES} SELECT * FROM eligible"

ALIGN_SITES = f"{WITH_STAGES} SELECT * FROM aligned"

FIND_GAPS = f"""{WITH_STAGES}
SELECT sample_name, chr, start_pos, methylation, b_start, f_start, b_dist, f_dist, b_meth, f_meth
FROM gaps"""
