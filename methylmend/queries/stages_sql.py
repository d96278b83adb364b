"""DuckDB SQL equivalents of the ``stages`` queries that do not require a fitted model."""

from methylmend.queries.shared_sql import DELIVERY_CTES, WITH_STAGES

_SELECT_SITE_KEYS = f"{WITH_STAGES} SELECT sample_name, chr, start_pos"
_STRAND_COLUMNS = "plus_coverage, plus_percent, minus_coverage, minus_percent"

TAG_SAMPLE = f"WITH {DELIVERY_CTES} SELECT * FROM scanned"

PROJECT_CALLS = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (file_path, sample_name) FROM scanned"
)

NORMALISE_CHR = """
SELECT chr, count(*) AS n_calls, regexp_replace(chr, '[cC][hH][rR]', '') AS standard_chr
FROM strand_calls GROUP BY chr"""

SITE_START = f"{_SELECT_SITE_KEYS}, strand, start_pos - (strand = '-')::INT AS site_start FROM cleaned"

SPLIT_STRANDS = f"""{_SELECT_SITE_KEYS}, plus_coverage, plus_percent FROM paired WHERE strand <> '-'
UNION ALL BY NAME
SELECT sample_name, chr, start_pos, minus_coverage, minus_percent FROM paired WHERE strand <> '+'"""

PAIR_STRANDS = f"{_SELECT_SITE_KEYS}, {_STRAND_COLUMNS} FROM paired"

DROP_UNCOVERED = (
    f"{_SELECT_SITE_KEYS}, {_STRAND_COLUMNS} FROM paired WHERE total_coverage > 0"
)

STRAND_LABEL = f"{_SELECT_SITE_KEYS}, strand FROM paired"

TOTAL_COVERAGE = f"{_SELECT_SITE_KEYS}, total_coverage FROM paired"

WEIGHTED_METHYLATION = f"""{_SELECT_SITE_KEYS}, methylation
FROM paired LEFT JOIN merged USING (sample_name, chr, start_pos)"""

KEEP_STRANDS = f"{WITH_STAGES} SELECT * FROM unmerged"

COVERAGE_EXCESS = f"""{_SELECT_SITE_KEYS}, total_coverage,
       total_coverage - ceiling_coverage AS coverage_excess
FROM merged JOIN ceilings USING (sample_name)"""

CAST_SAMPLE = f"""{WITH_STAGES}
SELECT merged.*, total_coverage - ceiling_coverage AS coverage_excess
FROM merged JOIN ceilings USING (sample_name)"""

SCAN_SITES = "SELECT chr, start_pos, end_pos FROM cpg_sites"

SCAN_BLACKLIST = "SELECT chr, start_pos FROM blacklist_sites"

DROP_SEX_CHROMOSOMES = (
    f"{WITH_STAGES} SELECT * FROM catalogue WHERE chr NOT IN ('X', 'Y')"
)

EXCLUDE_BLACKLIST = f"""{WITH_STAGES}
SELECT * FROM catalogue ANTI JOIN blacklist_sites USING (chr, start_pos)"""

JOIN_CATALOGUE = f"{WITH_STAGES} SELECT * EXCLUDE (status) FROM aligned"

MASK_COVERAGE = f"""{_SELECT_SITE_KEYS}, strand, methylation, total_coverage
FROM masked WHERE status <> 'unmeasured'"""

SPLIT_KNOWN = f"{_SELECT_SITE_KEYS}, strand, methylation, total_coverage FROM trusted"

FORWARD_FILL = f"{_SELECT_SITE_KEYS}, b_start, b_meth FROM gaps"

BACKWARD_FILL = f"{_SELECT_SITE_KEYS}, f_start, f_meth FROM gaps"

NEIGHBOUR_DISTANCES = f"{_SELECT_SITE_KEYS}, b_dist, f_dist FROM gaps"

PREVIOUS_KNOWN = f"{_SELECT_SITE_KEYS}, b_start, b_meth FROM between_trusted"

NEXT_KNOWN = f"{_SELECT_SITE_KEYS}, f_start, f_meth FROM between_trusted"

DISTANCE_GATE = f"{_SELECT_SITE_KEYS}, b_dist, f_dist FROM gaps WHERE b_dist <= 1000 AND f_dist <= 1000"

INTERPOLATE = f"{_SELECT_SITE_KEYS}, methylation, imputed FROM flagged"

LABEL_IMPUTED = f"{_SELECT_SITE_KEYS}, sample_label FROM result"

PROJECT_RESULT = f"{WITH_STAGES} SELECT * FROM result"

SAMPLE_LABEL = f"""{WITH_STAGES}
SELECT sample_name, min(nullif(sample_label, 'imputed')) AS recovered_name
FROM result GROUP BY sample_name"""
