"""Imputation logic as DuckDB common table expressions (CTEs), shared by the ``*_sql`` modules.

The CTEs are an independent reference implementation for validating the Spark jobs. They favour
clarity over performance, using whole-chromosome windows, a dense grid and plain joins.
"""

from __future__ import annotations

VALID_CALL_PREDICATE = """coalesce(
    chr IS NOT NULL AND start_pos >= 0 AND end_pos = start_pos::HUGEINT + 1
    AND (coverage IS NULL OR coverage >= 0)
    AND (percent_methylated IS NULL OR percent_methylated BETWEEN 0 AND 100), false)"""

NORMALISED_PROJECTION = """* REPLACE (
    regexp_replace(chr, '[cC][hH][rR]', '') AS chr,
    CASE WHEN strand IN ('+', '-') THEN strand ELSE '.' END AS strand)"""

INTERPOLATION = "(b_meth * f_dist + f_meth * b_dist) / nullif(f_dist + b_dist, 0)"

DELIVERY_CTES = r"""
listed AS (
    SELECT file_id, file_path, regexp_replace(file_path, '\.bed(\.gz)?$', '') AS sample_name,
           file_path LIKE '%.gz' AS gzipped
    FROM bed_files
    WHERE file_path NOT LIKE '%/%' AND file_path NOT LIKE '.%'
      AND (file_path LIKE '%.bed' OR file_path LIKE '%.bed.gz')),
split_lines AS (
    SELECT file_path, sample_name, line_no, line_text, string_split(line_text, chr(9)) AS f,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first
    FROM bed_lines JOIN listed USING (file_id)),
parsed_lines AS (
    SELECT *, len(f) >= 11
              AND regexp_full_match(f[2], '(-?[0-9]{1,18})?')
              AND regexp_full_match(f[3], '(-?[0-9]{1,18})?')
              AND regexp_full_match(f[10], '(-?[0-9]{1,18})?')
              AND regexp_full_match(f[11], '(-?[0-9]{1,18}(\.[0-9]+)?)?') AS well_formed,
           nullif(f[1], '') AS chr, try_cast(f[2] AS BIGINT) AS start_pos,
           try_cast(f[3] AS BIGINT) AS end_pos, nullif(f[6], '') AS strand,
           try_cast(f[10] AS BIGINT) AS coverage, try_cast(f[11] AS DOUBLE) AS percent_methylated
    FROM split_lines),
scanned AS (
    SELECT file_path, sample_name, chr, start_pos, end_pos, strand, coverage, percent_methylated
    FROM parsed_lines WHERE well_formed AND NOT is_first)"""


def build_stage_ctes(
    calls_table: str = "strand_calls",
    *,
    respell: bool = True,
    min_cov: int = 10,
    max_distance: int | None = 1000,
    blacklist: bool = True,
    collapse: bool = True,
    keep_single_strand: bool = False,
    site_filter: str = "true",
    excluded_chromosomes: tuple[str, str] = ("X", "Y"),
) -> str:
    """Build the body of a WITH clause defining every stage from ``calls_table`` to ``result``.

    Set ``respell=False`` for calls that are already normalised. Normalisation is not idempotent,
    because a chromosome name may contain ``chr`` twice.
    """
    distance_predicate = (
        f"b_dist <= {max_distance} AND f_dist <= {max_distance}"
        if max_distance
        else "true"
    )
    single_strand_expr = (
        "coalesce(plus_percent, minus_percent)" if keep_single_strand else "NULL"
    )
    return f"""
samples AS (SELECT DISTINCT sample_name FROM {calls_table}),
valid AS (SELECT {NORMALISED_PROJECTION if respell else "*"} FROM (SELECT * FROM {calls_table} WHERE {VALID_CALL_PREDICATE})),
cleaned AS (
    SELECT sample_name, chr, start_pos, end_pos, strand, coverage, percent_methylated FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, chr, start_pos, strand
        ORDER BY coverage DESC NULLS LAST, percent_methylated DESC NULLS LAST) = 1),
paired AS (
    SELECT coalesce(p.sample_name, m.sample_name) AS sample_name, coalesce(p.chr, m.chr) AS chr,
           coalesce(p.start_pos, m.start_pos - 1) AS start_pos,
           concat_ws('/', p.strand, m.strand) AS strand,
           p.coverage AS plus_coverage, p.percent_methylated AS plus_percent,
           m.coverage AS minus_coverage, m.percent_methylated AS minus_percent,
           coalesce(p.coverage, 0) + coalesce(m.coverage, 0) AS total_coverage
    FROM (SELECT * FROM cleaned WHERE strand = '+') p
    FULL JOIN (SELECT * FROM cleaned WHERE strand = '-') m
      ON p.sample_name = m.sample_name AND p.chr = m.chr AND p.end_pos = m.start_pos),
merged AS (
    SELECT sample_name, chr, start_pos, strand,
           CASE WHEN strand = '+/-'
                THEN (coalesce(plus_coverage, 0) * plus_percent
                      + coalesce(minus_coverage, 0) * minus_percent) / total_coverage
                ELSE {single_strand_expr} END AS methylation,
           total_coverage
    FROM paired WHERE total_coverage > 0),
unmerged AS (
    SELECT sample_name, chr, start_pos, strand, percent_methylated AS methylation,
           coverage AS total_coverage
    FROM cleaned),
measurements AS (SELECT * FROM {"merged" if collapse else "unmerged"}),
ceilings AS (
    SELECT sample_name, count(*) AS n_sites,
           list_sort(list(total_coverage))[floor((count(*) - 1) * 0.999 + 0.5)::BIGINT + 1]
               AS ceiling_coverage
    FROM measurements WHERE total_coverage IS NOT NULL GROUP BY sample_name),
deepest AS (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, chr, start_pos
        ORDER BY total_coverage DESC NULLS LAST, strpos('+-.', strand)) = 1),
catalogue AS (
    SELECT chr, start_pos, max(end_pos) AS end_pos FROM cpg_sites
    WHERE chr IS NOT NULL AND start_pos >= 0 GROUP BY chr, start_pos),
eligible AS (
    SELECT * FROM catalogue site
    {"ANTI JOIN blacklist_sites USING (chr, start_pos)" if blacklist else ""}
    WHERE site.chr NOT IN {excluded_chromosomes} AND {site_filter}),
aligned AS (
    SELECT sample_name, chr, start_pos, end_pos, strand, methylation, total_coverage,
           CASE WHEN strand IS NULL THEN 'unmeasured'
                WHEN total_coverage < {min_cov} THEN 'low_coverage'
                WHEN total_coverage >= ceiling_coverage THEN 'high_coverage'
                WHEN methylation IS NULL THEN 'no_value' ELSE 'trusted' END AS status
    FROM (SELECT * FROM samples, eligible)
    LEFT JOIN deepest USING (sample_name, chr, start_pos)
    LEFT JOIN ceilings USING (sample_name)),
trusted AS (SELECT * FROM aligned WHERE status = 'trusted'),
masked AS (
    SELECT * REPLACE (if(status = 'trusted', methylation, NULL) AS methylation) FROM aligned),
gaps AS ({nearest_values_sql("masked")}),
flagged AS (
    SELECT sample_name, chr, start_pos, end_pos, strand,
           if(status = 'trusted', sample_name, 'imputed') AS sample_label,
           coalesce(methylation, {INTERPOLATION}) AS methylation, total_coverage,
           status <> 'trusted' AS imputed
    FROM gaps WHERE {distance_predicate}),
result AS (SELECT * EXCLUDE (imputed) FROM flagged),
between_trusted AS (
    SELECT *, start_pos - b_start AS b_dist, f_start - start_pos AS f_dist
    FROM (SELECT sample_name, chr, start_pos, methylation,
                 lag(start_pos) OVER w AS b_start, lead(start_pos) OVER w AS f_start,
                 lag(methylation) OVER w AS b_meth, lead(methylation) OVER w AS f_meth
          FROM trusted WINDOW w AS (PARTITION BY sample_name, chr ORDER BY start_pos))),
training AS (
    SELECT sample_name, chr, start_pos, methylation, b_dist, f_dist, b_meth, f_meth
    FROM between_trusted WHERE {distance_predicate}),
scoring AS (
    SELECT sample_name, chr, start_pos, methylation, b_dist, f_dist, b_meth, f_meth
    FROM ({nearest_values_sql("aligned")}) WHERE status <> 'trusted' AND {distance_predicate})"""


def nearest_values_sql(table: str) -> str:
    return f"""
    SELECT *, start_pos - b_start AS b_dist, f_start - start_pos AS f_dist
    FROM (SELECT *,
                 max(if(methylation IS NULL, NULL, start_pos)) OVER b AS b_start,
                 min(if(methylation IS NULL, NULL, start_pos)) OVER f AS f_start,
                 last_value(methylation IGNORE NULLS) OVER b AS b_meth,
                 last_value(methylation IGNORE NULLS) OVER f AS f_meth
          FROM {table}
          WINDOW b AS (PARTITION BY sample_name, chr ORDER BY start_pos),
                 f AS (PARTITION BY sample_name, chr ORDER BY start_pos DESC))"""


def correlation_sql(x: str, y: str) -> str:
    return f"CASE WHEN var_pop({x}) >= 1e-9 AND var_pop({y}) >= 1e-9 THEN corr({x}, {y}) END"


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


WITH_STAGES = f"WITH {build_stage_ctes()}"
