"""Column names and labels shared across the library."""

SAMPLE = "sample_name"
SITE_KEY = ["chr", "start_pos"]
SAMPLE_SITE_KEY = [SAMPLE, *SITE_KEY]
CALL_KEY = [*SAMPLE_SITE_KEY, "strand"]

CALL_COLUMNS = [*SAMPLE_SITE_KEY, "end_pos", "strand", "coverage", "percent_methylated"]
MERGED_COLUMNS = [*SAMPLE_SITE_KEY, "strand", "methylation", "total_coverage"]
VALUE_COLUMNS = [*SAMPLE_SITE_KEY, "methylation", "imputed"]
RESULT_COLUMNS = [
    *SAMPLE_SITE_KEY,
    "end_pos",
    "strand",
    "sample_label",
    "methylation",
    "total_coverage",
]

# Distance and methylation of a site's preceding (b) and following (f) neighbours.
FEATURES = ["b_dist", "f_dist", "b_meth", "f_meth"]
LABEL = "methylation"

# Written in place of the sample name on imputed rows.
IMPUTED_LABEL = "imputed"
