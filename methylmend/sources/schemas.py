"""DDL schemas for all datasets read from storage."""

CALLS = (
    "sample_name string, chr string, start_pos bigint, end_pos bigint, strand string, "
    "coverage bigint, percent_methylated double"
)
FILE_CALLS = f"file_path string, {CALLS}"
REVISIONS = (
    f"revision_id bigint, {CALLS}, withdrawn boolean, "
    "revised_at timestamp_ntz, received_at timestamp_ntz"
)
REJECTED_LINES = "sample_name string, file_path string, line_no bigint, reason string, line_text string"

CATALOGUE = "chr string, start_pos bigint, end_pos bigint"
BLACKLIST = "chr string, start_pos bigint"
REGIONS = (
    "region_id bigint, chr string, start_pos bigint, end_pos bigint, region_kind string"
)
SAMPLE_SHEET = "sample_name string, specimen string, tissue string, study_group string"

DELIVERED_FILES = "file_id bigint, file_path string, delivered_at timestamp_ntz"
DELIVERED_LINES = "file_id bigint, line_no bigint, line_text string"

PREPARED = (
    "sample_name string, chr string, start_pos bigint, strand string, methylation double, "
    "total_coverage bigint, coverage_excess bigint"
)
RESULT = (
    "sample_name string, chr string, start_pos bigint, end_pos bigint, strand string, "
    "sample_label string, methylation double, total_coverage bigint, imputed boolean"
)
