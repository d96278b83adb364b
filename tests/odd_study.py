"""Build a study directory with synthetic edge-case rows appended to every table."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import bed_line, site_calls

TILE_BOUNDARY = 1 << 18
LARGE_POSITION = 1 << 40
EDGE_CASE_SAMPLES = ["", "007", "imputed", "a=b%20c", "Größe+1", "_under", "x:y[1]"]

_DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
_STARTS = [
    0,
    *range(TILE_BOUNDARY - 1500, TILE_BOUNDARY + 1500, 50),
    LARGE_POSITION,
    LARGE_POSITION + 2,
    LARGE_POSITION + 1002,
]


def write_edge_case_study(source_dir: str, target_dir: Path) -> str:
    """Copy the study's tables to ``target_dir`` with the edge-case rows appended."""
    for table_name, extra_rows in _edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        records = [dict(zip(table.column_names, row)) for row in extra_rows]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def _sample_calls(sample: str, offset: int) -> list[tuple]:
    return [
        call
        for chrom in ("chrchr7", "chr")
        for i, start in enumerate(_STARTS, offset)
        if i % 4
        for call in site_calls(sample, chrom, start, 3 + i % 23, i * 37 % 1001 / 10)
    ]


def _edge_case_rows() -> dict[str, list[tuple]]:
    calls = [
        call
        for offset, sample in enumerate(EDGE_CASE_SAMPLES)
        for call in _sample_calls(sample, offset)
    ]
    calls += [
        ("only invalid", None, 5, 6, "+", 1, 1.0),
        ("007", "chrchr7", 0, 1, "-", 30, 10.0),
        ("007", "chrchr7", 2**63 - 1, -(2**63), "+", 30, 10.0),
        ("007", "chrchr7", LARGE_POSITION, LARGE_POSITION + 1, "+", 10**15, 0.0),
        ("007", "chrchr7", TILE_BOUNDARY, TILE_BOUNDARY + 1, None, None, 40.0),
        ("no coverage", "chr", 0, 1, "+", None, 40.0),
        ("007", "İCHR1", 4, 5, "+", 9, float("inf")),
        ("007", "İCHR1", 4, 5, "+", 9, 100.0),
    ]
    files = [f"{sample}.bed" for sample in EDGE_CASE_SAMPLES] + [
        "_under.bed.gz",
        "d=1/inner.bed",
    ]
    lines = [
        (file_id, 3 * line_no, text)
        for file_id in range(len(files))
        for line_no, text in enumerate(
            [
                "",
                *(bed_line(*call[1:]) for call in _sample_calls("", file_id)),
                "a\rb",
                '"',
            ]
        )
    ]
    revised_call_key = ("007", "CHRchr7", TILE_BOUNDARY, TILE_BOUNDARY + 1, "+")
    return {
        "strand_calls": calls,
        "cpg_sites": [
            (c, start, start + 2, None) for c in ("chr7", "") for start in _STARTS
        ],
        "blacklist_sites": [
            ("chr7", TILE_BOUNDARY + 50, None),
            ("", 0, None),
            ("chr7", -1, None),
        ],
        "bed_files": [
            (file_id, path, _DST_GAP_TIMESTAMP) for file_id, path in enumerate(files)
        ],
        "bed_lines": lines,
        "call_revisions": [
            (
                1,
                *revised_call_key,
                None,
                None,
                True,
                _DST_GAP_TIMESTAMP + timedelta(minutes=45),
                _DST_GAP_TIMESTAMP,
            ),
            (
                2,
                *revised_call_key,
                12,
                50.0,
                False,
                _DST_GAP_TIMESTAMP,
                _DST_GAP_TIMESTAMP + timedelta(days=20),
            ),
            (
                3,
                "",
                "chr",
                0,
                1,
                "+",
                10**6,
                1.0,
                False,
                _DST_GAP_TIMESTAMP,
                _DST_GAP_TIMESTAMP,
            ),
        ],
        "genome_regions": [
            (-1, "chr7", -(2**63), 2**63 - 1, "gene", None),
            (-2, "chr7", TILE_BOUNDARY - 100, TILE_BOUNDARY + 100, "problem", None),
            (-3, "", TILE_BOUNDARY + 1000, LARGE_POSITION + 1, "problem", None),
            (-4, "", 0, 1, "promoter", None),
        ],
        "sample_sheet": [
            (sample, "", "", ["case", "control"][i % 2], None)
            for i, sample in enumerate(EDGE_CASE_SAMPLES)
        ],
        "capture_sites": [("chr7", start, start + 2) for start in _STARTS],
        "prepared_samples": [
            ("odd", "chr7", start, "+/-", value, 8, -1)
            for start, value in zip(
                _STARTS[28:], [0.0, float("nan"), -1.0, 100.5, None, 100.0]
            )
        ],
        "events": [
            (-1, datetime(1969, 12, 31, 20, 59), -1, None, 1.0, None),
            (-2, datetime(1970, 1, 1, 3), -1, None, 8.0, None),
            (-3, datetime(1970, 1, 1, 1), -1, None, float("-inf"), None),
            (-4, datetime(1970, 1, 1, 2), -1, None, float("nan"), None),
        ],
    }
