"""Test the reports on three synthetic samples against hand-calculated expected values."""

from __future__ import annotations

import pytest

from methylmend.queries import comparison, interpolation, quality
from methylmend.sources import schemas
from tests.support import site_calls

# Sample -> position on chromosome 1 -> (coverage per strand, methylation percentage).
# data_dir adds site 9000, which is not in the catalogue and sets each sample's coverage ceiling.
# Site 158 is blacklisted.
LEVELS = {
    "a": {8: (10, 10), 58: (10, 40), 108: (10, 30), 208: (5, 80), 2308: (10, 90)},
    "b": {8: (10, 20), 58: (2, 70), 108: (10, 40), 208: (10, 90)},
    "c": {8: (10, 90), 108: (10, 70), 158: (10, 30), 2308: (10, 20)},
}
EXTRA_CALLS = [
    ("c", "1", 8, 9, "+", 10, 90.0),
    ("c", "1", 8, 7, "+", 10, 90.0),
    ("c", "1", 58, 59, ".", 10, 90.0),
    ("c", "1", 208, 209, "+", 12, 90.0),
    ("c", "X", 8, 9, "+", 10, 0.0),
    ("c", "X", 9, 10, "-", 10, 20.0),
]
CATALOGUE = [
    *(("1", pos) for pos in (8, 8, 58, 108, 158, 208, 2308)),
    ("2", 8),
    ("X", 8),
]

SHORT_DISTANCES = (100, 500, 1000)
SWEEP = [
    ("a", (1, 5, 10), SHORT_DISTANCES, 5, 0, 2, 65 / 3),
    ("a", (1, 5, 10), (5000,), 5, 0, 3, (20 + 70 / 3 + 520 / 11) / 3),
    ("a", (20,), SHORT_DISTANCES, 4, 0, 1, 20),
    ("a", (20,), (5000,), 4, 1, 2, 140 / 9),
    ("b", (1,), (*SHORT_DISTANCES, 5000), 4, 0, 2, 115 / 3),
    ("b", (5, 10, 20), (*SHORT_DISTANCES, 5000), 3, 1, 1, 15),
    ("c", (1, 5, 10, 20), SHORT_DISTANCES, 3, 1, 0, None),
    ("c", (1, 5, 10, 20), (5000,), 3, 2, 1, 390 / 23),
]
EXPECTED = {
    quality.sample_quality_report: [
        ("a", 6, 6, 290 / 6, 20, 50, 0),
        ("b", 5, 5, 52.8, 20, 54, 0),
        ("c", 7, 6, 312 / 7, 20, 45, 20 / 6),
    ],
    quality.call_attrition: [
        *[(sample, "not_in_catalogue", 2) for sample in "abc"],
        *zip("abc", ["trusted"] * 3, (10, 6, 6)),
        ("b", "low_coverage", 2),
        *[("c", outcome, 2) for outcome in ("blacklisted", "sex_chromosome")],
        *[
            ("c", outcome, 1)
            for outcome in ("invalid", "repeated", "no_strand", "no_value")
        ],
    ],
    quality.catalogue_audit: [
        ("1", 6, 1, 2, 1, 7, 1),
        ("2", 1, 0, 0, 0, 0, 0),
        ("X", 1, 0, 0, 0, 1, 0),
    ],
    quality.propose_blacklist: [("1", 9000, 3, 3, 200, False)],
    quality.uncatalogued_sites: [("1", 9000, 9002, 3, 600, 50)],
    quality.imputation_yield: [
        ("a", "1", 5, 5, 0, 0, 0, 1, 50, None),
        ("b", "1", 5, 3, 1, 0, 1, 0.8, 50, 30),
        ("c", "1", 5, 3, 1, 1, 0, 0.8, 60, 80),
        *[(sample, "2", 1, 0, 0, 0, 1, 0, None, None) for sample in "abc"],
    ],
    quality.gap_runs: [
        *[(sample, "1", 58, 58, 1, 8, 108, 1) for sample in "bc"],
        ("b", "1", 2308, 2308, 1, 208, None, 0),
        ("c", "1", 208, 208, 1, 108, 2308, 0),
        *[(sample, "2", 8, 8, 1, None, None, 0) for sample in "abc"],
    ],
    comparison.most_variable_sites: [
        ("1", 2308, 1, 2, 55, 2450),
        ("1", 8, 2, 3, 40, 1900),
        ("1", 58, 3, 3, 50, 700),
        ("1", 108, 4, 3, 140 / 3, 1300 / 3),
        ("1", 208, 5, 2, 85, 50),
    ],
    comparison.impute_from_similar_samples: [("b", "1", 2308, 90, 1)],
    interpolation.impute_pooled_replicates: [
        ("x", "1", pos, pos + 2, "+/-", "x", value, reads)
        for pos, value, reads in zip(
            LEVELS["a"], (15, 45, 35, 260 / 3, 90), (40, 24, 40, 30, 20)
        )
    ],
}


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory) -> str:
    calls = [
        call
        for sample, levels in LEVELS.items()
        for pos, (reads, percent) in (levels | {9000: (100, 50)}).items()
        for call in site_calls(sample, "1", pos, reads, percent)
    ]
    metadata = [
        (sample, specimen, None, None)
        for sample, specimen in zip("abc", ["x", "x", None])
    ]
    tables = {
        "strand_calls": frame(calls + EXTRA_CALLS, schemas.CALLS),
        "cpg_sites": frame(
            [(*site, site[1] + 2) for site in CATALOGUE], schemas.CATALOGUE
        ),
        "blacklist_sites": frame([("1", 158), ("1", 159)], schemas.BLACKLIST),
        "sample_sheet": frame(metadata, schemas.SAMPLE_SHEET),
    }
    input_dir = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(job, result):
    actual = sorted(tuple(row.values()) for row in result.to_pylist())
    assert actual == [pytest.approx(row, abs=1e-9) for row in sorted(EXPECTED[job])]
