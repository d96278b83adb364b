from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from methylmend import Cohort, ImputeOptions, SearchOptions
from methylmend.functions.calls import normalise_chr
from methylmend.operators.calls import (
    deduplicate_calls,
    filter_invalid_calls,
    filter_valid_calls,
)
from methylmend.operators.coverage import compute_coverage_ceilings
from methylmend.operators.strands import (
    select_deepest_strand,
    to_unmerged_measurements,
    merge_strands,
    pair_strands,
    split_strands,
)
from methylmend.sources import schemas
from tests.support import get_explain_plan, rows, site_calls


def test_normalise_chr_removes_only_the_first_match(frame):
    expected = {
        "chr1": "1",
        "CHR2": "2",
        "3": "3",
        "chrUn_chr5": "Un_chr5",
        "Un_Chr5_chr": "Un_5_chr",
        "chr1 ": "1 ",
        "a\nchr": "a\n",
        None: None,
    }
    names = frame([(name,) for name in expected], "chr string")
    assert dict(names.select("chr", normalise_chr(F.col("chr"))).collect()) == expected


def test_every_row_is_either_valid_or_invalid(frame):
    valid_rows = [("s", "1", 0, 1, "+", 0, 0.0), ("s", "1", 2, 3, None, None, None)]
    invalid_rows = [
        ("s", None, 0, 1, "+", 1, 1.0),
        ("s", "1", None, 1, "+", 1, 1.0),
        ("s", "1", 0, None, "+", 1, 1.0),
        ("s", "1", -1, 0, "+", 1, 1.0),
        ("s", "1", 0, 2, "+", 1, 1.0),
        ("s", "1", 2**63 - 1, 0, "+", 1, 1.0),
        ("s", "1", 0, 1, "+", -1, 1.0),
        ("s", "1", 0, 1, "+", 1, 100.01),
        ("s", "1", 0, 1, "+", 1, float("nan")),
    ]
    calls = frame(valid_rows + invalid_rows, schemas.CALLS)
    assert rows(filter_valid_calls(calls), "start_pos", "strand") == [
        (0, "+"),
        (2, "."),
    ]
    assert filter_invalid_calls(calls).count() == len(invalid_rows)


def test_deduplication_keeps_highest_coverage_with_nulls_last(frame):
    data = [
        (0, 5, 10.0),
        (0, 5, 20.0),
        (0, 5, None),
        (0, 4, 90.0),
        (2, None, 99.0),
        (2, 0, None),
    ]
    calls = frame(
        [("s", "1", pos, pos + 1, "+", *rest) for pos, *rest in data], schemas.CALLS
    )
    result = deduplicate_calls(filter_valid_calls(calls))
    assert rows(result, "start_pos", "coverage", "percent_methylated") == [
        (0, 5, 20),
        (2, 0, None),
    ]


def test_deduplication_is_exact_across_the_valid_value_range(frame):
    edge_cases = [
        0.0,
        1e-7,
        0.1,
        33.33,
        100 / 3,
        100.0,
        *(2.0**e for e in range(-1074, 7)),
    ]
    near = {
        math.nextafter(p, to, steps=n)
        for p in edge_cases
        for to in (0, 100)
        for n in range(3)
    }
    percents = [None, *sorted(near)]
    coverages = [None, 0, 1, 2**30 - 1, 2**30, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1]
    ordered = [(coverage, percent) for coverage in coverages for percent in percents]
    rng = random.Random(0)
    ranks_by_site = [(n, n + 1) for n in range(len(ordered) - 1)] + [(0,)]
    ranks_by_site += [rng.sample(range(len(ordered)), 3) for _ in range(2000)]
    calls = [
        ("s", "1", 2 * site + offset, None, strand, *ordered[rank])
        for site, ranks in enumerate(ranks_by_site)
        for offset, strand, step in ((0, "+", 1), (1, "-", -1))
        for rank in ranks[::step]
    ]
    pairs = (
        pair_strands(split_strands(frame(calls, schemas.CALLS)))
        .toArrow()
        .sort_by("start_pos")
    )
    for strand in ("plus", "minus"):
        actual = [tuple(call.values()) for call in pairs[strand].to_pylist()]
        assert actual == [ordered[max(ranks)] for ranks in ranks_by_site]


def test_merged_strand_label_includes_calls_with_null_values(frame):
    calls = [(0, "-", 4, 1.0), (10, "+", None, 80.0), (11, "-", 7, 20.0)]
    calls += [(20, "+", None, None), (21, "-", 7, 20.0)]
    valid = frame(
        [("s", "1", pos, pos + 1, *rest) for pos, *rest in calls], schemas.CALLS
    )
    assert rows(merge_strands(valid).drop("sample_name", "chr")) == [
        (-1, "-", None, 4),
        (10, "+/-", 20, 7),
        (20, "+/-", None, 7),
    ]


def test_unmerged_ties_prefer_plus_then_minus(frame):
    calls = [
        (0, ".", 5),
        (0, "-", 5),
        (0, "+", 5),
        (2, ".", 5),
        (2, "-", 5),
        (2, "+", None),
    ]
    df = frame(
        [("s", "1", pos, pos + 1, *rest, 1.0) for pos, *rest in calls], schemas.CALLS
    )
    assert rows(
        select_deepest_strand(to_unmerged_measurements(df)), "start_pos", "strand"
    ) == [(0, "+"), (2, "-")]


def test_select_deepest_strand_preserves_values_without_sorting(frame):
    rng = random.Random(0)
    depths = [None, 0, 7, 2**63 - 2, 2**63 - 1]
    calls = [
        (
            "s",
            "1",
            pos,
            pos + 1,
            strand,
            rng.choice(depths),
            rng.choice([None, rng.random()]),
        )
        for pos in range(300)
        for strand in rng.sample("+-.", rng.randint(1, 3))
    ]
    ranked = sorted(
        calls, key=lambda call: (depths.index(call[5]), ".-+".index(call[4]))
    )
    expected = {pos: (pos, *values) for _, _, pos, _, *values in ranked}
    actual = select_deepest_strand(
        to_unmerged_measurements(frame(calls, schemas.CALLS))
    )
    columns = "start_pos", "strand", "total_coverage", "methylation"
    assert rows(actual, *columns) == sorted(expected.values())
    assert "Sort" not in get_explain_plan(actual)


def test_coverage_ceiling_uses_nearest_rank_quantile(frame):
    sites = [
        (str(n), coverage) for n in (1, 501, 502, 1600) for coverage in range(1, n + 1)
    ]
    ceilings = compute_coverage_ceilings(
        frame(sites, "sample_name string, total_coverage bigint")
    )
    assert rows(ceilings.drop("sample_name")) == [
        (1, 1, 1),
        (501, 501, 1),
        (502, 501, 2),
        (1600, 1598, 3),
    ]


def test_uniform_coverage_flags_all_sites_as_high_coverage(frame):
    calls = [
        call for start in (0, 10, 20) for call in site_calls("s", "1", start, 15, 50.0)
    ]
    sites = frame([("1", start, start + 2) for start in (0, 10, 20)], schemas.CATALOGUE)
    cohort = Cohort.from_calls(frame(calls, schemas.CALLS), sites)
    assert rows(cohort.aligned, "status") == [("high_coverage",)] * 3
    assert cohort.interpolated.isEmpty()


def test_rejects_invalid_options():
    with pytest.raises(ValueError, match="ceiling_quantile"):
        ImputeOptions(ceiling_quantile=99.9)
    with pytest.raises(ValueError, match="max_models"):
        SearchOptions(max_models=0)
