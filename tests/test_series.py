"""Test tiled operators against brute force, using tiny tiles to exercise tile boundaries."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.functions.time import hours_since_epoch
from methylmend.operators.filling import fill_regular_grid
from methylmend.operators.grid import Grid
from methylmend.operators.numbering import with_row_index
from methylmend.operators.series import (
    TILE,
    SeriesSpec,
    find_interpolation_spans,
    range_join_grid,
    with_nearest_anchors,
    with_running_max,
    with_running_sum,
)
from tests.support import executed_nodes, rows

SCHEMA = "key int, at bigint, value double"
SERIES = SeriesSpec(keys=("key",), position="at", tile_bits=4, bin_bits=2)


def random_series(seed: int) -> list[tuple]:
    """Generate series whose fraction of anchors (non-null values) ranges from 0 to 1."""
    rng = random.Random(seed)
    return [
        (
            key,
            pos,
            float(rng.randrange(100)) if rng.random() < anchor_fraction else None,
        )
        for key, anchor_fraction in enumerate([0, 0.02, 0.1, 0.5, 1])
        for pos in rng.sample(range(-200, 200), 90)
    ]


def brute_force_neighbours(points, key, pos, reach, include_self):
    anchors = [
        (anchor_pos, value)
        for k, anchor_pos, value in points
        if k == key and value is not None and (include_self or anchor_pos != pos)
        if reach is None or abs(anchor_pos - pos) <= reach
    ]
    before = max((anchor for anchor in anchors if anchor[0] <= pos), default=None)
    after = min((anchor for anchor in anchors if anchor[0] >= pos), default=None)
    return before, after


@pytest.mark.parametrize("include_self", [True, False])
@pytest.mark.parametrize("reach", [1, 16, 17, None])
def test_nearest_anchors(frame, reach, include_self):
    points = random_series(seed=1)
    result_df = with_nearest_anchors(
        frame(points, SCHEMA),
        SERIES,
        F.col("value"),
        reach=reach,
        include_self=include_self,
    )
    assert rows(result_df, "key", "at", "before", "after") == sorted(
        (key, pos, *brute_force_neighbours(points, key, pos, reach, include_self))
        for key, pos, _ in points
    )


@pytest.mark.parametrize("n_lanes", [1, 3])
def test_unbounded_search_finds_anchors_for_every_grid_point(frame, n_lanes):
    points = random_series(seed=2)
    grid_positions = range(-200, 200)
    tiles_df = frame(
        [(key, tile) for key in range(6) for tile in range(-13, 13)],
        f"key int, {TILE} long",
    )
    grid = Grid(frame(zip(grid_positions), "at bigint"), SERIES, n_lanes)
    result_df = grid.everywhere(frame(points, SCHEMA), F.col("value"), tiles_df)
    input_values = {(key, pos): value for key, pos, value in points}
    assert rows(result_df) == [
        (
            key,
            pos,
            input_values.get((key, pos)),
            *brute_force_neighbours(points, key, pos, None, True),
        )
        for key in range(6)
        for pos in grid_positions
    ]


@pytest.mark.parametrize(("reach", "n_lanes"), [(0, 1), (1, 1), (5, 3), (16, 1)])
def test_bounded_search_ignores_off_grid_rows(frame, reach, n_lanes):
    grid_positions = sorted(
        random.Random(5).sample([*range(-210, 40), *range(75, 210)], 300)
    )
    points = random_series(seed=2)
    grid = Grid(frame(zip(grid_positions), "at bigint"), SERIES, n_lanes)
    result_df = grid.within(
        frame([*points, (4, 2**63 - 1, 1.0)], SCHEMA), F.col("value"), reach
    )
    on_grid = [point for point in points if point[1] in grid_positions]
    input_values = {(key, pos): value for key, pos, value in on_grid}
    candidates = [
        (
            key,
            pos,
            input_values.get((key, pos)),
            *brute_force_neighbours(on_grid, key, pos, reach, True),
        )
        for key in range(5)
        for pos in grid_positions
    ]
    assert rows(result_df) == [row for row in candidates if row[-2] and row[-1]]


@pytest.mark.parametrize("limited", [True, False])
def test_ordinal_join_outputs_one_row_per_candidate(frame, conf, limited):
    conf("spark.sql.adaptive.enabled", "false")
    grid = Grid(frame(zip(range(-200, 200)), "at bigint"), SERIES)
    tiles_df = grid.tiles.select(F.explode(F.lit([0, 1, 2, 3, 4])).alias("key"), TILE)
    search = (grid.within, 9) if limited else (grid.everywhere, tiles_df)
    result_df = search[0](
        frame(random_series(seed=2), SCHEMA), F.col("value"), search[1]
    )
    n_rows = len(result_df.collect())
    join_node, generate_node = [
        n for n in executed_nodes(result_df) if n.n_rows is not None
    ][:2]
    assert (join_node.name, generate_node.name) == ("ShuffledHashJoin", "Generate")
    assert join_node.n_rows == generate_node.n_rows == n_rows


@pytest.mark.parametrize("reach", [1, 3, 8, 50])
def test_range_join_matches_exactly_the_grid_points_near_both_anchors(frame, reach):
    points = random_series(seed=2)
    grid_positions = range(-210, 210, 3)
    spans_df = find_interpolation_spans(
        frame(points, SCHEMA), SERIES, F.col("value"), reach
    )
    result_df = range_join_grid(
        spans_df, frame([(pos,) for pos in grid_positions], "at bigint"), SERIES, reach
    )
    candidates = [
        (key, pos, *brute_force_neighbours(points, key, pos, reach, include_self=True))
        for key in range(5)
        for pos in grid_positions
    ]
    assert rows(result_df, "key", "at", "before", "after") == [
        (key, pos, before, after)
        for key, pos, before, after in candidates
        if before and after and before != after
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.sets(st.integers(-60, 60), min_size=1), st.integers(1, 8), st.integers(-5, 5))
def test_interpolation_recovers_a_straight_line(frame, positions, reach, slope):
    observed_df = frame([(0, pos, 7.0 + slope * pos) for pos in positions], SCHEMA)
    filled_rows = rows(
        fill_regular_grid(observed_df, SERIES, "value", reach), "at", "value", "imputed"
    )
    assert filled_rows == [
        (pos, pytest.approx(7.0 + slope * pos), pos not in positions)
        for pos in range(-60, 61)
        if positions & set(range(pos - reach, pos + 1))
        and positions & set(range(pos, pos + reach + 1))
    ]


@pytest.mark.parametrize(
    ("operator", "aggregate"), [(with_running_sum, sum), (with_running_max, max)]
)
def test_running_aggregates_include_rows_at_the_same_position(
    frame, operator, aggregate
):
    points = random_series(seed=3) + random_series(seed=4)
    result_rows = operator(
        frame(points, SCHEMA), SERIES, {"so_far": F.col("value")}
    ).collect()
    assert len(result_rows) == len(points)
    for row in result_rows:
        window_values = [
            v
            for key, pos, v in points
            if key == row.key and pos <= row.at and v is not None
        ]
        assert row.so_far == (aggregate(window_values) if window_values else None)


def test_rows_are_numbered_in_order_across_partitions(spark, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("value"))
    assert rows(with_row_index(unsorted_df, ["value"], "number")) == [
        (n, n) for n in range(1000)
    ]


def test_hours_do_not_depend_on_the_session_time_zone(frame, conf):
    # The second timestamp falls in the daylight saving gap in America/New_York.
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500), datetime(2025, 3, 9, 2, 30)]
    df = frame(
        [(ts, ts.replace(tzinfo=UTC)) for ts in timestamps],
        "a timestamp_ntz, b timestamp",
    )
    conf("spark.sql.session.timeZone", "America/New_York")
    hours_df = df.select(
        [hours_since_epoch(F.col(f.name), f.dataType) for f in df.schema]
    )
    assert rows(hours_df) == [(-1, -1), (483746, 483746)]
