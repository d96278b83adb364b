"""The grid on which tree models see the four features.

Like all histogram-based tree learners, ours split on bins. With four features the bins form a
small grid, and a squared-error tree depends on its rows only through the count and the mean
label in each cell. So that summary stands in exactly for any number of rows.

Absolute errors add up only among rows on the same side of a prediction. So for them the rows are
summed in *bands* as well: those with similar features, whose labels are also about equally far from
the mean of their neighbours. Only the one band that a prediction cuts is judged inexactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import FEATURES, LABEL

FILLED_FEATURES = [f"{feature}_filled" for feature in FEATURES]

_BIN_COLUMNS = [f"{feature}_bin" for feature in FEATURES]
_DISTANCE_BINS_PER_BAND = 4


def compute_bin_edges(
    training: DataFrame, key: str, shape: tuple[int, ...]
) -> DataFrame:
    """Per ``key``, ``edges``: the values at which each feature's second and later bins begin.

    They are quantiles of a fine histogram, by half points and by eighths of a doubling of
    distance. Its counts enter by their cube roots, so that rare long distances get bins too.
    """
    steps = [F.floor(F.pow(2, F.floor(8 * F.log2(name)) / 8)) for name in FEATURES[:2]]
    steps += [F.floor(2 * F.col(name)) / 2 for name in FEATURES[2:]]
    feature = Window.partitionBy(key, "feature")
    weight = F.cbrt("count")
    below = (F.sum(weight).over(feature.orderBy("step")) - weight / 2) / F.sum(
        weight
    ).over(feature)
    starts = [
        F.expr(f"collect_list(if(feature = {i}, start, NULL))")
        for i in range(len(shape))
    ]
    return (
        training.select(key, F.posexplode(F.array(*steps)).alias("feature", "step"))
        .dropna()
        .groupBy(key, "feature", "step")
        .count()
        .repartition(key)
        .withColumn("bin", F.floor(below * F.lit(list(shape))[F.col("feature")]))
        .groupBy(key, "feature", "bin")
        .agg(F.min("step").alias("start"))
        .groupBy(key)
        .agg(
            F.array(*[F.slice(F.sort_array(s), 2, max(shape)) for s in starts]).alias(
                "edges"
            )
        )
    )


def with_model_inputs(rows: DataFrame, shape: tuple[int, ...]) -> DataFrame:
    """Add ``cell``, by a row's ``edges``, and its features without nulls as ``<feature>_filled``.

    Without a distance limit a site may lack a neighbour. Its value is then taken from the other
    side, and whatever is still missing from ``feature_means``. On the grid, a missing distance
    falls in the farthest bin.
    """
    known = ["b_dist", "f_dist", "b_meth, f_meth", "f_meth, b_meth"]
    filled = [f"coalesce({names}, feature_means[{i}])" for i, names in enumerate(known)]
    values = [
        *(f"coalesce({name}, double('inf'))" for name in FEATURES[:2]),
        *FILLED_FEATURES[2:],
    ]
    rows = rows.withColumns(
        dict(zip(FILLED_FEATURES, map(F.expr, filled)))
        | dict.fromkeys(_BIN_COLUMNS, F.lit(0))
    )
    # A binary search of the edges, unrolled so that it stays in generated code.
    for power in reversed(range((max(shape) - 1).bit_length())):
        step, advanced = 1 << power, {}
        for i, (name, value) in enumerate(zip(_BIN_COLUMNS, values)):
            passed = f"{value} >= get(edges[{i}], {name} + {step - 1})"
            advanced[name] = F.expr(f"{name} + if({passed}, {step}, 0)")
        rows = rows.withColumns(advanced)
    return rows.withColumn("cell", _cell_index(_BIN_COLUMNS, shape))


def aggregate_cells_and_bands(
    rows: DataFrame, keys: list[str], shape: tuple[int, ...]
) -> DataFrame:
    """``n`` and the sums of the features and labels, by ``keys``, ``cell`` and ``band``.

    ``rows`` are ``with_model_inputs``. A null band stands for the whole cell. Any other spans some
    distance bins and goes by the cell in their midst. Bands widen with the root of the residual,
    so percentages have about 40 of them.
    """
    sums = [
        F.count("*").alias("n"),
        *(F.sum(c).alias(c) for c in [*FILLED_FEATURES, LABEL]),
    ]
    residual = F.col(LABEL) - (F.col("b_meth_filled") + F.col("f_meth_filled")) / 2
    band = F.floor(2 * F.signum(residual) * F.sqrt(F.abs(residual))).cast("int")
    distances = [
        F.expr(f"{name} div {_DISTANCE_BINS_PER_BAND}") for name in _BIN_COLUMNS[:2]
    ]
    midst = _cell_index(
        [*(f"int(avg({name}) + 0.5)" for name in _BIN_COLUMNS[:2]), *_BIN_COLUMNS[2:]],
        shape,
    )
    cells = rows.groupBy(*keys, "cell").agg(*sums)
    bands = rows.groupBy(*keys, *distances, *_BIN_COLUMNS[2:], band.alias("band"))
    bands = bands.agg(midst.alias("cell"), *sums).select(*cells.columns, "band")
    return cells.unionByName(bands, allowMissingColumns=True)


def _cell_index(bins: list[str], shape: tuple[int, ...]) -> Column:
    return F.expr(
        " + ".join(f"{own} * {math.prod(shape[i + 1 :])}" for i, own in enumerate(bins))
    )
