"""Impute and read genomic regions, at a cost that scales with region size rather than genome size.

``regions`` has ``chr``, ``start_pos`` and an exclusive ``end_pos``. Each site is returned once even
if regions overlap or repeat. Empty regions and regions with a null field are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylmend.columns import SAMPLE, SITE_KEY
from methylmend.operators.joins import join_sites
from methylmend.operators.regions import (
    filter_to_regions,
    filter_overlapping_spans,
    widened,
)
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort
from methylmend.runtime.scratch import materialise
from methylmend.sources.bed_export import (
    list_exports,
    parse_export_lines,
    read_export_files,
)
from methylmend.sources.indexed_text import read_blocks, read_index
from methylmend.sources.stretches import covering_filter, read_covering


def impute_regions(
    prepared_df: DataFrame,
    sites: DataFrame,
    regions: DataFrame,
    options: ImputeOptions = ImputeOptions(),
) -> DataFrame:
    """Interpolate the sites in ``regions``, with the same results as a full run on ``prepared_df``.

    Coverage ceilings are stored with the samples and neighbours lie within the distance limit, so
    only the regions padded by that limit are read from a table written by ``load_folder``. Without
    a limit, each region's whole chromosome is read.
    """
    padded_regions = widened(regions, options.reach)
    nearby_sites = materialise(filter_to_regions(sites, padded_regions))
    nearby_measurements = read_covering(prepared_df, padded_regions)
    roster = prepared_df if options.reach is None else nearby_measurements
    result = Cohort.from_prepared(
        nearby_measurements, nearby_sites, options, roster
    ).interpolated
    return join_sites(
        result, filter_to_regions(nearby_sites, regions), "left_semi", SITE_KEY
    )


def read_exported_regions(
    spark: SparkSession, output_dir: str, regions: DataFrame
) -> DataFrame:
    """Read the exported rows in ``output_dir`` that fall within ``regions``.

    For compressed files, the index is used to read and decompress only the overlapping blocks.
    Uncompressed files have no index and are scanned in full.
    """
    exports = list_exports(spark, output_dir)
    compressed = {
        sample: file for sample, file in exports.items() if file.name.endswith(".gz")
    }
    uncompressed = {
        sample: file for sample, file in exports.items() if sample not in compressed
    }
    blocks = materialise(read_index(spark, output_dir, compressed))
    df = parse_export_lines(
        read_blocks(filter_overlapping_spans(blocks, regions)).toDF(SAMPLE, "line")
    )
    if uncompressed:
        df = df.unionByName(
            read_export_files(spark, uncompressed).filter(covering_filter(regions))
        )
    df = materialise(df)
    return join_sites(
        df,
        filter_to_regions(df.select(*SITE_KEY).distinct(), regions),
        "left_semi",
        SITE_KEY,
    )
