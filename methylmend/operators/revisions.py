"""Apply revisions to calls and compute result changes caused by revisions or new blacklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import CALL_COLUMNS, CALL_KEY, SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.functions.calls import MINUS, PLUS, call_ranking_struct
from methylmend.functions.estimates import interpolated_methylation, is_within_distance
from methylmend.functions.statistics import EPSILON
from methylmend.functions.strands import site_start
from methylmend.operators.alignment import placed
from methylmend.operators.joins import join_sites
from methylmend.operators.neighbours import build_site_grid
from methylmend.runtime.sizing import hint_hash_join_if_bounded


def _precedence() -> Column:
    return F.struct("revised_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each call, breaking ties by highest ``revision_id``."""
    # Spark also applies the top-1 filter before the shuffle, so heavily revised calls cause no skew.
    latest_first = Window.partitionBy(*CALL_KEY).orderBy(_precedence().desc())
    ranked = revisions.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def filter_newer_revisions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep each call's latest ``incoming`` revision if it is newer than all ``existing`` ones."""
    latest_existing = existing.groupBy(*CALL_KEY).agg(
        F.max(_precedence()).alias("_latest")
    )
    return (
        get_latest_revisions(incoming)
        .join(latest_existing, CALL_KEY, "left")
        .filter(F.col("_latest").isNull() | (_precedence() > F.col("_latest")))
        .select(*incoming.columns)
    )


def apply_revisions(calls: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revised calls and delete withdrawn ones. Unrevised calls have null ``revision_id``."""
    latest_revisions = get_latest_revisions(revisions)
    upserts = latest_revisions.filter(~F.col("withdrawn")).select(
        *CALL_COLUMNS, "revision_id"
    )
    revised_keys = hint_hash_join_if_bounded(latest_revisions.select(*CALL_KEY))
    unchanged = join_sites(calls, revised_keys, "left_anti", CALL_KEY)
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def apply_revisions_to_pairs(pairs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Like ``apply_revisions``, but for ``pair_strands`` output, without reshuffling it."""
    strand = F.col("strand")
    strands = {"plus": PLUS, "minus": MINUS}
    revision = F.struct(
        _precedence(),
        F.when(~F.col("withdrawn"), call_ranking_struct()).alias("reading"),
    )
    latest_revisions = (
        revisions.filter(strand.isin(PLUS, MINUS))
        .withColumn("start_pos", site_start(F.col("start_pos"), strand))
        .groupBy(*SAMPLE_SITE_KEY)
        .agg(
            *[
                F.max(F.when(strand == symbol, revision)).alias(f"_{name}")
                for name, symbol in strands.items()
            ]
        )
    )
    readings = [
        F.when(F.isnull(f"_{name}"), F.col(name))
        .otherwise(F.col(f"_{name}.reading"))
        .alias(name)
        for name in strands
    ]
    revised = join_sites(
        pairs, hint_hash_join_if_bounded(latest_revisions), "full"
    ).select(*SAMPLE_SITE_KEY, *readings)
    return revised.filter("plus IS NOT NULL OR minus IS NOT NULL")


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that transform ``old`` into ``new``."""
    exact_match_cols = ["strand", "sample_label", "total_coverage"]
    payload = F.struct(F.struct(*exact_match_cols).alias("fields"), "methylation")
    old_value = F.col("old.methylation")
    new_value = F.col("new.methylation")
    is_unchanged = F.col("old.fields").eqNullSafe(F.col("new.fields")) & _is_close(
        old_value, new_value
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~is_unchanged, "update")
    )
    join_inputs = old.select(*SAMPLE_SITE_KEY, payload.alias("old")), new.select(
        *SAMPLE_SITE_KEY, payload.alias("new")
    )
    return (
        join_sites(*join_inputs, "full")
        .filter(change_type.isNotNull())
        .select(
            *SAMPLE_SITE_KEY,
            change_type.alias("change_type"),
            old_value.alias("old_methylation"),
            new_value.alias("new_methylation"),
            F.col("old.fields.sample_label").alias("old_label"),
            F.col("new.fields.sample_label").alias("new_label"),
        )
    )


def mark_blacklist_changes(
    result: DataFrame, blacklist: DataFrame, reach: int
) -> DataFrame:
    """Add each row's ``change_type`` and ``new_methylation`` under an additional blacklist.

    Blacklisting only removes neighbours and does not affect coverage ceilings, so the source calls
    are not needed. Only rows that lose a neighbour are re-interpolated, from the remaining stored
    rows. The blacklist lookup and the neighbour search share a single shuffle.
    """
    blacklisted_sites = placed(blacklist).select(*SITE_KEY).distinct()
    grid = build_site_grid(
        blacklisted_sites, result.select(SAMPLE).distinct().count(), result
    )
    ranked = grid.ranked(result, ~F.col("imputed"), reach, {"_rank": 0}, "left")

    def find_nearest_trusted(offset_func: str, value_expr: str) -> Column:
        return F.expr(
            f"{offset_func}(if(imputed, NULL, {value_expr})) IGNORE NULLS"
        ).over(grid.along_series)

    start = F.col("start_pos")
    retained_anchor_expr = "if(_listed, NULL, struct(start_pos, methylation))"
    with_anchors = (
        ranked.withColumn("_listed", F.isnotnull("_rank"))
        .withColumns(
            {
                "_exposed": find_nearest_trusted("lag", "_listed")
                | find_nearest_trusted("lead", "_listed"),
                "_before": find_nearest_trusted("lag", retained_anchor_expr),
                "_after": find_nearest_trusted("lead", retained_anchor_expr),
            }
        )
        .filter(grid.in_own_tile)
        .withColumns(
            {
                "b_dist": start - F.col("_before.start_pos"),
                "f_dist": F.col("_after.start_pos") - start,
                "b_meth": F.col("_before.methylation"),
                "f_meth": F.col("_after.methylation"),
            }
        )
    )
    estimate = F.when(is_within_distance(reach), interpolated_methylation())
    needs_recompute = F.col("imputed") & F.col("_exposed")
    change_type = (
        F.when(F.col("_listed"), "blacklisted")
        .when(needs_recompute & estimate.isNull(), "unreachable")
        .when(needs_recompute & ~_is_close(F.col("methylation"), estimate), "update")
    )
    new_value = F.when(change_type == "update", estimate)
    return with_anchors.select(
        *result.columns,
        change_type.alias("change_type"),
        new_value.alias("new_methylation"),
    )


def select_blacklist_changes(marked: DataFrame) -> DataFrame:
    """Select the changed rows from ``mark_blacklist_changes`` with their old and new values."""
    old_value = F.col("methylation").alias("old_methylation")
    changed = marked.filter(F.col("change_type").isNotNull())
    return changed.select(*SAMPLE_SITE_KEY, "change_type", old_value, "new_methylation")


def apply_blacklist_changes(marked: DataFrame) -> DataFrame:
    """Apply updated methylation values and drop blacklisted or unreachable rows."""
    new_value = F.col("new_methylation")
    return (
        marked.filter(F.col("change_type").isNull() | new_value.isNotNull())
        .withColumn("methylation", F.coalesce(new_value, "methylation"))
        .drop("change_type", "new_methylation")
    )


def _is_close(left: Column, right: Column) -> Column:
    return F.coalesce(F.abs(left - right) <= EPSILON, left.eqNullSafe(right))
