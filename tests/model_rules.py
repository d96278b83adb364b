"""Invariants that every model-mode result must satisfy, regardless of the model used."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from methylmend.columns import FEATURES, SAMPLE, SAMPLE_SITE_KEY
from methylmend.queries.shared_sql import build_stage_ctes
from tests.support import run_sql


def run_sql_stage(data_dir: str, stage_name: str, **options) -> pd.DataFrame:
    """Compute one imputation stage in SQL and return it indexed by sample and site."""
    table = run_sql(
        f"WITH {build_stage_ctes(**options)} SELECT * FROM {stage_name}", data_dir
    )
    return table.to_pandas().set_index(SAMPLE_SITE_KEY).sort_index()


def filter_trainable_samples(
    df: pd.DataFrame, training_df: pd.DataFrame
) -> pd.DataFrame:
    """Keep rows from samples that have at least 20 complete training rows."""
    row_counts = training_df.dropna().groupby(SAMPLE).size()
    return df[
        df.index.get_level_values(SAMPLE).isin(row_counts.index[row_counts >= 20])
    ]


def interpolate(df: pd.DataFrame) -> pd.Series:
    return (df.b_meth * df.f_dist + df.f_meth * df.b_dist) / (df.f_dist + df.b_dist)


def assert_model_result(
    result: pa.Table, data_dir: str, shared: bool = False, **options
) -> pd.DataFrame:
    result_df = result.to_pandas().set_index(SAMPLE_SITE_KEY).sort_index()
    masked_df = run_sql_stage(data_dir, "masked", **options)
    scoring_df = run_sql_stage(data_dir, "scoring", **options)
    if not shared:
        scoring_df = filter_trainable_samples(
            scoring_df, run_sql_stage(data_dir, "training", **options)
        )

    passthrough_cols = ["end_pos", "strand", "total_coverage"]
    pd.testing.assert_frame_equal(
        result_df[passthrough_cols], masked_df[passthrough_cols]
    )

    unscored_df = result_df.drop(scoring_df.index)
    expected_df = masked_df.drop(scoring_df.index)
    pd.testing.assert_series_equal(unscored_df.methylation, expected_df.methylation)
    expected_labels = expected_df.index.get_level_values(SAMPLE).where(
        expected_df.status != "unmeasured", None
    )
    assert unscored_df.sample_label.tolist() == expected_labels.tolist()

    predicted_df = scoring_df[FEATURES].join(result_df)
    assert (predicted_df.sample_label == "imputed").all()
    assert predicted_df.methylation.between(0, 100).all()
    feature_groups = predicted_df.groupby(
        FEATURES if shared else [SAMPLE, *FEATURES], dropna=False
    )
    assert (feature_groups.methylation.nunique() == 1).all()
    short_gap_df = predicted_df[
        predicted_df.b_dist.between(1, 1000) & predicted_df.f_dist.between(1, 1000)
    ]
    assert (short_gap_df.methylation - interpolate(short_gap_df)).abs().mean() < 15
    return result_df
