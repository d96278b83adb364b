from __future__ import annotations

import pandas as pd
import pytest

from methylmend.analysis.uncertainty import compute_interpolation_intervals
from methylmend.columns import SAMPLE_SITE_KEY
from methylmend.queries import modelling_sql
from tests.support import run_sql, study_dir


def test_intervals_cover_90_percent_of_holdout_measurements(spark):
    labelled_df = spark.createDataFrame(
        run_sql(modelling_sql.TRAINING_SET, study_dir("sf0.01"))
    )
    is_holdout = "start_pos div 1000 % 4 = 0"
    intervals_df = compute_interpolation_intervals(
        labelled_df.where(is_holdout), labelled_df.where(f"NOT {is_holdout}")
    )
    result_pdf = labelled_df.join(
        intervals_df.drop("methylation"), SAMPLE_SITE_KEY
    ).toPandas()

    is_covered = result_pdf.methylation.between(result_pdf.lower, result_pdf.upper)
    width = result_pdf.upper - result_pdf.lower
    neighbours_differ = (result_pdf.b_meth - result_pdf.f_meth).abs() > 15
    assert is_covered.groupby(neighbours_differ).mean().tolist() == pytest.approx(
        [0.9, 0.9], abs=0.04
    )
    assert width[neighbours_differ].mean() > 1.3 * width[~neighbours_differ].mean()
