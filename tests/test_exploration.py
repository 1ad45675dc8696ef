import numpy as np
import pandas as pd
import pytest

from loanscope.plans import exploration
from tests.comparing import read_report
from tests.tables import make_applicant, write_tables


def test_density_curves_match_exact_kde_within_tolerance(spark, awkward_dir):
    applicants = pd.read_parquet(f"{awkward_dir}/applicants.parquet")
    curves = exploration.density_curves(spark, awkward_dir).orderBy("point").toPandas()
    assert set(curves.column_name) == set(exploration.PLOTTED_COLUMNS)
    for name, curve in curves.groupby("column_name"):
        values = applicants[name].to_numpy(float)
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = (
            np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curve.density.to_numpy() == pytest.approx(
            expected, abs=0.003 * expected.max()
        )


def test_sketch_estimates_are_within_error_bounds(spark, medium_dir):
    tables = {
        name: pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("applicants", "credit_requests")
    }
    profile = exploration.approx_column_profile(spark, medium_dir).collect()
    assert len(profile) == 100
    for row in profile:
        values = tables[row.table_name][row.column_name].dropna()
        target_rank = row.pct * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert (values == row.estimate).any()
        assert (
            (values < row.estimate).sum() + 1 - tolerance
            <= target_rank
            <= (values <= row.estimate).sum() + tolerance
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_constant_columns_have_unit_range_histogram_and_no_density_curve(
    spark, small_dir, tmp_path
):
    data_dir = write_tables(
        small_dir, tmp_path, applicants=[make_applicant(1), make_applicant(2)]
    )
    non_empty_bins = (
        exploration.histogram_bins(spark, data_dir)
        .where("column_name = 'idade' AND n_rows > 0")
        .collect()
    )
    assert [(row.bin, row.lower_edge, row.n_rows) for row in non_empty_bins] == [
        (20, 58.0, 2)
    ]
    assert exploration.density_curves(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        (
            exploration.profile_applicants,
            {
                "column_profile": 11,
                "shape": 1,
                "dictionary": 12,
                "class_balance": 2,
                "completeness": 1,
                "rule_violations": 13,
                "histograms": 240,
                "box_plots": 6,
            },
        ),
        (
            exploration.missing_income_and_code_risk,
            {"segments": 2, "code_overlap": 5, "code_examples": 10},
        ),
        (exploration.delay_bucket_risk, {"delay_correlations": 3}),
    ],
)
def test_jobs_write_reports_with_expected_row_counts(
    spark, medium_dir, tmp_path, job, sizes
):
    job(spark, medium_dir, tmp_path)
    assert {name: len(read_report(tmp_path, name)) for name in sizes} == sizes
