import pytest

from loanscope.functions.features import FeaturePreprocessor
from loanscope.operators.preparation import (
    fill_nulls,
    prepare,
    deserialize_preparation,
    with_stated_income,
)
from loanscope.plans.preparation import prepare_requests, prepare_training_data
from loanscope.schema import CLIENT, DELAYS, DERIVED_FEATURES, FEATURES, LABEL
from loanscope.sources.outputs import OutputFolder
from tests.comparing import assert_same_rows, read_report, run_statement
from tests.tables import make_applicant, create_input_df, read_rows, write_tables

FITTED_PREPARATION = FeaturePreprocessor(5400.0)


def prepare_applicant_row(spark, transform=lambda df: df, **inputs):
    return prepare(
        transform(create_input_df(spark, "applicants", [make_applicant(1, **inputs)])),
        FITTED_PREPARATION,
    ).first()


@pytest.mark.parametrize(
    ("income", "dependents", "debt", "delays", "expected"),
    [
        (8000.0, 1.0, 0.15, (0, 0, 0), (8000, 0, 0, 0, 0, 0, 0, 4000, 6800)),
        (None, None, 0.55, (98, 98, 98), (5400, 20, 20, 20, 1, 1, 1, 5400, 2430)),
        (60000.0, 3.0, 2.0, (25, -1, 96), (50000, 20, -1, 20, 0, 0, 1, 12500, -50000)),
        (0.0, 0.0, 1.2, (97, 0, 0), (0, 20, 0, 0, 0, 0, 0, 0, 0)),
        (100.0, -1.0, None, (None, 0, 0), (100, None, 0, 0, 0, 0, 0, None, None)),
    ],
)
def test_features_match_hand_computed_values(
    spark, income, dependents, debt, delays, expected
):
    inputs = {"renda_mensal": income, "dependentes": dependents, "razao_divida": debt}
    row = prepare_applicant_row(
        spark, **inputs, **dict(zip(DELAYS, delays, strict=True))
    )
    assert [
        row[name] for name in ("renda_mensal", *DELAYS, *DERIVED_FEATURES)
    ] == pytest.approx(expected)


def test_zero_stated_income_is_treated_as_missing(spark):
    row = prepare_applicant_row(
        spark, with_stated_income, renda_mensal=0.0, razao_divida=1.5
    )
    assert (row.renda_mensal, row.renda_ausente, row.sobra_caixa) == (5400, 1, -2700)


def test_prepare_puts_extra_columns_after_features_and_drops_label(spark):
    df = create_input_df(spark, "applicants", [make_applicant(1)]).selectExpr(
        "'web' AS `sales.channel`", "*"
    )
    assert prepare(df, FITTED_PREPARATION).columns == [
        *FEATURES,
        "sales.channel",
        CLIENT,
    ]


def test_prepare_rejects_invalid_arguments(spark):
    df = create_input_df(spark, "applicants", [make_applicant(1)])
    with pytest.raises(ValueError, match="already prepared"):
        prepare(prepare(df, FITTED_PREPARATION), FITTED_PREPARATION)
    with pytest.raises(ValueError, match="idade, razao_divida"):
        prepare(df.drop("idade", "razao_divida"), FITTED_PREPARATION)
    with pytest.raises(ValueError, match="parameters are required"):
        prepare(df, None)
    with pytest.raises(TypeError, match="Spark DataFrame"):
        prepare([make_applicant(1)], FITTED_PREPARATION)


def test_feature_without_fill_value_stays_null_and_is_not_counted_as_imputed(spark):
    preprocessor = FeaturePreprocessor(5400.0, fill_values=(45.0, *[None] * 14))
    df = create_input_df(
        spark, "applicants", [make_applicant(1, idade=None, razao_divida=None)]
    )
    row = fill_nulls(prepare(df, preprocessor), preprocessor).first()
    assert (row.idade, row.razao_divida, row.n_imputed) == (45, None, 1)


def test_prepare_requests_requires_stored_parameters(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="no preparation parameters"):
        prepare_requests(spark, write_tables(small_dir, tmp_path, risk_models=[]))


def test_prepare_training_data_writes_both_splits_without_holdout_leakage(
    spark, small_dir, tmp_path
):
    output_dir = tmp_path / "output"
    before_df = prepare_training_data(spark, small_dir, output_dir)
    holdout_ids = {
        row[CLIENT] for row in before_df.filter("conjunto = 'holdout'").collect()
    }
    applicants = read_rows(small_dir, "applicants")
    modified_rows = [
        {**row, "renda_mensal": 1e6} if row[CLIENT] in holdout_ids else row
        for row in applicants
    ]
    after_df = prepare_training_data(
        spark,
        write_tables(small_dir, tmp_path / "richer", applicants=modified_rows),
        output_dir,
    )
    assert_same_rows(
        after_df.filter("conjunto = 'train'"), before_df.filter("conjunto = 'train'")
    )

    holdout = read_report(output_dir, "holdout")
    assert list(holdout[0]) == [CLIENT, LABEL, *FEATURES]
    assert [row["renda_mensal"] for row in holdout] == ["50000.0"] * len(holdout_ids)
    assert len(read_report(output_dir, "train")) == len(applicants) - len(holdout_ids)
    assert [row["conjunto"] for row in read_report(output_dir, "split_balance")] == [
        "all",
        "holdout",
        "train",
    ]
    saved_preprocessor = deserialize_preparation(
        OutputFolder(spark, output_dir).read_table("parameters").first().asDict()
    )
    medians = run_statement("fit_preparation_params", small_dir).sort_by(
        "left_out_fold"
    )["mediana_renda_mensal"]
    assert saved_preprocessor == FeaturePreprocessor(medians[0].as_py())
