"""Learning preparation parameters from train rows and applying them to any rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, posexplode

from loanscope.functions.arithmetic import double_sql
from loanscope.functions.features import (
    STATED_INCOME_SQL,
    FeaturePreprocessor,
    capped_sql,
)
from loanscope.operators.quantiles import medians, percentiles, unpivot_values
from loanscope.schema import (
    CLIENT,
    DELAYS,
    DERIVED_FEATURES,
    FEATURES,
    INCOME,
    INPUTS,
    LABEL,
    require_columns,
)
from loanscope.session import checkpoint, run_concurrently
from loanscope.sources.tables import small_table

HEAVY_TAILED_INPUTS = (
    "renda_mensal",
    "idade",
    "dependentes",
    "linhas_credito_abertas",
    "financiamentos_imobiliarios",
)

PARAMETER_SCHEMA = (
    "mediana_renda_mensal double, top_cap_atrasos int, top_cap_renda int,"
    " codigos_sistema array<int>, colunas_atraso array<string>"
)


def require_raw(df: DataFrame) -> DataFrame:
    """Validate that ``df`` has the ten inputs and no derived features: preprocessing twice would clear the flags."""
    require_columns(df, INPUTS, "the input")
    if derived_cols := [name for name in DERIVED_FEATURES if name in df.columns]:
        raise ValueError(
            f"the input is already prepared: it has {', '.join(derived_cols)}"
        )
    return df


def fit_preparation(train_df: DataFrame) -> FeaturePreprocessor:
    """Fit a preprocessor with the exact median of the uncapped training incomes."""
    return FeaturePreprocessor(
        medians(unpivot_values(require_raw(train_df), [INCOME])).get(INCOME)
    )


def fit_filled_preparation(
    train_df: DataFrame, fallback: float | None = None
) -> FeaturePreprocessor:
    """Fit the median income, then each feature's exact median to impute the nulls left after preprocessing.

    Features that are entirely null in the training data are imputed with ``fallback``.
    """
    preprocessor = fit_preparation(train_df)
    feature_medians = medians(unpivot_values(train_df, preprocessor.feature_sql()))
    return replace(
        preprocessor,
        fill_values=tuple(feature_medians.get(name, fallback) for name in FEATURES),
    )


def summarise_subsets(df: DataFrame, predicates: Sequence[Column]) -> list[Row]:
    """Compute ``n_rows``, ``n_defaulters``, ``n_incomes``, ``median_income`` of overlapping subsets in shared scans."""
    membership = posexplode(array(*predicates)).alias("series", "is_member")
    members_df = df.select(LABEL, INCOME, membership).filter("is_member")
    incomes_df = members_df.selectExpr(
        "*", f"double({INCOME}) AS value", "1L AS weight"
    )
    counts_df = incomes_df.groupBy("series").agg(
        F.count("*"), expr(f"count_if({LABEL} = 1)"), F.count("value")
    )
    median_incomes, count_rows = run_concurrently(
        df.sparkSession, lambda: medians(incomes_df), counts_df.collect
    )
    counts_by_subset = {series: counts for series, *counts in count_rows}
    summary_row = Row("n_rows", "n_defaulters", "n_incomes", "median_income")
    return [
        summary_row(*counts_by_subset.get(i, (0, 0, 0)), median_incomes.get(i))
        for i in range(len(predicates))
    ]


def with_stated_income(requests: DataFrame) -> DataFrame:
    """Treat an income of 0 or less as missing, following the application form's convention."""
    return requests.withColumn(INCOME, expr(STATED_INCOME_SQL))


def prepare(
    df: DataFrame, preprocessor: FeaturePreprocessor, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``leading_cols``, the fifteen features, then the rest. The label is dropped unless in ``leading_cols``."""
    if preprocessor is None:
        raise ValueError(
            "preparation parameters are required; learn them with fit_preparation"
        )
    passthrough_cols = [
        name
        for name in require_raw(df).columns
        if name not in (*leading_cols, *INPUTS, LABEL)
    ]
    return df.select(
        *leading_cols,
        *preprocessor.columns(),
        *(f"`{name}`" for name in passthrough_cols),
    )


def fill_nulls(features_df: DataFrame, preprocessor: FeaturePreprocessor) -> DataFrame:
    """Cast features to double, impute nulls with the fitted fill values and count the imputations in ``n_imputed``."""
    fill_values = dict(zip(FEATURES, preprocessor.fill_values, strict=True))
    count_sql = " + ".join(
        [
            "0",
            *(
                f"int({name} IS NULL)"
                for name, fill in fill_values.items()
                if fill is not None
            ),
        ]
    )
    imputed = {
        name: expr(f"coalesce(double({name}), {double_sql(fill)})")
        for name, fill in fill_values.items()
    }
    return features_df.withColumns({**imputed, "n_imputed": expr(count_sql)})


def to_labelled_points(
    train_df: DataFrame, preprocessor: FeaturePreprocessor
) -> DataFrame:
    """Convert training rows to client id, label and a ``features`` array, imputing nulls with feature medians.

    Null counts are observed while checkpointing, so medians are only computed for the few features that have nulls.
    """
    feature_indices = range(len(FEATURES))
    observation = Observation()
    vectors_df = require_raw(train_df).select(
        CLIENT, LABEL, preprocessor.vector().alias("features")
    )
    null_counts = (
        expr(f"count_if(features[{i}] IS NULL) AS `{i}`") for i in feature_indices
    )
    points_df = checkpoint(vectors_df.observe(observation, *null_counts))
    features_with_nulls = {
        index: f"features[{index}]" for index, count in observation.get.items() if count
    }
    if not features_with_nulls:
        return points_df
    # An all-null feature is constant after imputation, so its fill value is arbitrary.
    fill_values = medians(unpivot_values(points_df, features_with_nulls))
    imputed_exprs = (
        f"coalesce(features[{i}], {double_sql(fill_values.get(str(i), 0))})"
        for i in feature_indices
    )
    return points_df.withColumn("features", expr(f"array({', '.join(imputed_exprs)})"))


def parameter_values(preprocessor: FeaturePreprocessor) -> tuple:
    """Serialize a preprocessor to a tuple matching ``PARAMETER_SCHEMA``."""
    caps = preprocessor.delay_cap, preprocessor.income_cap
    return (
        preprocessor.median_income,
        *caps,
        list(preprocessor.system_codes),
        list(DELAYS),
    )


def parameter_table(
    spark: SparkSession, preprocessor: FeaturePreprocessor
) -> DataFrame:
    return small_table(spark, [parameter_values(preprocessor)], PARAMETER_SCHEMA)


def deserialize_preparation(record: Mapping) -> FeaturePreprocessor:
    """Build a preprocessor from a row of a parameter or model table."""
    missing = [
        name
        for name in ("top_cap_atrasos", "top_cap_renda", "codigos_sistema")
        if record.get(name) is None
    ]
    if "mediana_renda_mensal" not in record:
        missing.append("mediana_renda_mensal")
    if missing:
        raise ValueError(f"the stored preparation lacks {', '.join(missing)}")
    fill_values = record.get("fill_values")
    return FeaturePreprocessor(
        median_income=record["mediana_renda_mensal"],
        delay_cap=record["top_cap_atrasos"],
        income_cap=record["top_cap_renda"],
        system_codes=tuple(record["codigos_sistema"]),
        fill_values=None if fill_values is None else tuple(fill_values),
    )


def feature_summary(features_df: DataFrame) -> DataFrame:
    """Compute the null count, min, max, mean, sum and exact median of every feature."""
    values_df = unpivot_values(features_df, FEATURES)
    stats_df = values_df.groupBy("series").agg(
        expr("count_if(value IS NULL)"),
        F.min("value"),
        F.max("value"),
        avg("value"),
        F.sum("value"),
    )
    feature_medians, rows = run_concurrently(
        features_df.sparkSession, lambda: medians(values_df), stats_df.collect
    )
    stats_by_feature = {name: stats for name, *stats in rows}
    return small_table(
        features_df.sparkSession,
        [
            (
                name,
                position,
                *stats_by_feature.get(name, (0, None, None, None, None)),
                feature_medians.get(name),
            )
            for position, name in enumerate(FEATURES, start=1)
        ],
        "feature string, feature_order int, n_null bigint,"
        " minimum double, maximum double, mean double, total double, p50 double",
    )


def fit_scalers(
    train_features_df: DataFrame,
) -> dict[str, dict[str, tuple[float | None, float | None]]]:
    """Fit each feature's centre and spread: mean and standard deviation for 'standard', median and IQR for 'robust'."""
    moments_df = train_features_df.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) = max({name}), 0, stddev_pop({name})))"
            for name in FEATURES
        )
    )
    standard_params, quartiles = run_concurrently(
        train_features_df.sparkSession,
        moments_df.first,
        lambda: percentiles(
            unpivot_values(train_features_df, FEATURES), [0.25, 0.5, 0.75]
        ),
    )
    robust_params = {name: (q2, q3 - q1) for name, (q1, q2, q3) in quartiles.items()}
    return {
        "standard": {
            name: tuple(params)
            for name, params in zip(FEATURES, standard_params, strict=True)
        },
        "robust": {name: robust_params.get(name, (None, None)) for name in FEATURES},
    }


def scale(
    features_df: DataFrame, scalers: Mapping[str, Mapping[str, tuple]]
) -> DataFrame:
    """Scale features as (value - centre) / spread, with one row per input row and ``scaler``. Zero spread becomes 1."""
    scaler_structs = []
    for scaler, params in scalers.items():
        scaled_exprs = (
            f"({name} - {double_sql(centre)}) / {double_sql(spread or 1)} AS {name}"
            for name, (centre, spread) in params.items()
        )
        scaler_structs.append(
            f"struct('{scaler}' AS scaler, {', '.join(scaled_exprs)})"
        )
    passthrough_cols = [name for name in features_df.columns if name not in FEATURES]
    return features_df.selectExpr(
        *passthrough_cols, f"inline(array({', '.join(scaler_structs)}))"
    )


def fit_upper_caps(
    train_df: DataFrame, columns: Sequence[str], fraction: float = 0.99
) -> dict[str, float | None]:
    """Return each column's exact percentile at ``fraction``, or None if it has no non-null values."""
    quantiles = percentiles(unpivot_values(train_df, columns), [fraction])
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def apply_upper_caps(df: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns(
        {name: expr(capped_sql(name, double_sql(cap))) for name, cap in caps.items()}
    )
