"""Column names and input table schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

CLIENT = "cliente_id"
REQUEST = "request_id"
LABEL = "inadimplente_2anos"
INCOME = "renda_mensal"
MODEL = "modelo"

SPLIT = "conjunto"
TRAIN = "train"
HOLDOUT = "holdout"

# The ten input columns of a credit application, in the order the models expect.
INPUT_TYPES = {
    "idade": "int",
    "renda_mensal": "double",
    "dependentes": "double",
    "uso_limite_rotativo": "double",
    "razao_divida": "double",
    "linhas_credito_abertas": "int",
    "financiamentos_imobiliarios": "int",
    "atrasos_30_59_dias": "int",
    "atrasos_60_89_dias": "int",
    "atrasos_90_mais_dias": "int",
}
INPUTS = tuple(INPUT_TYPES)
OPTIONAL_INPUTS = ("renda_mensal", "dependentes")
DELAYS = ("atrasos_30_59_dias", "atrasos_60_89_dias", "atrasos_90_mais_dias")

# Sentinel values that the lending system writes to delinquency columns instead of a late payment count.
SYSTEM_CODES = (96, 98)

# Features derived from the inputs during preprocessing.
DERIVED_FEATURES = (
    "renda_ausente",
    "dependentes_ausentes",
    "cod_sistema_atrasos",
    "renda_por_dependente",
    "sobra_caixa",
)
FEATURES = INPUTS + DERIVED_FEATURES

APPLICANT_TYPES = {CLIENT: "bigint", LABEL: "int", **INPUT_TYPES}

TABLE_TYPES = {
    "applicants": APPLICANT_TYPES,
    "applicant_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "credit_requests": {
        REQUEST: "bigint",
        CLIENT: "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        "usuario": "string",
        "uf": "string",
        **INPUT_TYPES,
        "observacao": "string",
    },
    "loan_outcomes": {REQUEST: "bigint", "reported_at": "timestamp", LABEL: "int"},
    "backtest_scores": {
        "loan_id": "bigint",
        MODEL: "string",
        "familia": "string",
        SPLIT: "string",
        "fold": "int",
        LABEL: "int",
        "proba": "double",
    },
    "input_fields": {
        "field_name": "string",
        "lowest": "double",
        "highest": "double",
        "is_required": "boolean",
        "unit": "string",
        "meaning": "string",
    },
    "risk_models": {
        MODEL: "string",
        "link": "string",
        "base_margin": "double",
        "limiar": "double",
        "mediana_renda_mensal": "double",
        "top_cap_atrasos": "int",
        "top_cap_renda": "int",
        "codigos_sistema": "array<int>",
    },
    "model_trees": {
        "tree_id": "bigint",
        MODEL: "string",
        "nodes": (
            "array<struct<feature string, cut double, yes_node int, no_node int, leaf_value double, cover double>>"
        ),
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing all missing required columns."""
    if not isinstance(df, DataFrame):
        raise TypeError(
            f"{dataset_name} must be a Spark DataFrame, not {type(df).__name__}"
        )
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
    return df
