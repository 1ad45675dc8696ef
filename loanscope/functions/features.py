"""Derive the fifteen model features from the ten raw inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanscope.functions.arithmetic import double_sql
from loanscope.schema import DELAYS, FEATURES, INCOME, INPUTS, SYSTEM_CODES

# The application form encodes a missing income as 0; in the labelled history 0 is a real income.
STATED_INCOME_SQL = f"if({INCOME} > 0, {INCOME}, NULL)"


def capped_sql(value: str, cap: str | int) -> str:
    """Build SQL that caps ``value`` at ``cap``. A null value stays null, unlike ``least``; a null cap is ignored."""
    return f"if({value} > {cap}, {cap}, {value})"


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Preprocessing parameters fitted on the training data and reused unchanged to compute features for any row.

    ``fill_values`` has one entry per feature and imputes any remaining nulls; if it is unset, they stay null.
    """

    median_income: float | None
    delay_cap: int = 20
    income_cap: int = 50_000
    system_codes: tuple[int, ...] = SYSTEM_CODES
    fill_values: tuple[float | None, ...] | None = None

    def feature_sql(self) -> dict[str, str]:
        """Return each feature as a SQL expression over the raw inputs, in model order."""
        income = capped_sql(
            f"coalesce({INCOME}, {double_sql(self.median_income)})", self.income_cap
        )
        dependents = "coalesce(dependentes, 0)"
        codes = ", ".join(str(int(code)) for code in self.system_codes) or "NULL"
        has_system_code = " OR ".join(f"{delay} IN ({codes})" for delay in DELAYS)
        features = {
            **{name: name for name in INPUTS},
            INCOME: income,
            "dependentes": dependents,
            **{
                delay: f"if({delay} IN ({codes}), {self.delay_cap}, {capped_sql(delay, self.delay_cap)})"
                for delay in DELAYS
            },
            "renda_ausente": f"int({INCOME} IS NULL)",
            "dependentes_ausentes": "int(dependentes IS NULL)",
            "cod_sistema_atrasos": f"if({has_system_code}, 1, 0)",
            "renda_por_dependente": f"try_divide({income}, {dependents} + 1)",
            "sobra_caixa": f"({income} * (1 - razao_divida))",
        }
        return {name: features[name] for name in FEATURES}

    def columns(self) -> list[Column]:
        """Return the features as named columns in their native types, without applying ``fill_values``."""
        return [F.expr(f"{sql} AS {name}") for name, sql in self.feature_sql().items()]

    def vector(self) -> Column:
        """Return the model input vector: the features as an array of doubles, with ``fill_values`` applied."""
        exprs = [f"double({sql})" for sql in self.feature_sql().values()]
        if self.fill_values is not None:
            fill_pairs = zip(exprs, self.fill_values, strict=True)
            exprs = [
                f"coalesce({expr}, {double_sql(fill_value)})"
                for expr, fill_value in fill_pairs
            ]
        return F.expr(f"array({', '.join(exprs)})")


def interaction_sql(features: dict[str, str]) -> dict[str, str]:
    """Build SQL for delay aggregates and financial interaction terms from the preprocessed feature expressions."""
    delays = [features[delay] for delay in DELAYS]
    total_delays = f"({' + '.join(delays)})"
    return {
        "total_atrasos": total_delays,
        "severidade_max": f"greatest({', '.join(delays)})",
        "uso_x_atrasos": f"({features['uso_limite_rotativo']} * {total_delays})",
        "sobra_x_idade": f"({features['sobra_caixa']} * {features['idade']})",
    }
