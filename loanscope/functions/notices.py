"""Build client-facing notices that state a credit decision and the reasons for it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, when

from loanscope.functions.decisions import is_refused, needs_review
from loanscope.schema import DELAYS, FEATURES, REQUEST

N_FACTORS = 3

# Client-facing description of each feature.
FACTOR_DESCRIPTIONS = {
    "idade": "your age",
    "renda_mensal": "your monthly income",
    "dependentes": "the number of people who depend on your income",
    "uso_limite_rotativo": "how much of your revolving credit limit you use",
    "razao_divida": "your debt payments compared with your income",
    "linhas_credito_abertas": "the number of credit lines you have open",
    "financiamentos_imobiliarios": "the number of property loans you have",
    "atrasos_30_59_dias": "your record on payments 30 to 59 days late",
    "atrasos_60_89_dias": "your record on payments 60 to 89 days late",
    "atrasos_90_mais_dias": "your record on payments 90 or more days late",
    "renda_ausente": "whether you stated an income",
    "dependentes_ausentes": "whether you stated your dependents",
    "cod_sistema_atrasos": "whether your payment history carries a special status",
    "renda_por_dependente": "your income per person in the household",
    "sobra_caixa": "the income you have left after debt payments",
}

# When a flag is set, these features use imputed values, which the notice must not present as the client's own data.
IMPUTATION_NOTES = {
    "renda_ausente": (
        ("renda_mensal", "renda_por_dependente", "sobra_caixa"),
        "estimated, as you stated no income",
    ),
    "dependentes_ausentes": (
        ("dependentes",),
        "taken as none, as you did not state it",
    ),
    "cod_sistema_atrasos": (DELAYS, "your payment history carries a special status"),
}


def notice_text() -> Column:
    """Build the notice for a request scored with at least ``N_FACTORS`` reasons; null if the reasons are withheld."""
    decision_text = when(is_refused(), " was not approved.").otherwise(" was approved.")
    notice = concat_ws(
        "\n",
        concat(lit("Your credit request "), col(REQUEST).cast("string"), decision_text),
        when(
            needs_review(),
            "The result was close, so an analyst will check it before it is final.",
        ),
        lit("These factors weighed most:"),
        *map(_factor_sentence, range(N_FACTORS)),
        lit(
            "This decision was automated. You may ask for a person to look at it again."
        ),
    )
    return when(col("is_consistent"), notice)


def _factor_sentence(number: int) -> Column:
    feature_idx = f"by_influence[{number}]"
    effect = f"""CASE WHEN contributions[{feature_idx}] > 0 THEN 'Counted against you'
                      WHEN contributions[{feature_idx}] < 0 THEN 'Counted in your favour'
                      ELSE 'Made no difference' END"""
    descriptions = ", ".join(f"'{FACTOR_DESCRIPTIONS[name]}'" for name in FEATURES)
    note_clauses = " ".join(
        f"WHEN features[{FEATURES.index(flag)}] = 1"
        f" AND {feature_idx} IN ({', '.join(str(FEATURES.index(name)) for name in imputed_features)}) THEN ' ({note})'"
        for flag, (imputed_features, note) in IMPUTATION_NOTES.items()
    )
    description = f"array({descriptions})[{feature_idx}]"
    return expr(
        f"concat('{number + 1}. ', {effect}, ': ', {description}, CASE {note_clauses} ELSE '' END, '.')"
    )
