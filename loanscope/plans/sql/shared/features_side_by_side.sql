-- Aggregates that turn rows of feature and v back into fifteen columns.
max(v) FILTER (feature = 'idade') AS idade,
max(v) FILTER (feature = 'renda_mensal') AS renda_mensal,
max(v) FILTER (feature = 'dependentes') AS dependentes,
max(v) FILTER (feature = 'uso_limite_rotativo') AS uso_limite_rotativo,
max(v) FILTER (feature = 'razao_divida') AS razao_divida,
max(v) FILTER (feature = 'linhas_credito_abertas') AS linhas_credito_abertas,
max(v) FILTER (feature = 'financiamentos_imobiliarios') AS financiamentos_imobiliarios,
max(v) FILTER (feature = 'atrasos_30_59_dias') AS atrasos_30_59_dias,
max(v) FILTER (feature = 'atrasos_60_89_dias') AS atrasos_60_89_dias,
max(v) FILTER (feature = 'atrasos_90_mais_dias') AS atrasos_90_mais_dias,
max(v) FILTER (feature = 'renda_ausente') AS renda_ausente,
max(v) FILTER (feature = 'dependentes_ausentes') AS dependentes_ausentes,
max(v) FILTER (feature = 'cod_sistema_atrasos') AS cod_sistema_atrasos,
max(v) FILTER (feature = 'renda_por_dependente') AS renda_por_dependente,
max(v) FILTER (feature = 'sobra_caixa') AS sobra_caixa
