-- The fifteen features, given the raw inputs, stated_income and median_income.
idade,
if(coalesce(stated_income, median_income) > 50000, 50000, coalesce(stated_income, median_income)) AS renda_mensal,
coalesce(raw.dependentes, 0) AS dependentes,
uso_limite_rotativo,
razao_divida,
linhas_credito_abertas,
financiamentos_imobiliarios,
if(raw.atrasos_30_59_dias > 20, 20, raw.atrasos_30_59_dias) AS atrasos_30_59_dias,
if(raw.atrasos_60_89_dias > 20, 20, raw.atrasos_60_89_dias) AS atrasos_60_89_dias,
if(raw.atrasos_90_mais_dias > 20, 20, raw.atrasos_90_mais_dias) AS atrasos_90_mais_dias,
(stated_income IS NULL)::INTEGER AS renda_ausente,
(raw.dependentes IS NULL)::INTEGER AS dependentes_ausentes,
list_has_any([raw.atrasos_30_59_dias, raw.atrasos_60_89_dias, raw.atrasos_90_mais_dias], [96, 98])::INTEGER
    AS cod_sistema_atrasos,
if(coalesce(stated_income, median_income) > 50000, 50000, coalesce(stated_income, median_income))
    / nullif(coalesce(raw.dependentes, 0) + 1, 0) AS renda_por_dependente,
if(coalesce(stated_income, median_income) > 50000, 50000, coalesce(stated_income, median_income))
    * (1 - razao_divida) AS sobra_caixa
