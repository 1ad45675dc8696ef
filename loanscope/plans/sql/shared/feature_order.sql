SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INTEGER AS feature_order
FROM (
    SELECT [
        'idade', 'renda_mensal', 'dependentes', 'uso_limite_rotativo', 'razao_divida', 'linhas_credito_abertas',
        'financiamentos_imobiliarios', 'atrasos_30_59_dias', 'atrasos_60_89_dias', 'atrasos_90_mais_dias',
        'renda_ausente', 'dependentes_ausentes', 'cod_sistema_atrasos', 'renda_por_dependente', 'sobra_caixa'
    ] AS names
)
