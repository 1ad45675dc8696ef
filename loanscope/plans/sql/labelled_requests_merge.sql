-- with: valid_requests, outcomes
SELECT request_id, cliente_id, submitted_at, reported_at, inadimplente_2anos, was_corrected,
    idade, renda_mensal, dependentes, uso_limite_rotativo, razao_divida, linhas_credito_abertas,
    financiamentos_imobiliarios, atrasos_30_59_dias, atrasos_60_89_dias, atrasos_90_mais_dias
FROM valid_requests JOIN outcomes USING (request_id)
