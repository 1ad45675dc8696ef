-- with: requests
SELECT request_id, {features}, cliente_id, submitted_at, received_at, usuario, uf, observacao
FROM (
    SELECT *, (SELECT mediana_renda_mensal FROM risk_models WHERE modelo = 'boosted') AS median_income FROM requests
) AS raw
