-- with: applicant_values
WITH capped AS (
    SELECT cliente_id, conjunto, column_name, if(v > cap, cap, v) AS v
    FROM applicant_values
    JOIN (
        SELECT column_name, quantile_cont(v, 0.99) FILTER (conjunto = 'train') AS cap FROM applicant_values GROUP BY ALL
    ) USING (column_name)
)
SELECT * FROM capped
PIVOT (
    max(v) FOR column_name
    IN ('renda_mensal', 'idade', 'dependentes', 'linhas_credito_abertas', 'financiamentos_imobiliarios')
)
