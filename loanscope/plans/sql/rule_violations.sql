-- with: applicant_values
SELECT column_name, comparison, bound, count(*) FILTER (if(comparison = '<', v < bound, v > bound)) AS n_rows,
    100 * n_rows / nullif(count(cliente_id), 0) AS share_pct
FROM (
    VALUES ('idade', '<', 16), ('idade', '>', 100), ('renda_mensal', '>', 500000),
        ('dependentes', '<', 0), ('dependentes', '>', 10),
        ('uso_limite_rotativo', '>', 1), ('uso_limite_rotativo', '>', 2),
        ('razao_divida', '>', 5), ('razao_divida', '>', 10), ('financiamentos_imobiliarios', '>', 10),
        ('atrasos_30_59_dias', '<', 0), ('atrasos_60_89_dias', '<', 0), ('atrasos_90_mais_dias', '<', 0)
) AS rules (column_name, comparison, bound)
LEFT JOIN applicant_values USING (column_name)
GROUP BY column_name, comparison, bound
